"""Per-tag timelines (episodes, time out of range, gaps, stuck runs) against
brute-force versions over random readings with ties, repeats and NaN.

The readings are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from frostline.operators.quality import signal_gaps, stuck_runs
from frostline.operators.timeline import with_next_time, with_run_id
from tests.helpers import rows_equal

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)
UTC = dt.timezone.utc


def make_readings(seed: int = 7, n: int = 600):
    rnd = random.Random(seed)
    trips = [T0, T0 + dt.timedelta(hours=3)]
    tags = ["A", "B", "b"]
    rows = []
    clock = {}
    for i in range(n):
        trip, tag = rnd.choice(trips), rnd.choice(tags)
        step = rnd.choice([1, 2, 3, 0, 400]) if rnd.random() < 0.9 else 700
        clock[(trip, tag)] = clock.get((trip, tag), trip) + dt.timedelta(seconds=step)
        t = clock[(trip, tag)]
        temp = rnd.choice([3.0, 3.0, 3.0, 5.5, -1.0, float("nan")]) if rnd.random() < 0.5 else 3.0
        status = "Ok" if temp == 3.0 else "Warning"
        rows.append((i, dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=i), tag, 1, temp, t, trip, status))
    # an exact repeat and a reading with no tag
    rows.append((10_000,) + rows[5][1:])
    rows.append((10_001, rows[6][1], None, 1, 3.0, rows[6][5], rows[6][6], "Ok"))
    return rows


SCHEMA = ("message_id BIGINT, publish_time TIMESTAMP, Rfid_id STRING, Product_id BIGINT, Temp_now DOUBLE, "
          "Measurement_time TIMESTAMP_NTZ, Trip_time TIMESTAMP_NTZ, status STRING")


@pytest.fixture(scope="module")
def readings(spark):
    rows = make_readings()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("reject_reason", F.lit(None).cast("string"))
    return rows, df


def timeline(rows):
    tl = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r[2] is None:
            continue
        tl[(r[6], r[2])][r[5]].append(r)
    return tl


def finite(x):
    return x if x is not None and math.isfinite(x) else None


def test_signal_gaps(readings):
    rows, df = readings
    expected = []
    for (trip, tag), times in timeline(rows).items():
        ts = sorted(times)
        expected += [(trip, tag, a, b, (b - a).total_seconds()) for a, b in zip(ts, ts[1:])
                     if (b - a).total_seconds() > 300]
    got = [tuple(r) for r in signal_gaps(df).collect()]
    assert expected and rows_equal(got, expected)


def test_stuck_runs(spark):
    # one tag holding 3.0 for 25 readings, then NaN for 20, then a short run
    rows = []
    temps = [3.0] * 25 + [float("nan")] * 20 + [4.0] * 5 + [3.0] * 19
    for i, v in enumerate(temps):
        t = T0 + dt.timedelta(seconds=3 * i)
        rows.append((i, dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=i), "A", 1, v, t, T0, "Ok"))
    # a later-published duplicate time with another value does not break the run
    rows.append((999, dt.datetime(2026, 3, 2, tzinfo=UTC), "A", 1, 9.9, T0 + dt.timedelta(seconds=3), T0, "Ok"))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("reject_reason", F.lit(None).cast("string"))
    got = sorted((r["run_start"], r["readings"]) for r in stuck_runs(df).collect())
    assert got == [(T0, 25), (T0 + dt.timedelta(seconds=75), 20)]


def test_links_cross_bucket_borders(spark):
    # small buckets: most links cross a border, and a bucket may be empty
    rnd = random.Random(3)
    rows, t = [], {}
    for i in range(400):
        key = rnd.choice(["x", "y"])
        t[key] = t.get(key, T0) + dt.timedelta(seconds=rnd.choice([1, 2, 7, 30]))
        rows.append((key, t[key], rnd.choice([1.0, 1.0, 2.0, float("nan")])))
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP_NTZ, v DOUBLE")
    got_next = {(r["k"], r["ts"]): r["nxt"] for r in with_next_time(df, ["k"], "ts", "nxt", bucket_seconds=10).collect()}
    got_run = {(r["k"], r["ts"]): r["run"] for r in with_run_id(df, ["k"], "ts", "v", "run", bucket_seconds=10).collect()}
    for key in ("x", "y"):
        seq = sorted((ts, v) for k, ts, v in rows if k == key)
        run = 0
        for i, (ts, v) in enumerate(seq):
            assert got_next[(key, ts)] == (seq[i + 1][0] if i + 1 < len(seq) else None)
            prev = seq[i - 1][1] if i else None
            if i == 0 or not (prev == v or (math.isnan(prev) and math.isnan(v))):
                run += 1
            assert got_run[(key, ts)] == run
