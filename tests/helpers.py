"""Builders for small test inputs."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2026, 3, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, payloads: list[bytes | str | dict]) -> DataFrame:
    """A message table with ids 1.., one second apart, from raw payloads or objects."""
    rows = []
    for i, p in enumerate(payloads, start=1):
        if isinstance(p, dict):
            p = json.dumps(p)
        if isinstance(p, str):
            p = p.encode("utf-8")
        rows.append((i, T0 + dt.timedelta(seconds=i), bytearray(p)))
    return spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, value BINARY")


def snapshots(spark: SparkSession, bodies: list[tuple[int, dt.datetime, str]]) -> DataFrame:
    return spark.createDataFrame(bodies, "snapshot_id BIGINT, fetched_at TIMESTAMP, body STRING")


def same(a, b) -> bool:
    """Equality that treats NaN as equal to NaN and compares floats closely."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(got: list[tuple], expected: list[tuple]) -> bool:
    key = repr
    g, e = sorted(got, key=key), sorted(expected, key=key)
    return len(g) == len(e) and all(len(x) == len(y) and all(same(p, q) for p, q in zip(x, y))
                                    for x, y in zip(g, e))
