"""Column functions: wire time text, strict base64 and great-circle distance."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from frostline.functions.codecs import strict_base64_decode
from frostline.functions.geo import haversine_km
from frostline.functions.timetext import instant_to_utc_ntz, ntz_micros, render_time, utc_date


def test_time_text_keeps_six_digits_and_drops_a_zero_fraction(spark):
    rows = [(dt.datetime(2024, 1, 1, 8, 0, 5, 120000),), (dt.datetime(2024, 1, 1, 8, 0, 5),), (None,)]
    df = spark.createDataFrame(rows, "t TIMESTAMP_NTZ")
    got = [r[0] for r in df.select(render_time(F.col("t"))).collect()]
    assert got == ["2024-01-01 08:00:05.120000", "2024-01-01 08:00:05", None]


def test_instants_read_in_utc_whatever_the_session_zone(spark):
    t = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t,)], "t TIMESTAMP")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(instant_to_utc_ntz(F.col("t")).alias("ntz"), utc_date(F.col("t")).alias("d"),
                        ntz_micros(instant_to_utc_ntz(F.col("t"))).alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["ntz"] == dt.datetime(2026, 3, 1, 23, 30) and row["d"] == dt.date(2026, 3, 1)
    assert row["us"] == int(t.timestamp()) * 1_000_000


def test_strict_base64(spark):
    good = base64.b64encode(b"{}").decode()
    assert good.endswith("=")
    rows = [(good,), (good.rstrip("="),), ("ab c",), ("a",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "d STRING").select(strict_base64_decode(F.col("d"))).collect()]
    assert got[0] == bytearray(b"{}") and got[1] is None and got[2] is None and got[3] is None
    assert got[4] == bytearray(b"")


def test_great_circle_distance(spark):
    # one degree of longitude on the equator
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    (km,) = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()
    assert km == pytest.approx(6371.0088 * 3.141592653589793 / 180, rel=1e-12)
