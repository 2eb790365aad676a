"""Deliveries that arrive late, again, after a restart or in odd shapes.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from frostline import jobs
from frostline.functions.codecs import is_json_object, parse_array, parse_object
from frostline.operators.history import bare_temperature
from frostline.operators.parse import parse_payloads
from frostline.streaming.aggregates import alert_sessions

from .helpers import T0, messages

LIMITS = "Product_id BIGINT, min_temp DOUBLE, max_temp DOUBLE, limits_valid BOOLEAN"


def reading(n: int) -> bytearray:
    return bytearray(json.dumps({"Rfid_id": "T", "Product_id": 1, "Name": "n", "Measurement_time": f"2026-03-01 08:00:{n:02d}",
                                 "Temp_now": 50.0, "Trip_time": "2026-03-01 07:00:00", "Location": "1,2"}).encode())


@pytest.mark.parametrize("text, ok", [
    ('{"a": 1}', True), (' {"a": 1} \n', True), ("{}", True), ('{"a": 1}xyz', False), ('{"a": 1} {"a": 2}', False),
    ('{"a": 1}, {"a": 2}', False), ("[1]", False), ("null", False), ("", False), ("1", False), ('{"a": 1', False)])
def test_exactly_one_json_object(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t STRING").select(parse_object(F.col("t"), "a VARIANT").alias("o"))
    assert row.select(is_json_object(F.col("o"))).first()[0] is ok


@pytest.mark.parametrize("text, size", [("[1, 2]", 2), ("[]", 0), ("[1] <b>error</b> []", None), ("[1], [2]", None), ("{}", None), ("", None)])
def test_exactly_one_json_array(spark, text, size):
    parsed = spark.createDataFrame([(text,)], "t STRING").select(parse_array(F.col("t")).alias("a"))
    assert parsed.select(F.when(F.col("a").isNotNull(), F.size("a"))).first()[0] == size


def test_an_id_may_have_an_exponent(spark):
    got = parse_payloads(messages(spark, ['{"Product_id": 1e7, "Temp_now": 1}', '{"Product_id": 1.5e0, "Temp_now": 1}'])).orderBy("message_id")
    assert [r["Product_id"] for r in got.collect()] == [10_000_000, None]


def write_messages(spark, folder, ids, published):
    rows = [(i, published, reading(i % 60)) for i in ids]
    spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, payload BINARY").coalesce(1).write.mode("append").parquet(str(folder))


def test_alerts_a_whole_gap_apart_are_two_sessions(spark):
    at = [T0, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=9, seconds=59)]
    got = alert_sessions(spark.createDataFrame([("T", "Warning", t) for t in at], "Rfid_id STRING, status STRING, event_ts TIMESTAMP"))
    rows = sorted((r["alerts"], (r["session_end"] - r["session_start"]).total_seconds()) for r in got.collect())
    assert rows == [(1, 300.0), (2, 599.0)]


def test_infinite_temperatures_are_numbers_in_messages(spark):
    text = spark.createDataFrame([(math.inf,)], "Temp_now DOUBLE").select(bare_temperature(F.to_json(F.struct("Temp_now")))).first()[0]
    assert text == '{"Temp_now":Infinity}'


def test_bad_route_files_are_kept_with_their_reason(spark, tmp_path):
    rows = [("a.json", '["1,2", "3,4"]'), ("b.json", "[1]"), ("c.json", "{}")]
    spark.createDataFrame(rows, "file_name STRING, body STRING").write.parquet(str(tmp_path / "route_files.parquet"))
    assert jobs.source_routes(spark, str(tmp_path), str(tmp_path / "rejects")).count() == 2
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()} == {("b.json", "non_string_waypoint"), ("c.json", "not_an_array")}


def test_new_limits_change_the_status_and_rejects_keep_their_payload(spark, tmp_path):
    snapshots = [(1, dt.datetime(2026, 3, 1), '[{"min_temp": 0, "max_temp": 9}]'), (2, dt.datetime(2026, 3, 9), '[{"min_temp": 0, "max_temp": 50}]')]
    spark.createDataFrame(snapshots, "snapshot_id BIGINT, fetched_at TIMESTAMP, body STRING").write.parquet(str(tmp_path / "supplier_snapshots.parquet"))
    bodies = [reading(1), reading(2).replace(b"50.0", b"5.0"), reading(3).replace(b"50.0", b"50.5"), bytearray(b"{oops")]
    rows = [(i, dt.datetime(2026, 3, 2), body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, payload BINARY").write.parquet(str(tmp_path / "tag_messages.parquet"))
    (changed,) = jobs.reclassify_with_new_limits(spark, str(tmp_path)).collect()
    assert (changed["message_id"], changed["old_status"], changed["new_status"]) == (0, "Warning", "Ok")
    (alert,) = jobs.alert_readings(spark, str(tmp_path)).collect()
    assert (alert["message_id"], alert["Temp_now"], alert["max_temp"]) == (2, 50.5, 50.0)
    (reject,) = jobs.quarantine_messages(spark, str(tmp_path)).collect()
    assert (reject["message_id"], reject["reject_reason"]) == (3, "malformed") and b"{oops" in [bytes(v) for v in reject if isinstance(v, (bytes, bytearray))]
