"""Delivery to destinations that the caller names, and forwarding of undeclared fields.

All messages are made up for the tests.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frostline.functions.codecs import parse_array, parse_object, with_members
from frostline.sinks.destinations import ConnectorSink, FolderTable, WarehouseTable
from frostline.streaming.delivery import start_delivery
from tests.helpers import messages

LIMITS_DDL = "Product_id BIGINT, min_temp DOUBLE, max_temp DOUBLE, limits_valid BOOLEAN"


@pytest.mark.parametrize("text, valid", [
    ('{"a":1,"_end":5}', True), ('{"a":1,"_end":{"b":[1]}}', True), ('{"a":1},{"_end":1}]xyz', False), ('{"_end":"x"}', True),
    ('{"a":1}]', False), ('{"a":1},{"a":2}', False), ("", False), (" {} ", True)])
def test_an_object_may_have_any_keys(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t STRING").select(parse_object(F.col("t"), "a VARIANT").isNotNull().alias("ok")).first()
    assert row["ok"] == valid


@pytest.mark.parametrize("text, valid", [("[1],0]xyz", False), ("[1]", True), ("[]", True), ('["0"]', True), ("[1],[2]", False)])
def test_an_array_ends_the_text(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t STRING").select(parse_array(F.col("t")).isNotNull().alias("ok")).first()
    assert row["ok"] == valid


@pytest.mark.parametrize("text", [
    '{}', ' { } ', '{"a":{"status":"x","b":[1,{"status":2}]},"status":"old"}', '{"stat\\u0075s":[1,2],"n":null}', '{"status":1,"b":"}","status":2}\n',
    '{"x":NaN,"big":123456789012345678901234567890.125,"t":"a\\"status\\":1, {"}', '{"processing_time":{"a":1},"z":-Infinity,"é\\\\":"\\\\"}'])
def test_members_are_set_and_all_others_kept(spark, text):
    row = spark.createDataFrame([(text,)], "t STRING").select(with_members(F.col("t"), {"processing_time": F.lit("now"), "status": F.lit("Ok")}).alias("v")).first()
    pairs = []
    got = json.loads(row["v"], object_pairs_hook=lambda p: pairs.append(p) or dict(p), parse_float=str, parse_constant=str)
    expected = {**json.loads(text, parse_float=str, parse_constant=str), "processing_time": "now", "status": "Ok"}
    assert got == expected
    assert Counter(k for k, _ in pairs[-1])["status"] == 1


def payloads():
    base = {"Rfid_id": "t1", "Product_id": 1, "Name": "n", "Measurement_time": "2026-03-01 08:00:00", "Temp_now": 3.0, "Trip_time": "2026-03-01 07:00:00", "Location": ""}
    return [base, {**base, "Temp_now": 9.5, "diag": "x" * 3000, "deep": {"a": [None]}}, {**base, "Product_id": "1", "status": "old"}, "junk", {**base, "Product_id": 99}]


def run(spark, source, root, history, topics, **more):
    limits = spark.createDataFrame([(1, 2.0, 4.0, True)], LIMITS_DDL)
    stream = spark.readStream.schema("message_id BIGINT, publish_time TIMESTAMP, value BINARY").parquet(source)
    start_delivery(spark, stream, lambda: limits, history, topics, root, **more)


def test_destinations_can_be_exchanged_and_restarts_lose_nothing(spark, tmp_path):
    source = str(tmp_path / "source")
    all_messages = messages(spark, payloads()).unionAll(messages(spark, payloads()[:1]))  # one delivered twice
    all_messages.where("message_id <= 2").write.parquet(source)
    name = "delivered_history"
    into = {
        "a": (WarehouseTable(name, str(tmp_path / "warehouse")), FolderTable(str(tmp_path / "topics"))),
        "b": (FolderTable(str(tmp_path / "history")), ConnectorSink("json", {"path": str(tmp_path / "broker")}, str(tmp_path / "ledger"))),
    }
    for root, (history, topics) in into.items():
        run(spark, source, str(tmp_path / root), history, topics)
    all_messages.where("message_id > 2").write.mode("append").parquet(source)
    for root, (history, topics) in into.items():
        run(spark, source, str(tmp_path / root), history, topics)
        run(spark, source, str(tmp_path / root), history, topics)  # nothing new
    columns = ["Product_id", "Temp_now", "Status"]
    stored = [sorted(map(tuple, into[r][0].read(spark).select(*columns).collect())) for r in into]
    assert stored[0] == stored[1] == [(1, 3.0, "Ok"), (1, 3.0, "Ok"), (1, 9.5, "Warning")]
    clock = lambda value: {k: v for k, v in json.loads(value).items() if k != "processing_time"}
    sent = [sorted((r["topic"], r["key"], repr(clock(r["value"]))) for r in rows.select("topic", "key", "value").collect())
            for rows in (into["a"][1].read(spark), spark.read.json(str(tmp_path / "broker")))]
    assert sent[0] == sent[1] and [s[:2] for s in sent[0]] == [("admin_output", "1"), ("admin_output", "2"), ("admin_output", "3"), ("alert_output", "2")]
    rejects = spark.read.parquet(str(tmp_path / "a" / "quarantine")).select("message_id", "reject_reason", "payload").collect()
    assert sorted((r[0], r[1]) for r in rejects) == [(4, "malformed"), (5, "unknown_product")]
    assert {bytes(r[2]) for r in rejects if r[0] == 4} == {b"junk"}
    spark.sql(f"DROP TABLE {name}")


def test_a_batch_written_again_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("t", "1", "v")], "topic STRING, key STRING, value STRING")
    folder, broker = FolderTable(str(tmp_path / "f")), ConnectorSink("parquet", {"path": str(tmp_path / "b")}, str(tmp_path / "l"))
    for sink in (folder, broker):
        sink.create(spark, "topic STRING, key STRING, value STRING")
        for key in ("run-0", "run-0", "run-1"):
            sink.write(rows, key)
    assert folder.read(spark).count() == 2 and spark.read.parquet(str(tmp_path / "b")).count() == 2
