"""Envelope decoding, the alert filter, notices and the excursion log.

Envelopes and readings here are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from frostline.operators.alerts import decode_envelopes, excursion_rows, keep_alerts, with_alert_text

UTC = dt.timezone.utc


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def envelopes(spark, datas):
    rows = [(i, dt.datetime(2026, 3, 1, tzinfo=UTC), d) for i, d in enumerate(datas, start=1)]
    return spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, data STRING")


def test_decoding_and_filter(spark):
    warning = json.dumps({"Rfid_id": "t1", "Temp_now": 9.5, "status": "Warning", "route_note": "x" * 50})
    padded = b64('{"status": "Warning" }')
    assert padded.endswith("==")
    unpadded = padded.rstrip("=")
    datas = [
        b64(warning),
        b64(json.dumps({"Rfid_id": "t2", "Temp_now": 1.0, "status": "warning"})),
        b64(json.dumps({"Rfid_id": "t3", "Temp_now": 1.0, "status": " Warning"})),
        b64(json.dumps({"Rfid_id": "t4", "Temp_now": 1.0, "status": "Ok"})),
        b64(json.dumps({"Rfid_id": "t5", "Temp_now": 1.0})),
        b64(json.dumps({"Temp_now": -20.5, "status": "Warning"})),
        "a",
        unpadded,
        b64("[1]"),
        base64.b64encode(b"\xff\xfe").decode(),
        "not base64!",
    ]
    decoded = decode_envelopes(envelopes(spark, datas)).orderBy("message_id").collect()
    assert [r["decode_error"] for r in decoded] == [None] * 6 + ["malformed"] * 5
    assert decoded[0]["payload"] == warning
    assert [r["status"] for r in decoded[:6]] == ["Warning", "warning", " Warning", "Ok", None, "Warning"]
    alerts = keep_alerts(decode_envelopes(envelopes(spark, datas))).orderBy("message_id").collect()
    assert [r["message_id"] for r in alerts] == [1, 6]


def test_alert_text_formats_numbers_like_python(spark):
    values = [3.0, 12.45, -18.5, 0.0001, 12345678.9, 1e16, 1.5e-5, float("nan"), None]
    rows = [(i, "t" if i else None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "message_id BIGINT, Rfid_id STRING, Temp_now DOUBLE")
    got = {r["message_id"]: r["alert_text"] for r in with_alert_text(df).collect()}
    for i, v in enumerate(values):
        tag = "t" if i else None
        assert got[i] == f"Warning: Rfid {tag} temperature is out of range. Value: {v} degrees."


def test_excursion_direction(spark):
    rows = [(1, "t", 1, 2.0, 4.0, 1.0), (2, "t", 1, 2.0, 4.0, 5.0), (3, "t", 1, 2.0, 4.0, float("nan")),
            (4, "t", 1, 5.0, 1.0, 3.0), (5, "t", 1, 2.0, 4.0, float("inf")), (6, "t", 1, 2.0, 4.0, 3.0)]
    df = (spark.createDataFrame(rows, "message_id BIGINT, Rfid_id STRING, Product_id BIGINT, min_temp DOUBLE, "
                                      "max_temp DOUBLE, Temp_now DOUBLE")
          .withColumn("status", F.when(F.col("message_id") == 6, "Ok").otherwise("Warning"))
          .withColumn("Measurement_time", F.lit(None).cast("timestamp_ntz")))
    got = {r["message_id"]: r["direction"] for r in excursion_rows(df).collect()}
    assert got == {1: "low", 2: "high", 3: "invalid", 4: "low", 5: "high"}
