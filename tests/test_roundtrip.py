"""Encoding then parsing a classified row gives its values back.

Readings are generated by Hypothesis for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.operators.history import encode_history
from frostline.operators.parse import parse_payloads
from tests.helpers import same

HISTORY_DDL = ("Product_id BIGINT, Rfid_id STRING, Name STRING, Temp_now DOUBLE, Status STRING, "
               "Measurement_time STRING, Processing_time STRING, Trip_time STRING, Location STRING")

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
temps = st.one_of(st.floats(allow_nan=True, allow_infinity=True, width=64),
                  st.floats(min_value=-40, max_value=40).map(lambda v: round(v, 2)))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 1, 1))
                  .map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S.%f")))
rows = st.tuples(st.integers(min_value=-2**40, max_value=2**40), text, text, temps, st.sampled_from(["Ok", "Warning"]),
                 times, times, times, text)


@settings(max_examples=5, deadline=None)
@given(st.lists(rows, min_size=1, max_size=20))
def test_encode_then_parse_restores_the_reading(spark, batch):
    df = spark.createDataFrame(batch, HISTORY_DDL)
    encoded = encode_history(df).withColumn("message_id", F.monotonically_increasing_id())
    msgs = encoded.select("message_id", F.current_timestamp().alias("publish_time"),
                          F.encode("value", "UTF-8").alias("value"))
    got = sorted(parse_payloads(msgs).collect(), key=lambda r: r["message_id"])
    assert len(got) == len(batch)
    for r, src in zip(got, batch):
        assert r["reject_reason"] is None
        assert (r["Product_id"], r["Rfid_id"], r["Name"], r["Location"]) == (src[0], src[1], src[2], src[8])
        assert same(r["Temp_now"], src[3])
        assert (r["Measurement_time_text"], r["Trip_time_text"]) == (src[5], src[7])
