"""Check sent statuses against the supplier limits that held when each message was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.codecs import parse_object
from frostline.functions.json_fields import as_string, as_timestamp_ntz
from frostline.functions.timetext import ntz_micros
from frostline.operators.alerts import ALERT_STATUS, decode_envelopes
from frostline.operators.classify import OK
from frostline.operators.parse import distinct_messages, parse_payloads
from frostline.plans.asof_limits import judge_as_of


def wrong_statuses(envelopes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Messages whose status hid an excursion ('missed') or reported one that was none ('false').

    Messages that cannot be judged under the limits of their processing time
    are left out.
    """
    decoded = decode_envelopes(envelopes).where(F.col("decode_error").isNull())
    sent = distinct_messages(decoded.select("message_id", "payload", F.col("status").alias("sent")))
    processed = as_string(parse_object(F.col("payload"), "processing_time VARIANT")["processing_time"])
    parsed = parse_payloads(sent.withColumn("processed_at", F.timestamp_micros(ntz_micros(as_timestamp_ntz(processed)))), "payload")
    judged = judge_as_of(parsed, snapshots, at="processed_at").where(F.col("reject_reason").isNull())
    raised = F.coalesce(F.col("sent") == ALERT_STATUS, F.lit(False))
    outcome = F.when((F.col("status") == ALERT_STATUS) & ~raised, "missed").when((F.col("status") == OK) & raised, "false")
    return judged.withColumn("outcome", outcome).where(F.col("outcome").isNotNull()).select(
        "message_id", "Rfid_id", "Product_id", "Temp_now", "min_temp", "max_temp", F.col("sent").alias("status"), "outcome")
