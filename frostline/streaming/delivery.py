"""Deliver classified readings to destinations that the caller names.

Every message of the input topic is parsed and judged once.  Each accepted
reading gives one history row and one record for the admin topic; a Warning
gives a second record, with the same value, for the alert topic.  Records have
the columns ``topic, key, value``, as brokers take them, so one destination
serves all topics.  Rejected messages stay in a quarantine next to the
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.codecs import json_object_text, utf8_text, with_members
from frostline.functions.timetext import render_time
from frostline.operators.classify import WARNING
from frostline.operators.history import HISTORY_COLUMNS, bare_temperature, history_rows
from frostline.plans.monitor import classify_messages
from frostline.sinks.destinations import Destination, FolderTable
from frostline.sinks.history import HISTORY_DDL
from frostline.streaming.common import batch_clock, batch_key, batch_limits, dedup_by_id, each_batch, run_available_now

ADMIN_TOPIC = "admin_output"
ALERT_TOPIC = "alert_output"
RECORD_DDL = "topic STRING, key STRING, value STRING"
QUARANTINE_DDL = "message_id BIGINT, publish_time TIMESTAMP, reject_reason STRING, payload BINARY"


def declared_fields_value() -> Column:
    """The seven reading fields with ``processing_time`` and ``status`` as one JSON object."""
    return bare_temperature(json_object_text(
        "Rfid_id", "Product_id", "Name", F.col("Measurement_time_text").alias("Measurement_time"), "Temp_now",
        F.col("Trip_time_text").alias("Trip_time"), "Location", render_time(F.col("processing_time")).alias("processing_time"), "status"))


def every_field_value() -> Column:
    """The message's own JSON object, all its fields as received, with ``processing_time`` and ``status`` set."""
    return with_members(utf8_text(F.col("value")), {"processing_time": render_time(F.col("processing_time")), "status": F.col("status")})


def topic_records(judged: DataFrame, value: Column, alerts: bool = True) -> DataFrame:
    """One record for each accepted reading, and with ``alerts`` one more for each Warning."""
    topics = F.when(F.lit(alerts) & (F.col("status") == WARNING), F.array(F.lit(ADMIN_TOPIC), F.lit(ALERT_TOPIC))).otherwise(F.array(F.lit(ADMIN_TOPIC)))
    accepted = judged.where(F.col("reject_reason").isNull())
    return accepted.select(F.col("message_id").cast("string").alias("key"), value.alias("value"), topics.alias("_topics")).select(
        F.explode("_topics").alias("topic"), "key", "value")


def start_delivery(spark: SparkSession, messages: DataFrame, limits_loader: Callable[[], DataFrame], history: Destination,
                   topics: Destination, root: str, value: Column | None = None, alerts: bool = True) -> StreamingQuery:
    """Classify all waiting messages and deliver them, going on from the checkpoint under ``root``.

    ``value`` makes the records' text from a judged message
    (:func:`declared_fields_value` by default).  Without ``alerts`` only the
    admin topic is served, for a relay to pick the alerts from.  The limits are loaded anew for
    every batch; the clock and limits of a batch are those of its first attempt.
    """
    value = declared_fields_value() if value is None else value
    quarantine, checkpoint, stamps = FolderTable(f"{root}/quarantine"), f"{root}/_checkpoint", f"{root}/_stamps"
    history.create(spark, HISTORY_DDL)
    topics.create(spark, RECORD_DDL)
    quarantine.create(spark, QUARANTINE_DDL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        judged = classify_messages(batch, batch_limits(spark, stamps, key, limits_loader), distinct=False, clock=batch_clock(spark, stamps, key))
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            history.write(history_rows(judged).select(*HISTORY_COLUMNS), key)
            topics.write(topic_records(judged, value, alerts).select("topic", "key", "value"), key)
            rejects = judged.where(F.col("reject_reason").isNotNull())
            quarantine.write(rejects.select("message_id", "publish_time", "reject_reason", F.col("value").alias("payload")), key)
        finally:
            judged.unpersist()

    return run_available_now(dedup_by_id(messages).writeStream.foreachBatch(each_batch(handle)), checkpoint)
