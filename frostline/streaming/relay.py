"""The alert relay: forward every complete Warning message from the admin topic.

    admin envelopes -> dedup ids -> foreachBatch:
        decode (strict base64, UTF-8, one JSON object)
          -> Warning payloads -> alert topic (atomic per batch) + delivery log
          -> malformed envelopes -> quarantine with their message id

The payload is forwarded unchanged, unknown keys included.  A replayed batch
is skipped by the topic and rewrites the same log partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.alerts import decode_envelopes, keep_alerts
from frostline.sinks import topic
from frostline.streaming.common import (batch_key, dedup_by_id, each_batch, run_available_now,
                                        write_batch_partition)


@dataclass
class RelayOutputs:
    root: str

    @property
    def alert_topic(self) -> str:
        return f"{self.root}/alert_topic"

    @property
    def delivered(self) -> str:
        return f"{self.root}/delivered"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def relay_batch(spark: SparkSession, batch: DataFrame, key: str, out: RelayOutputs) -> None:
    decoded = decode_envelopes(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if decoded.isEmpty():
            return
        alerts = keep_alerts(decoded).select("message_id", "payload")
        write_batch_partition(alerts, out.delivered, key)
        topic.publish_batch(spark, alerts.select(F.col("payload").alias("value")), out.alert_topic, key)
        bad = decoded.where(F.col("decode_error").isNotNull()).select("message_id", "publish_time", "data",
                                                                       "decode_error")
        write_batch_partition(bad, out.quarantine, key)
    finally:
        decoded.unpersist()


def start_relay(spark: SparkSession, envelopes: DataFrame, out: RelayOutputs) -> StreamingQuery:
    deduped = dedup_by_id(envelopes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        relay_batch(spark, batch, batch_key(out.checkpoint, batch_id), out)

    return run_available_now(deduped.writeStream.foreachBatch(each_batch(handle)), out.checkpoint)
