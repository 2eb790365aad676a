"""Merge sinks: keyed tables updated by upsert from each micro-batch.

Plain Parquet has no MERGE, so both tables are versioned
(:mod:`frostline.sinks.versioned`):

* **History upsert** (keyed by reading identity, grows with the data): a batch
  is appended as a segment of its own, and readers take the newest row of each
  identity.  Stored rows are only rewritten when segments are merged.
* **Tag state** (one row per tag, a dimension-sized table): every batch writes
  a complete new version, with the batch noted in it, so counters are never
  applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators.history import HISTORY_COLUMNS
from frostline.sinks.history import HISTORY_DDL
from frostline.sinks.versioned import VersionedTable

IDENTITY = ["Product_id", "Rfid_id", "Measurement_time", "Trip_time"]
UPSERT_COLUMNS = HISTORY_COLUMNS + ["message_id", "publish_time"]


def _newest_per_identity(rows: DataFrame) -> DataFrame:
    rest = [c for c in UPSERT_COLUMNS if c not in IDENTITY]
    best = F.max(F.struct("publish_time", "message_id", *[c for c in rest if c not in ("publish_time", "message_id")]))
    return rows.groupBy(*IDENTITY).agg(best.alias("_b")).select(
        *IDENTITY, *[F.col(f"_b.{c}").alias(c) for c in rest])


def merge_history(spark: SparkSession, batch_rows: DataFrame, table: str, batch_key: str) -> bool:
    """Upsert ``batch_rows`` (history columns + message_id, publish_time) into ``table``; False if applied before."""
    return VersionedTable(spark, table).upsert(batch_rows.select(*UPSERT_COLUMNS), batch_key, _newest_per_identity)


def read_merged_history(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of each reading identity, with its ``message_id`` and ``publish_time``."""
    stored = VersionedTable(spark, table)
    segments = stored.current().segments
    if not segments:
        return spark.createDataFrame([], f"{HISTORY_DDL}, message_id BIGINT, publish_time TIMESTAMP")
    rows = stored.read(segments).select(*UPSERT_COLUMNS)
    return rows if len(segments) == 1 else _newest_per_identity(rows).select(*UPSERT_COLUMNS)


TAG_STATE_COLUMNS = ["Rfid_id", "Product_id", "Temp_now", "Status", "Measurement_time", "Location",
                     "readings_seen", "warnings_seen"]


def _tag_delta(accepted: DataFrame) -> DataFrame:
    rows = accepted.where(F.col("Rfid_id").isNotNull() & F.col("Measurement_time").isNotNull())
    return rows.groupBy("Rfid_id").agg(
        F.max(F.struct("Measurement_time", "publish_time", "message_id", "Product_id", "Temp_now",
                       F.col("status").alias("Status"), "Location")).alias("latest"),
        F.count("*").alias("readings_seen"),
        F.count(F.when(F.col("status") == "Warning", 1)).alias("warnings_seen"))


def merge_tag_state(spark: SparkSession, accepted_batch: DataFrame, table: str, batch_key: str) -> bool:
    """Fold the batch ``batch_key`` into the tag state as its next version; False if already applied."""
    stored = VersionedTable(spark, table)
    version = stored.current()
    if version.holds(batch_key):
        return False
    delta = _tag_delta(accepted_batch)
    if version.segments:
        old = stored.read(version.segments).select(
            "Rfid_id",
            F.struct("Measurement_time", "publish_time", "message_id", "Product_id", "Temp_now", "Status",
                     "Location").alias("latest"),
            "readings_seen", "warnings_seen")
        delta = (delta.unionByName(old).groupBy("Rfid_id")
                 .agg(F.max("latest").alias("latest"), F.sum("readings_seen").alias("readings_seen"),
                      F.sum("warnings_seen").alias("warnings_seen")))
    state = stored.add_segment(delta.select("Rfid_id", "latest.*", "readings_seen", "warnings_seen"))
    stored.publish(version, [state], batch_key)
    return True


def read_tag_state(spark: SparkSession, table: str) -> DataFrame:
    stored = VersionedTable(spark, table)
    segments = stored.current().segments
    if not segments:
        return spark.createDataFrame([], "Rfid_id STRING, Product_id BIGINT, Temp_now DOUBLE, Status STRING, "
                                         "Measurement_time TIMESTAMP_NTZ, Location STRING, readings_seen BIGINT, "
                                         "warnings_seen BIGINT")
    return stored.read(segments).select(*TAG_STATE_COLUMNS)
