"""Tell drivers about alerts on their truck.

An alert of the admin topic goes to every truck with a trip that started at
the alert's ``Trip_time``.  Alerts without such a truck are kept as undelivered.
Both outputs are written once for each batch, from the same rows, so an alert
is in exactly one of them, also after a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.alerts import decode_envelopes, keep_alerts, with_alert_text
from frostline.operators.parse import parse_payloads
from frostline.session import path_exists, sized_broadcast
from frostline.sinks.destinations import FolderTable
from frostline.streaming.common import batch_key, dedup_by_id, each_batch, run_available_now

NOTICE_DDL = ("truck_id STRING, message_id BIGINT, Rfid_id STRING, Temp_now DOUBLE, Measurement_time TIMESTAMP_NTZ, "
              "Location STRING, alert_text STRING")
UNDELIVERED_DDL = "message_id BIGINT, payload STRING"
# Folders that trucks are dealt to, so that a truck's notices can be read
# alone without a folder for each truck.
TRUCK_FOLDERS = 32


def _folder(truck_id: Column) -> Column:
    return F.pmod(F.crc32(truck_id.cast("binary")), F.lit(TRUCK_FOLDERS)).cast("int")


@dataclass
class DriverAlerts:
    """Notices and undelivered alerts under one root."""

    root: str

    def __post_init__(self) -> None:
        self.notices = FolderTable(f"{self.root}/notices", partition_by=["truck_folder"])
        self.undelivered = FolderTable(f"{self.root}/undelivered")
        self.checkpoint = f"{self.root}/_checkpoint"

    def create(self, spark: SparkSession) -> None:
        self.notices.create(spark, f"{NOTICE_DDL}, truck_folder INT")
        self.undelivered.create(spark, UNDELIVERED_DDL)

    def for_truck(self, spark: SparkSession, truck_id: str) -> DataFrame:
        """All notices of one truck; only its folder is read."""
        folder = spark.range(1).select(_folder(F.lit(truck_id)).alias("f")).first()["f"]
        return self.notices.read(spark).where((F.col("truck_folder") == folder) & (F.col("truck_id") == truck_id)).drop("truck_folder")


def alerts_with_trucks(envelopes: DataFrame, trips: DataFrame) -> DataFrame:
    """One row for each alert and truck it concerns; ``truck_id`` is null where there is none."""
    alerts = with_alert_text(keep_alerts(decode_envelopes(envelopes))).select("message_id", "payload", "alert_text")
    trucks = trips.where(F.col("truck_id").isNotNull()).select("truck_id", F.col("trip_start").alias("Trip_time")).distinct()
    return parse_payloads(alerts, "payload").join(sized_broadcast(trucks), "Trip_time", "left")


def start_driver_alerts(spark: SparkSession, envelopes: DataFrame, load_trips: Callable[[], DataFrame], out: DriverAlerts) -> StreamingQuery:
    """Work off all waiting envelopes.  Trips are loaded anew for every batch and kept for its replay."""
    out.create(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(out.checkpoint, batch_id)
        trips = f"{out.root}/_trips/{key}"
        if not path_exists(spark, f"{trips}/_SUCCESS"):
            load_trips().select("truck_id", "trip_start").distinct().write.mode("overwrite").parquet(trips)
        rows = alerts_with_trucks(batch, spark.read.parquet(trips)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            notices = rows.where(F.col("truck_id").isNotNull()).withColumn("truck_folder", _folder(F.col("truck_id")))
            columns = ["truck_id", "message_id", "Rfid_id", "Temp_now", "Measurement_time", "Location", "alert_text", "truck_folder"]
            out.notices.write(notices.select(*columns).repartition("truck_folder"), key)
            out.undelivered.write(rows.where(F.col("truck_id").isNull()).select("message_id", "payload"), key)
        finally:
            rows.unpersist()

    return run_available_now(dedup_by_id(envelopes).writeStream.foreachBatch(each_batch(handle)), out.checkpoint)
