"""Event-time aggregations over the live stream of classified readings.

Truck times are zone-less; they are read as UTC instants for watermarks and
windows, so windows align to the hour in UTC, and reported back zone-less.

* Tumbling and sliding windows run in **update** mode: each micro-batch
  writes the windows it changed to an update log (one idempotent partition
  per batch) and readers take the newest version of each window.  Window
  state is evicted once the watermark passes, so it stays bounded.
* Session windows only support **append** mode: finished sessions are
  written as the watermark passes them; sessions still open when the stream
  stops are read from the checkpointed state store, so the result covers
  every row without waiting for more data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.timetext import instant_to_utc_ntz
from frostline.operators.classify import judge
from frostline.operators.excursions import finite
from frostline.operators.parse import parse_payloads
from frostline.session import path_exists, sized_broadcast
from frostline.streaming.common import (batch_key, each_batch, event_instant, latest_per_key, read_batches,
                                        run_available_now, write_batch_partition)

EVENT_DELAY = "24 hours"


def accepted_stream(messages: DataFrame, limits: DataFrame, delay: str = EVENT_DELAY) -> DataFrame:
    """Accepted, classified readings of a message stream (one row per id), with ``event_ts``.

    A query may define one watermark, and the aggregations need it on event
    time; redeliveries share their original's measurement time, so the id
    dedup runs within the same event-time watermark.
    """
    # Hash-partition on the id before parsing: parsing runs on all cores even
    # when the source is one large file, and the id dedup below reuses this
    # partitioning instead of shuffling again.
    judged = judge(parse_payloads(messages.repartition("message_id")), limits)
    accepted = (judged.where(F.col("reject_reason").isNull() & F.col("Measurement_time").isNotNull())
                .withColumn("event_ts", event_instant(F.col("Measurement_time"))))
    return accepted.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["message_id"])


def _update_log_query(agg: DataFrame, path: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_key(checkpoint, batch_id))

    writer = agg.writeStream.outputMode("update").foreachBatch(each_batch(handle, persist=True))
    run_available_now(writer, checkpoint)


def windowed_stats(accepted: DataFrame) -> DataFrame:
    """Per product and 5-minute tumbling window: readings, warnings, finite min/max/mean."""
    temp = finite(F.col("Temp_now"))
    return (accepted
            .groupBy(F.window("event_ts", "5 minutes").alias("w"), "Product_id")
            .agg(F.count("*").alias("readings"),
                 F.count(F.when(F.col("status") == "Warning", 1)).alias("warnings"),
                 F.min(temp).alias("min_temp"), F.max(temp).alias("max_temp"), F.avg(temp).alias("avg_temp"))
            .select(instant_to_utc_ntz(F.col("w.start")).alias("window_start"),
                    instant_to_utc_ntz(F.col("w.end")).alias("window_end"),
                    "Product_id", "readings", "warnings", "min_temp", "max_temp", "avg_temp"))


def run_windowed_stats(spark: SparkSession, messages: DataFrame, limits: DataFrame, root: str) -> DataFrame:
    """Run the windowed statistics to the end of the input; return the final windows."""
    _update_log_query(windowed_stats(accepted_stream(messages, limits)), f"{root}/windows", f"{root}/_checkpoint")
    log = read_batches(spark, f"{root}/windows",
                       "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, Product_id BIGINT, readings BIGINT, "
                       "warnings BIGINT, min_temp DOUBLE, max_temp DOUBLE, avg_temp DOUBLE, batch_key STRING")
    return latest_per_key(log, ["window_start", "Product_id"])


def route_alert_rate(accepted: DataFrame, trips: DataFrame) -> DataFrame:
    """Per route and 15-minute window sliding every 5 minutes: readings and warnings.

    Readings join trips (a static table, broadcast after a size check) by
    ``Trip_time = trip_start``; a reading matching several trips counts for each.
    """
    t = sized_broadcast(trips.select("trip_start", "route_file"))
    joined = accepted.join(t, F.col("Trip_time") == F.col("trip_start"), "inner")
    return (joined
            .groupBy(F.window("event_ts", "15 minutes", "5 minutes").alias("w"), "route_file")
            .agg(F.count("*").alias("readings"),
                 F.count(F.when(F.col("status") == "Warning", 1)).alias("warnings"))
            .select(instant_to_utc_ntz(F.col("w.start")).alias("window_start"),
                    instant_to_utc_ntz(F.col("w.end")).alias("window_end"),
                    "route_file", "readings", "warnings"))


def run_route_alert_rate(spark: SparkSession, messages: DataFrame, limits: DataFrame, trips: DataFrame,
                         root: str) -> DataFrame:
    _update_log_query(route_alert_rate(accepted_stream(messages, limits), trips), f"{root}/windows",
                      f"{root}/_checkpoint")
    log = read_batches(spark, f"{root}/windows",
                       "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, route_file STRING, readings BIGINT, "
                       "warnings BIGINT, batch_key STRING")
    return latest_per_key(log, ["window_start", "route_file"])


# Alerts exactly five minutes apart are two sessions; session windows join those up to the gap.
SESSION_GAP_MICROS = 5 * 60 * 1_000_000


def session_end(end: Column) -> Column:
    """The last alert plus the whole gap, as a zone-less time."""
    return instant_to_utc_ntz(F.timestamp_micros(F.unix_micros(end) + 1))


def alert_sessions(accepted: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Per tag, Warning readings less than ``gap_micros`` apart form one session."""
    warn = accepted.where((F.col("status") == "Warning") & F.col("Rfid_id").isNotNull())
    return (warn
            .groupBy("Rfid_id", F.session_window("event_ts", f"{gap_micros - 1} microseconds").alias("s"))
            .agg(F.count("*").alias("alerts"))
            .select("Rfid_id", instant_to_utc_ntz(F.col("s.start")).alias("session_start"),
                    session_end(F.col("s.end")).alias("session_end"), "alerts"))


def _open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions still open in the state store of the session operator."""
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    op = [r for r in meta if "session" in str(r["operatorName"]).lower()]
    if not op:
        return spark.createDataFrame([], "Rfid_id STRING, session_start TIMESTAMP_NTZ, "
                                         "session_end TIMESTAMP_NTZ, alerts BIGINT")
    state = (spark.read.format("statestore").option("operatorId", op[0]["operatorId"])
             .load(checkpoint))
    # The state row holds the grouping key, the session struct and the
    # aggregation buffer under Spark's own names; pick them by type.
    fields = state.schema["value"].dataType.fields
    window_field = next(f.name for f in fields if f.dataType.typeName() == "struct")
    count_field = next(f.name for f in fields if f.dataType.typeName() == "long")
    return state.select(
        F.col("value.Rfid_id").alias("Rfid_id"),
        instant_to_utc_ntz(F.col(f"value.`{window_field}`.start")).alias("session_start"),
        session_end(F.col(f"value.`{window_field}`.end")).alias("session_end"),
        F.col(f"value.`{count_field}`").alias("alerts"))


def run_alert_sessions(spark: SparkSession, messages: DataFrame, limits: DataFrame, root: str) -> DataFrame:
    """Run the session query to the end of the input; return finished plus open sessions."""
    checkpoint = f"{root}/_checkpoint"
    sessions = alert_sessions(accepted_stream(messages, limits))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{root}/sessions", batch_key(checkpoint, batch_id))

    writer = sessions.writeStream.outputMode("append").foreachBatch(each_batch(handle, persist=True))
    run_available_now(writer, checkpoint)
    done = read_batches(spark, f"{root}/sessions",
                        "Rfid_id STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, alerts BIGINT, "
                        "batch_key STRING").drop("batch_key")
    if not path_exists(spark, f"{checkpoint}/state"):
        return done
    return done.unionByName(_open_sessions(spark, checkpoint))
