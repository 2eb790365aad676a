"""Ready-to-run jobs over the stored tables, one function per job.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet`` (``tag_messages``, ``measurements``, ``admin_envelopes``,
``trips``, ``route_files``, ``product_catalog``, ``supplier_snapshots``,
``history_schemas``) and returns a DataFrame.  Jobs that write (sinks,
rebuilds, streams) write under the session's work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Stream jobs live in :mod:`frostline.streaming.jobs`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.codecs import json_object_text
from frostline.functions.timetext import render_instant_utc, utc_date
from frostline.operators import alerts, approx, deviation, excursions, limits_audit, quality, recall, route_metrics
from frostline.operators.alert_positions import alert_positions as nearest_positions
from frostline.operators.classify import attach_limits, judge, rejected_value
from frostline.operators.history import (HISTORY_COLUMNS, bare_temperature, conform, encode_history, history_rows,
                                         stamp_processing_time)
from frostline.operators.parse import distinct_messages, parse_payloads
from frostline.operators.readings import assemble, attach_catalog, locate_measurements
from frostline.plans.asof_limits import judge_as_of
from frostline.plans.monitor import (accepted_readings, judged_messages, load_current_limits, load_messages,
                                     parsed_messages)
from frostline.plans.status_audit import wrong_statuses
from frostline.session import fresh_dir, materialize, path_exists, read_table, spread, table_path
from frostline.sinks import files, history, topic
from frostline.sources.catalog import read_catalog
from frostline.sources.messages import MESSAGE_SCHEMA, read_distinct_messages, read_envelopes, read_messages, read_topic_folder
from frostline.sources.routes import parse_routes, route_rejects
from frostline.sources.schemas import HISTORY_SCHEMA_NAME, declared_fields

PARSED_OUTPUT = ["message_id", "publish_time", "Rfid_id", "Product_id", "Name", "Measurement_time", "Temp_now",
                 "Trip_time", "Location", "reject_reason"]


# ---------------------------------------------------------------- inputs

def _catalog(spark: SparkSession, d: str) -> DataFrame:
    return read_catalog(spark, table_path(d, "product_catalog"))


def _routes(spark: SparkSession, d: str) -> DataFrame:
    return parse_routes(read_table(spark, d, "route_files"))


def _trips(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "trips")


def _measurements(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "measurements")


def _envelopes(spark: SparkSession, d: str) -> DataFrame:
    return read_envelopes(spark, table_path(d, "admin_envelopes"))


def _snapshots(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "supplier_snapshots")


def _tracked(spark: SparkSession, d: str) -> DataFrame:
    """``message_id, trip_id, Measurement_time, Location`` of every position message, each id once."""
    tracked = spark.read.schema(f"{MESSAGE_SCHEMA}, trip_id BIGINT").parquet(table_path(d, "tracked_messages"))
    return distinct_messages(parse_payloads(spread(tracked, "message_id"), "payload").select("message_id", "trip_id", "Measurement_time", "Location"))


# ---------------------------------------------------------------- sources

def source_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored input-topic message, declared schema, nothing parsed or dropped."""
    return read_messages(spark, table_path(data_dir, "tag_messages"))


def source_supplier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed ranges of the newest valid supplier response, keyed by product."""
    return load_current_limits(spark, data_dir)


def source_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag, id and name per product, values unchanged."""
    return _catalog(spark, data_dir)


def source_routes(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Ordered waypoint rows, one route per file.

    Files that hold no valid route are appended with their reason to the table
    at ``rejects_path`` (a fresh one in the work folder by default).
    """
    rejects = route_rejects(read_table(spark, data_dir, "route_files"))
    rejects.write.mode("append").parquet(rejects_path or fresh_dir(spark, "route-rejects"))
    return _routes(spark, data_dir)


# ---------------------------------------------------------------- parse and classify

def alert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which readings broke their product's temperature range?

    Accepted readings (one per message id) classified 'Warning' against the
    current supplier limits, with the limits they broke.
    """
    judged = judged_messages(spark, data_dir).where(F.col("status") == "Warning")
    return judged.select("message_id", "publish_time", "Rfid_id", "Product_id", "Name", "Temp_now", "min_temp",
                         "max_temp", "Measurement_time", "Trip_time", "Location", "status")


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading rows for every message, unusable ones marked with a reason."""
    return parsed_messages(spark, data_dir).select(*PARSED_OUTPUT)


def join_supplier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings with their product's allowed range (left lookup)."""
    parsed = parsed_messages(spark, data_dir).where(F.col("reject_reason").isNull())
    joined = attach_limits(parsed, load_current_limits(spark, data_dir))
    return joined.select("message_id", "Product_id", "Temp_now", "min_temp", "max_temp", "limits_valid")


def reject_unclassifiable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the first reason it cannot be classified (null when it can)."""
    judged = judged_messages(spark, data_dir, distinct=False)
    return judged.select("message_id", "publish_time", "reject_reason")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages, one row per message id, with reason and original payload, kept for audit."""
    judged = judged_messages(spark, data_dir)
    return judged.where(F.col("reject_reason").isNotNull()).select(
        "message_id", "publish_time", "reject_reason", F.col("value").alias("payload"))


def classify_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok / Warning per classifiable message (repeats kept)."""
    judged = judged_messages(spark, data_dir, distinct=False).where(F.col("reject_reason").isNull())
    return judged.select("message_id", "Product_id", "Temp_now", "min_temp", "max_temp", "status")


def add_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings stamped with the job's processing clock."""
    stamped = stamp_processing_time(parsed_messages(spark, data_dir))
    return stamped.select("message_id", "processing_time", "reject_reason")


def excursion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag, violated range, value, direction and detection time for every Warning."""
    judged = judged_messages(spark, data_dir, distinct=False)
    return alerts.excursion_rows(judged, F.col("processing_time"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows as UTF-8 JSON message payloads, nulls kept."""
    return encode_history(history_rows(judged_messages(spark, data_dir)))


def conform_to_schema(spark: SparkSession, data_dir: str, schema_name: str = HISTORY_SCHEMA_NAME) -> DataFrame:
    """History rows shaped to a stored table schema document."""
    fields = declared_fields(read_table(spark, data_dir, "history_schemas"), schema_name)
    return conform(history_rows(judged_messages(spark, data_dir)), fields)


# ---------------------------------------------------------------- alerts

def decode_push_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admin-topic envelopes unwrapped, undecodable ones marked 'malformed'."""
    return alerts.decode_envelopes(_envelopes(spark, data_dir)).select(
        "message_id", "payload", "status", "Rfid_id", "Temp_now", "decode_error")


def filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded admin messages whose status is exactly 'Warning'."""
    return alerts.keep_alerts(alerts.decode_envelopes(_envelopes(spark, data_dir))).select("message_id", "payload")


def format_alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable notice for every alert."""
    kept = alerts.keep_alerts(alerts.decode_envelopes(_envelopes(spark, data_dir)))
    return alerts.with_alert_text(kept).select("message_id", "Rfid_id", "Temp_now", "alert_text")


# ---------------------------------------------------------------- measurements and routes

def join_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements with their catalog tag and product name (inner lookup)."""
    joined = attach_catalog(_measurements(spark, data_dir), _catalog(spark, data_dir))
    return joined.select("measurement_id", "product_id", "Rfid_id", "Product_name")


def asof_next_waypoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement with the first waypoint of its trip strictly after its time."""
    located = locate_measurements(_measurements(spark, data_dir), _trips(spark, data_dir),
                                  _routes(spark, data_dir))
    return located.select("measurement_id", "trip_id", "measured_at", "Location")


def assemble_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-field reading record for every measurement with a catalog product."""
    return assemble(_measurements(spark, data_dir), _catalog(spark, data_dir), _trips(spark, data_dir),
                    _routes(spark, data_dir))


def reading_value() -> Column:
    """The seven reading fields as one JSON object, nulls kept."""
    return bare_temperature(json_object_text("Rfid_id", "Product_id", "Name", "Measurement_time", "Temp_now", "Trip_time", "Location"))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble readings and publish them to an input-topic folder as JSON objects.

    Returns the assembled rows; the published batch is under the work folder.
    """
    rows = assemble_readings(spark, data_dir)
    values = rows.select(reading_value().alias("value"))
    topic.publish_batch(spark, values, fresh_dir(spark, "input-topic"), "publish-0")
    return rows


def export_route_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time every waypoint of every trip; export as JSON lines by trip start date."""
    sched = route_metrics.trip_schedules(_trips(spark, data_dir), _routes(spark, data_dir))
    out = fresh_dir(spark, "route-schedules")
    files.export_schedules(sched, out)
    return files.read_json_lines(spark, out, "trip_id BIGINT, pos INT, coordinate STRING, waypoint_time TIMESTAMP_NTZ") \
        .select("trip_id", "pos", "coordinate", "waypoint_time")


def route_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waypoints and great-circle length in km of every route file."""
    raw = read_table(spark, data_dir, "route_files")
    lengths = route_metrics.route_lengths(parse_routes(raw))
    return route_metrics.with_empty_routes(lengths, raw, route_rejects(raw))


def route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned stops along every route: runs of a repeated waypoint and their scheduled wait."""
    return route_metrics.route_stops(_routes(spark, data_dir))


def trip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each trip had got along its route by its last measurement."""
    return route_metrics.trip_progress(_trips(spark, data_dir), _routes(spark, data_dir),
                                       _measurements(spark, data_dir))


# ---------------------------------------------------------------- excursions and summaries

def excursion_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of out-of-range readings per product and measurement day."""
    return excursions.daily_excursion_rate(accepted_readings(spark, data_dir))


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive out-of-range readings per tag and trip."""
    return excursions.episodes(accepted_readings(spark, data_dir))


def time_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each tag spent out of range on each trip."""
    return excursions.time_out_of_range(accepted_readings(spark, data_dir))


def excursion_cost_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time out of range per product and day, weighted by readings."""
    return excursions.excursion_costs(accepted_readings(spark, data_dir))


def alert_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed and false alerts among the statuses sent to the admin topic."""
    return wrong_statuses(_envelopes(spark, data_dir), _snapshots(spark, data_dir))


def late_delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish day, how many first deliveries came more than a day late."""
    return quality.late_delivery_backlog(read_table(spark, data_dir, "delivery_log"))


def trip_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip and product: counts, extremes, mean and time span."""
    return excursions.trip_summary(accepted_readings(spark, data_dir))


def mean_kinetic_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kinetic temperature per trip and product."""
    return excursions.mean_kinetic_temperature(accepted_readings(spark, data_dir))


def trip_wide_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When several tags of one trip were out of range at once, a sign of a failing cooling unit."""
    return excursions.trip_wide_excursions(excursion_episodes(spark, data_dir))


def trip_cold_chain_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip and product: whether the cold chain held along the whole transport."""
    return excursions.cold_chain_certificates(accepted_readings(spark, data_dir), _trips(spark, data_dir), _routes(spark, data_dir))


def trip_route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every tracked position lies from its trip's route, to find trucks off their route."""
    return deviation.route_deviations(_tracked(spark, data_dir), _trips(spark, data_dir), _routes(spark, data_dir)).select(
        "message_id", "trip_id", "truck_id", "Measurement_time", "Location", "deviation_km")


def alert_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each temperature alert really happened, by the position its truck reported nearest in time."""
    return nearest_positions(alert_readings(spark, data_dir), _trips(spark, data_dir), _tracked(spark, data_dir))


def recall_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All goods on board while a trip's cooling was failing, to decide what to recall."""
    return recall.recall_candidates(accepted_readings(spark, data_dir))


def truck_excess_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks whose goods were out of range more often than the same products elsewhere, a sign of weak cooling."""
    return excursions.truck_excess(accepted_readings(spark, data_dir), _trips(spark, data_dir))


def excursion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty locations with most out-of-range readings."""
    return excursions.hotspots(accepted_readings(spark, data_dir))


def alert_digest_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One digest line per tag and trip that raised alerts."""
    return excursions.alert_digest(accepted_readings(spark, data_dir))


def truck_daily_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck and day: trips, readings and out-of-range readings."""
    return excursions.truck_daily(accepted_readings(spark, data_dir), _trips(spark, data_dir))


# ---------------------------------------------------------------- delivery and data quality

def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id with its number of deliveries."""
    return quality.delivery_counts(load_messages(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily redeliveries and payloads published again under new ids."""
    return quality.duplicate_deliveries(load_messages(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of messages over ten minutes late or ahead of their measurement."""
    return quality.late_arrivals(parsed_messages(spark, data_dir, distinct=True))


def sensor_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences over five minutes in a tag's readings during a trip."""
    return quality.signal_gaps(parsed_messages(spark, data_dir))


def stuck_sensor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of twenty or more identical consecutive temperatures of a tag on a trip."""
    return quality.stuck_runs(parsed_messages(spark, data_dir)).select(
        "Trip_time", "Rfid_id", "run_start", "run_end", "readings", "Temp_now")


def tag_product_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose tag is not the catalog's tag for their product."""
    return quality.tag_mismatches(parsed_messages(spark, data_dir, distinct=True), _catalog(spark, data_dir)) \
        .select("Product_id", "Rfid_id", "expected_rfid", "readings")


def name_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message product names that differ from the catalog, and whether only in form."""
    return quality.name_drift(parsed_messages(spark, data_dir, distinct=True), _catalog(spark, data_dir)) \
        .select("Product_id", "Name", "catalog_name", "readings", "normalized_equal")


def location_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: readings whose Location is or is not the scheduled next waypoint."""
    return quality.location_consistency(parsed_messages(spark, data_dir, distinct=True), _trips(spark, data_dir),
                                        _routes(spark, data_dir))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per day and reason."""
    rejects = judged_messages(spark, data_dir).where(F.col("reject_reason").isNotNull())
    return (rejects.groupBy(utc_date(F.col("publish_time")).alias("publish_date"), "reject_reason")
            .agg(F.count("*").alias("rejects"), F.min("publish_time").alias("first_seen"),
                 F.max("publish_time").alias("last_seen")))


# ---------------------------------------------------------------- supplier limits

def products_without_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products the current limits cannot judge, and why."""
    return limits_audit.products_without_limits(_catalog(spark, data_dir), load_current_limits(spark, data_dir))


def limits_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's limits change from one valid snapshot to the next."""
    return limits_audit.change_log(_snapshots(spark, data_dir))


def limits_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usability and entry counts of every supplier response."""
    return limits_audit.validation_report(_snapshots(spark, data_dir), _catalog(spark, data_dir))


# ---------------------------------------------------------------- approximate statistics

def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 temperature per product."""
    return approx.temperature_percentiles(accepted_readings(spark, data_dir))


def approx_distinct_tags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tags heard per measurement day."""
    return approx.distinct_tags_daily(parsed_messages(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of accepted readings."""
    return approx.heavy_products(accepted_readings(spark, data_dir))


def stratified_reading_sample(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of accepted readings per product."""
    return approx.stratified_sample(accepted_readings(spark, data_dir), rate, seed)


# ---------------------------------------------------------------- rebuilds

def _as_of_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_payloads(read_distinct_messages(spark, table_path(data_dir, "tag_messages")))
    judged = judge_as_of(parsed, _snapshots(spark, data_dir))
    return judged.withColumn("processing_time", F.col("publish_time"))


def _history_from_publish_time(judged: DataFrame) -> DataFrame:
    rows = judged.where(F.col("reject_reason").isNull())
    return rows.select(
        "Product_id", "Rfid_id", "Name", "Temp_now", F.col("status").alias("Status"),
        F.col("Measurement_time_text").alias("Measurement_time"),
        render_instant_utc(F.col("publish_time")).alias("Processing_time"),
        F.col("Trip_time_text").alias("Trip_time"), "Location", "message_id")


def backfill_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the history table from all stored messages with the limits current at arrival.

    The table (``<out_dir>/history``, a fresh folder by default) then shows
    the rebuilt rows in place of all that it held before, on every date, so
    rebuilding twice leaves the same table.  The rejects of each rebuild are
    kept in ``<out_dir>/rejects`` with their reason and the snapshot used.
    """
    out = out_dir or fresh_dir(spark, "history-backfill")
    table = f"{out}/history"
    rebuild = history.begin_rebuild(spark, table)
    judged = materialize(_as_of_judged(spark, data_dir).select(
        "message_id", "publish_time", rejected_value(), "Product_id", "Rfid_id", "Name", "Temp_now", "Measurement_time_text", "Trip_time_text",
        "Location", "status", "reject_reason", "snapshot_id"), "judged")
    rejects = judged.where(F.col("reject_reason").isNotNull()).select(
        "message_id", "publish_time", "reject_reason", "snapshot_id", F.col("value").alias("payload"))
    rejects.write.parquet(f"{out}/rejects/{rebuild.batch_key}")
    history.write_batch(_history_from_publish_time(judged).drop("message_id"), table, rebuild.batch_key)
    history.publish_rebuild(spark, table, rebuild)
    return history.read_history(spark, table, HISTORY_COLUMNS)


def replay_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the messages that the last rebuild rejected for missing or bad limits again, with the newest limits.

    Works on the folder of :func:`backfill_history`, which runs first if the
    folder holds no rebuild yet.  Recovered rows go to
    ``<out_dir>/resolved``, which marks their rejects as resolved, and from
    there to the history table.  A later replay takes only what is still open,
    and completes the history rows of one that stopped half-way.  Returns all
    rows recovered since the rebuild.
    """
    out = out_dir or fresh_dir(spark, "replay")
    table = f"{out}/history"
    if history.last_rebuild(spark, table) is None:
        backfill_history(spark, data_dir, out)
    rebuild = history.last_rebuild(spark, table).batch_key
    resolved = f"{out}/resolved/{rebuild}"
    waiting = spark.read.parquet(f"{out}/rejects/{rebuild}").where(F.col("reject_reason").isin("unknown_product", "bad_limits"))
    if path_exists(spark, resolved):
        waiting = waiting.join(spark.read.parquet(resolved).select("message_id"), "message_id", "left_anti")
    parsed = parse_payloads(spread(waiting.select("message_id", "publish_time", F.col("payload").alias("value"))))
    recovered = _history_from_publish_time(judge(parsed, load_current_limits(spark, data_dir)))
    (recovered.withColumns({"resolved_at": F.current_timestamp(), "batch_key": F.lit(f"replay-{uuid.uuid4().hex[:12]}")})
     .write.mode("append").parquet(resolved))
    rows = spark.read.parquet(resolved).select(*HISTORY_COLUMNS, "batch_key")
    history.write_batch(rows, table, F.col("batch_key"))
    return rows.select(*HISTORY_COLUMNS)


def reclassify_with_new_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose status would change under the newest limits."""
    judged = _as_of_judged(spark, data_dir).where(F.col("reject_reason").isNull()).select(
        "message_id", "Product_id", "Temp_now", "Measurement_time", F.col("status").alias("old_status"),
        F.lit(None).cast("string").alias("reject_reason"))
    again = judge(judged, load_current_limits(spark, data_dir))
    return (again.where(F.col("reject_reason").isNull() & (F.col("status") != F.col("old_status")))
            .select("message_id", "Product_id", "Temp_now", "old_status", F.col("status").alias("new_status")))


# ---------------------------------------------------------------- history sinks (batch form)

def sink_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table if missing and append the classified rows to it."""
    fields = declared_fields(read_table(spark, data_dir, "history_schemas"), HISTORY_SCHEMA_NAME)
    rows = conform(history_rows(judged_messages(spark, data_dir)), fields)
    path = f"{fresh_dir(spark, 'history')}/table"
    ddl = ", ".join(f"`{n}` {t}" for n, t in fields)
    history.create_if_missing(spark, path, ddl)
    history.write_batch(rows, path, "batch-0")
    return history.read_history(spark, path, [n for n, _ in fields], ddl)


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alert payloads to a topic folder and read the topic back."""
    decoded = alerts.decode_envelopes(_envelopes(spark, data_dir))
    kept = alerts.keep_alerts(decoded).dropDuplicates(["message_id"]).select(F.col("payload").alias("value"))
    path = fresh_dir(spark, "alert-topic")
    topic.publish_batch(spark, kept, path, "batch-0")
    return read_topic_folder(spark, path)


