"""Delivery and data-quality reports over the input topic.

Redeliveries, producer retries, late or early arrivals, signal gaps, stuck
sensors and catalog drift.  Every report is a grouping with map-side partial
aggregation; none gathers a group into one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from frostline.functions.timetext import ntz_micros, seconds_between, utc_date
from frostline.operators.readings import attach_next_waypoint
from frostline.operators.timeline import with_next_time, with_run_id
from frostline.session import sized_broadcast

LATE_SECONDS = 600
GAP_SECONDS = 300
STUCK_MIN_READINGS = 20


def delivery_counts(messages: DataFrame, payload: str = "value") -> DataFrame:
    """One row per message id: its publish time, payload and number of deliveries.

    Copies share every column, so ``any_value`` is exact.
    """
    return (messages.groupBy("message_id")
            .agg(F.any_value("publish_time").alias("publish_time"),
                 F.any_value(payload).alias("payload"),
                 F.count("*").alias("deliveries")))


def duplicate_deliveries(messages: DataFrame, payload: str = "value") -> DataFrame:
    """Per UTC publish date: rows, distinct ids, redeliveries and repeated payloads.

    A payload counts as repeated for every id after the first one that carried
    it (ordered by publish time, then id).  Per payload only the first id is
    found (a min aggregate, combined map-side, so a payload repeated a million
    times costs no more than a pair); the repeated ids of a date are then its
    distinct ids minus the first ids it holds.  No window and no join back.
    """
    per_id = (messages.groupBy(payload, "message_id")
              .agg(F.min("publish_time").alias("pt"), F.count("*").alias("n")))
    daily = (per_id.groupBy(utc_date(F.col("pt")).alias("publish_date"))
             .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_ids")))
    firsts = (per_id.groupBy(payload).agg(F.min(F.struct("pt", "message_id")).alias("f"))
              .groupBy(utc_date(F.col("f.pt")).alias("publish_date"))
              .agg(F.count("*").alias("firsts")))
    out = daily.join(firsts, "publish_date", "left")
    return out.select(
        "publish_date", "rows", "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).alias("redeliveries"),
        (F.col("distinct_ids") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeated_payloads"))


def delivery_lag_seconds() -> F.Column:
    """``publish_time - Measurement_time`` in seconds, the truck clock read as UTC."""
    return seconds_between(ntz_micros(F.col("Measurement_time")), F.unix_micros(F.col("publish_time")))


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Per UTC publish date: messages, late (> 600 s), early (< 0 s) and the largest lag."""
    rows = parsed.where(F.col("Measurement_time").isNotNull()).withColumn("lag", delivery_lag_seconds())
    return (rows.groupBy(utc_date(F.col("publish_time")).alias("publish_date"))
            .agg(F.count("*").alias("messages"),
                 F.count(F.when(F.col("lag") > LATE_SECONDS, 1)).alias("late"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
                 F.max("lag").alias("max_lag_seconds")))


def _tag_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull() & F.col("Rfid_id").isNotNull()
                        & F.col("Measurement_time").isNotNull() & F.col("Trip_time").isNotNull())


def signal_gaps(parsed: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive distinct times of a tag on a trip.

    Distinct times are a grouping combined map-side (redeliveries collapse
    there); each time is then linked to the next one of its tag and trip.
    """
    times = _tag_rows(parsed).select("Trip_time", "Rfid_id", "Measurement_time").dropDuplicates()
    linked = with_next_time(times, ["Trip_time", "Rfid_id"], "Measurement_time", out="gap_end")
    pairs = linked.select("Trip_time", "Rfid_id", F.col("Measurement_time").alias("gap_start"), "gap_end")
    gaps = pairs.where(F.col("gap_end").isNotNull()).withColumn(
        "gap_seconds", seconds_between(ntz_micros(F.col("gap_start")), ntz_micros(F.col("gap_end"))))
    return gaps.where(F.col("gap_seconds") > gap_seconds)


def stuck_runs(parsed: DataFrame, min_readings: int = STUCK_MIN_READINGS) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive equal temperatures of a tag on a trip.

    Readings at the same time count once (the first by publish time, then id).
    NaN equals NaN, as in Spark comparisons.
    """
    per_time = (_tag_rows(parsed)
                .groupBy("Trip_time", "Rfid_id", "Measurement_time")
                .agg(F.min(F.struct("publish_time", "message_id", "Temp_now")).alias("f"))
                .select("Trip_time", "Rfid_id", "Measurement_time", F.col("f.Temp_now").alias("Temp_now")))
    marked = with_run_id(per_time, ["Trip_time", "Rfid_id"], "Measurement_time", "Temp_now", out="_run")
    runs = (marked.groupBy("Trip_time", "Rfid_id", "_run")
            .agg(F.min("Measurement_time").alias("run_start"),
                 F.max("Measurement_time").alias("run_end"),
                 F.count("*").alias("readings"),
                 F.any_value("Temp_now").alias("Temp_now")))
    return runs.where(F.col("readings") >= min_readings).drop("_run")


def tag_mismatches(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings whose tag differs (exactly) from the catalog's tag for their product."""
    cat = catalog.select(F.col("Product_id").alias("_pid"), F.col("Rfid_id").alias("expected_rfid"))
    rows = parsed.where(F.col("reject_reason").isNull() & F.col("Rfid_id").isNotNull())
    joined = rows.join(sized_broadcast(cat), F.col("Product_id") == F.col("_pid"), "inner")
    return (joined.where(F.col("Rfid_id") != F.col("expected_rfid"))
            .groupBy("Product_id", "Rfid_id", "expected_rfid")
            .agg(F.count("*").alias("readings")))


def names_agree_udf():
    """A vectorised test: equal after Unicode NFC, trimming, collapsing inner
    white space and case folding.

    Built per call so the function travels to the Python workers by value and
    needs no import of this package there.
    """
    def normal_form(v):
        return None if v is None else " ".join(unicodedata.normalize("NFC", v).split()).casefold()

    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([x is not None and x == y for x, y in zip(a.map(normal_form), b.map(normal_form))],
                         dtype=bool)

    return F.pandas_udf(agree, BooleanType())


def name_drift(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Message names that differ from the catalog name, and whether only in form.

    Counting happens in Spark; the Unicode comparison runs (vectorised) only on
    the distinct ``(product, name)`` pairs that remain.
    """
    cat = catalog.select(F.col("Product_id").alias("_pid"), F.col("Product_name").alias("catalog_name"))
    rows = parsed.where(F.col("reject_reason").isNull() & F.col("Name").isNotNull())
    joined = rows.join(sized_broadcast(cat), F.col("Product_id") == F.col("_pid"), "inner")
    differs = joined.where(F.col("catalog_name").isNull() | (F.col("Name") != F.col("catalog_name")))
    pairs = differs.groupBy("Product_id", "Name", "catalog_name").agg(F.count("*").alias("readings"))
    return pairs.withColumn("normalized_equal", names_agree_udf()(F.col("Name"), F.col("catalog_name")))


def location_consistency(parsed: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route file: readings whose Location is / is not the scheduled next waypoint.

    Readings link to a trip by ``Trip_time = trip_start`` when exactly one
    trip starts then.  The expected waypoint comes from the same computed-index
    lookup as the producer's.
    """
    starts = (trips.groupBy("trip_start")
              .agg(F.count("*").alias("_n"), F.any_value("route_file").alias("route_file"))
              .where(F.col("_n") == 1).drop("_n"))
    rows = parsed.where(F.col("reject_reason").isNull()).select("Trip_time", "Measurement_time", "Location")
    linked = rows.join(sized_broadcast(starts), F.col("Trip_time") == F.col("trip_start"), "inner")
    expected = attach_next_waypoint(linked, routes, "Measurement_time", "trip_start", "route_file",
                                    out="expected")
    match = F.col("Location") == F.col("expected")
    return (expected.groupBy("route_file")
            .agg(F.count("*").alias("readings"),
                 F.count(F.when(match, 1)).alias("matching"),
                 F.count(F.when(F.col("Location").isNull(), 1)).alias("missing_location"))
            .select("route_file", "readings", "matching",
                    (F.col("readings") - F.col("matching")).alias("mismatching"), "missing_location"))


# DuckDB statements of the delivery reports (for tests).
DELIVERY_COUNTS_SQL = """
SELECT message_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload, count(*) AS deliveries
FROM tag_messages GROUP BY message_id
"""

DUPLICATE_DELIVERIES_SQL = """
WITH ids AS (
    SELECT message_id, min(publish_time) AS pt, any_value(payload) AS payload, count(*) AS n
    FROM tag_messages GROUP BY message_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY pt, message_id) AS rn FROM ids
)
SELECT CAST(timezone('UTC', pt) AS DATE) AS publish_date, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_ids, CAST(sum(n) - count(*) AS BIGINT) AS redeliveries,
       count(*) FILTER (WHERE rn > 1) AS repeated_payloads
FROM ranked GROUP BY 1
"""


def late_delivery_backlog(deliveries: DataFrame) -> DataFrame:
    """Per publish date: messages delivered, and those first delivered more than a day late.

    The monitor must remember message ids for as long as first deliveries can
    be late; this tells how many there are beyond a day.
    """
    first = deliveries.groupBy("message_id").agg(F.min("publish_time").alias("published"), F.min("delivered_at").alias("delivered"))
    late = F.unix_micros("delivered") - F.unix_micros("published") > 86_400_000_000
    return (first.where(F.col("delivered").isNotNull()).groupBy(utc_date(F.col("published")).alias("publish_date"))
            .agg(F.count("*").alias("first_deliveries"), F.count(F.when(late, 1)).alias("late_first_deliveries")))


LATE_BACKLOG_SQL = """
WITH firsts AS (
    SELECT message_id, min(publish_time) AS published, min(delivered_at) AS delivered FROM delivery_log GROUP BY message_id
)
SELECT CAST(published AT TIME ZONE 'UTC' AS DATE) AS publish_date, count(*) AS first_deliveries,
       count(*) FILTER (delivered > published + INTERVAL 24 HOUR) AS late_first_deliveries
FROM firsts WHERE delivered IS NOT NULL GROUP BY ALL
"""
