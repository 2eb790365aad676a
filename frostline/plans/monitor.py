"""The classification plan shared by batch jobs and stream micro-batches.

    messages -> parse -> (distinct ids) -> limits lookup -> reject reason -> status -> stamp

Parsing is per row and narrow; the only shuffle is the optional id dedup,
taken after parsing so it carries the projected columns only.  The limits are
broadcast after a size check.  Nothing enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators.classify import judge
from frostline.operators.history import stamp_processing_time
from frostline.operators.parse import distinct_messages, parse_payloads
from frostline.session import read_table, spread, table_path, with_row_bound
from frostline.sources.limits import current_limits, limits_row_bound
from frostline.sources.messages import read_messages


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored input topic ``tag_messages`` as ``message_id, publish_time, value``, spread over all cores for parsing."""
    return spread(read_messages(spark, table_path(data_dir, "tag_messages")), "message_id")


def load_current_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits of the newest valid supplier snapshot, with a proven row bound for broadcasting."""
    snapshots = read_table(spark, data_dir, "supplier_snapshots")
    return with_row_bound(current_limits(snapshots), limits_row_bound(snapshots))


def parsed_messages(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Every message parsed (or one row per id when ``distinct``)."""
    parsed = parse_payloads(load_messages(spark, data_dir))
    return distinct_messages(parsed) if distinct else parsed


def classify_messages(messages: DataFrame, limits: DataFrame, distinct: bool = True,
                      clock: Column | None = None) -> DataFrame:
    """Parse, optionally dedupe by id, judge against ``limits`` and stamp the clock."""
    parsed = parse_payloads(messages)
    if distinct:
        parsed = distinct_messages(parsed)
    return stamp_processing_time(judge(parsed, limits), clock)


def judged_messages(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """All messages judged against the current limits, one row per id by default."""
    return classify_messages(load_messages(spark, data_dir), load_current_limits(spark, data_dir), distinct)


def accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, classified readings, one row per message id (the monitor's history rows)."""
    return judged_messages(spark, data_dir).where(F.col("reject_reason").isNull())
