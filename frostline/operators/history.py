"""History rows, processing-time stamps, message encoding and schema conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.codecs import json_object_text
from frostline.functions.timetext import instant_to_utc_ntz, render_time

HISTORY_COLUMNS = ["Product_id", "Rfid_id", "Name", "Temp_now", "Status", "Measurement_time",
                   "Processing_time", "Trip_time", "Location"]

MESSAGE_KEYS = ["Rfid_id", "Product_id", "Name", "Measurement_time", "Temp_now", "Trip_time", "Location",
                "processing_time", "status"]


def job_clock() -> Column:
    """The job's clock as a zone-less UTC timestamp.

    ``current_timestamp`` is fixed once per query (per micro-batch in a
    stream), so every row stamped in one action shares it, and every sink fed
    from the same stamped rows agrees on it.
    """
    return instant_to_utc_ntz(F.current_timestamp())


def stamp_processing_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set ``processing_time`` (TIMESTAMP_NTZ), replacing any value carried in."""
    return df.withColumn("processing_time", clock if clock is not None else job_clock())


def history_rows(judged: DataFrame) -> DataFrame:
    """Accepted, stamped readings shaped as the history table (times as received text).

    Keeps ``message_id`` and ``publish_time`` at the end for merges and audits.
    """
    rows = judged.where(F.col("reject_reason").isNull())
    extra = [c for c in ("message_id", "publish_time") if c in judged.columns]
    return rows.select(
        "Product_id", "Rfid_id", "Name", "Temp_now",
        F.col("status").alias("Status"),
        F.col("Measurement_time_text").alias("Measurement_time"),
        render_time(F.col("processing_time")).alias("Processing_time"),
        F.col("Trip_time_text").alias("Trip_time"),
        "Location",
        *extra,
    )


def encode_history(history: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per history row, in message form (``value`` STRING).

    Keys follow the message naming (``processing_time``, ``status``); nulls are
    written as JSON null; numbers stay numbers.  Non-finite temperatures are
    written as the bare tokens NaN / Infinity / -Infinity, which the reading
    parser accepts back as numbers.
    """
    text = json_object_text(
        "Rfid_id", "Product_id", "Name", "Measurement_time", "Temp_now", "Trip_time", "Location",
        F.col("Processing_time").alias("processing_time"), F.col("Status").alias("status"))
    return history.select(bare_temperature(text).alias("value"))


def bare_temperature(text: Column) -> Column:
    """JSON text with a non-finite ``Temp_now`` as a bare token instead of a string."""
    return F.regexp_replace(text, r'"Temp_now":"(NaN|Infinity|-Infinity)"', '"Temp_now":$1')


def conform(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Exactly the declared ``(name, spark_type)`` fields, in order.

    Names match input columns ignoring case; a declared field with no input
    column is null; other input columns are dropped.  Timestamps are expected
    as text already (see :func:`history_rows`).
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, spark_type in fields:
        src = by_lower.get(name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(spark_type).alias(name))
    return df.select(*cols)
