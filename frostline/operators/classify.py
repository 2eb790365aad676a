"""Judge readings against their product's allowed temperature range.

The limits table is keyed by ``Product_id`` and small (one row per position of
the supplier array), so it is broadcast after a size check and the readings
are never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.operators.parse import (BAD_LIMITS, BAD_PRODUCT_ID, BAD_TEMPERATURE, MALFORMED, PARSED_CTE,
                                       UNKNOWN_PRODUCT)
from frostline.session import row_bound_of, sized_broadcast
from frostline.sources.limits import LIMITS_CTE

OK = "Ok"
WARNING = "Warning"


def attach_limits(readings: DataFrame, limits: DataFrame, keep_snapshot: bool = False) -> DataFrame:
    """Many-to-one left lookup of ``min_temp, max_temp, limits_valid`` by ``Product_id``.

    One output row per input row: the limits must hold one row per product,
    which the positional array guarantees.
    """
    cols = ["Product_id", "min_temp", "max_temp", "limits_valid"]
    if keep_snapshot:
        cols.append("snapshot_id")
    lim = limits.select(*cols).withColumnRenamed("Product_id", "_lim_pid")
    joined = readings.join(sized_broadcast(lim, row_bound=row_bound_of(limits)),
                           readings["Product_id"] == F.col("_lim_pid"), "left")
    return joined.withColumn("_has_limits", F.col("_lim_pid").isNotNull()).drop("_lim_pid")


def full_reject_reason(df: DataFrame) -> DataFrame:
    """Replace ``reject_reason`` with the first reason in the full order:
    malformed, bad_product_id, unknown_product, bad_limits, bad_temperature.

    Expects the columns of :func:`frostline.operators.parse.parse_payloads`
    after :func:`attach_limits`.
    """
    parsed = F.col("reject_reason")
    reason = (F.when(parsed == MALFORMED, F.lit(MALFORMED))
              .when(parsed == BAD_PRODUCT_ID, F.lit(BAD_PRODUCT_ID))
              .when(~F.col("_has_limits"), F.lit(UNKNOWN_PRODUCT))
              .when(~F.col("limits_valid"), F.lit(BAD_LIMITS))
              .when(parsed == BAD_TEMPERATURE, F.lit(BAD_TEMPERATURE)))
    return df.withColumn("reject_reason", reason).drop("_has_limits")


def status_of(temp, lo, hi):
    """'Ok' when ``lo <= temp <= hi`` (both inclusive), else 'Warning'.

    NaN, infinities outside the range and inverted limits give 'Warning'.
    Only call on rows with a temperature and valid limits.
    """
    return F.when(temp.between(lo, hi), F.lit(OK)).otherwise(F.lit(WARNING))


def classify(df: DataFrame) -> DataFrame:
    """Add ``status`` to accepted rows (null on rejects)."""
    return df.withColumn(
        "status",
        F.when(F.col("reject_reason").isNull(),
               status_of(F.col("Temp_now"), F.col("min_temp"), F.col("max_temp"))))


def judge(parsed: DataFrame, limits: DataFrame, keep_snapshot: bool = False) -> DataFrame:
    """Limits lookup, full reject reason and status in one step."""
    return classify(full_reject_reason(attach_limits(parsed, limits, keep_snapshot)))


def rejected_value() -> Column:
    """``value`` of rejects only: accepted rows hold all that is kept of theirs in typed columns."""
    return F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")


# DuckDB statements of the classification jobs (for tests).
JUDGED_CTE = PARSED_CTE + "," + LIMITS_CTE + """,
judged AS (
    SELECT p.*, l.min_temp, l.max_temp, l.limits_valid,
           CASE WHEN p.reject_reason IN ('malformed', 'bad_product_id') THEN p.reject_reason
                WHEN l.Product_id IS NULL THEN 'unknown_product'
                WHEN NOT l.limits_valid THEN 'bad_limits'
                WHEN p.reject_reason = 'bad_temperature' THEN p.reject_reason END AS full_reason
    FROM parsed p LEFT JOIN limits l ON l.Product_id = p.Product_id
)"""

REJECT_REASON_SQL = "WITH" + JUDGED_CTE + """
SELECT message_id, publish_time, full_reason AS reject_reason FROM judged
"""

TEMPERATURE_STATUS_SQL = "WITH" + JUDGED_CTE + """
SELECT message_id, Product_id, Temp_now, min_temp, max_temp,
       CASE WHEN Temp_now >= min_temp AND Temp_now <= max_temp AND NOT isnan(Temp_now) THEN 'Ok' ELSE 'Warning' END AS status
FROM judged WHERE full_reason IS NULL
"""

LIMITS_LOOKUP_SQL = "WITH" + JUDGED_CTE + """
SELECT message_id, Product_id, Temp_now, min_temp, max_temp, limits_valid FROM judged WHERE reject_reason IS NULL
"""
