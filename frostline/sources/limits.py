"""Supplier limits: allowed temperature ranges per product.

The supplier answers with a JSON array; the element at 0-based position ``i``
holds ``min_temp`` and ``max_temp`` of product ``i + 1``.  Each stored response
(a *snapshot*) is parsed with built-in JSON functions and exploded to one row
per position.  A body that is not a JSON array is never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.codecs import parse_array
from frostline.functions.json_fields import as_finite_decimal, variant_type

LIMITS_COLUMNS = ["snapshot_id", "fetched_at", "Product_id", "min_temp", "max_temp", "limits_valid"]


def parse_snapshot_bodies(snapshots: DataFrame) -> DataFrame:
    """Add ``entries`` (the array, as VARIANT elements) and ``body_valid``.

    ``entries`` is null when the body is not a JSON array (an error page, an
    empty or a truncated body).
    """
    return (snapshots.withColumn("entries", parse_array(F.col("body")))
            .withColumn("body_valid", F.col("entries").isNotNull()))


def explode_limits(parsed: DataFrame) -> DataFrame:
    """One row per array element of every valid snapshot."""
    rows = parsed.where("body_valid").select(
        "snapshot_id", "fetched_at", F.posexplode("entries").alias("pos", "entry"))
    is_object = variant_type(F.col("entry")).startswith("OBJECT")
    lo = F.when(is_object, as_finite_decimal(F.try_variant_get("entry", "$.min_temp", "variant")))
    hi = F.when(is_object, as_finite_decimal(F.try_variant_get("entry", "$.max_temp", "variant")))
    return rows.select(
        "snapshot_id", "fetched_at",
        (F.col("pos") + 1).cast("bigint").alias("Product_id"),
        lo.alias("min_temp"), hi.alias("max_temp"),
    ).withColumn("limits_valid", F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull())


def latest_valid_snapshot(snapshots: DataFrame) -> DataFrame:
    """The valid snapshot with the latest ``fetched_at`` (ties: larger ``snapshot_id``).

    One global max over the snapshot keys, then a semi-join back: the
    bodies are never sorted or gathered.
    """
    parsed = parse_snapshot_bodies(snapshots)
    newest = (parsed.where("body_valid")
              .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("k"))
              .select(F.col("k.snapshot_id").alias("snapshot_id")))
    return parsed.join(F.broadcast(newest), "snapshot_id", "left_semi")


def limits_row_bound(snapshots: DataFrame) -> int:
    """A proven upper bound on the rows of :func:`current_limits`.

    The limits hold one row per element of one stored array, and an array has
    at most one more element than its body has commas; the largest such count
    over all bodies bounds every snapshot.  One small aggregate, no parsing.
    """
    commas = F.length("body") - F.length(F.regexp_replace("body", ",", ""))
    value = snapshots.agg(F.max(commas + 1)).first()[0]
    return int(value or 0)


def current_limits(snapshots: DataFrame) -> DataFrame:
    """Limits of the newest valid snapshot, keyed by ``Product_id``."""
    return explode_limits(latest_valid_snapshot(snapshots)).select(*LIMITS_COLUMNS)


def all_limits(snapshots: DataFrame) -> DataFrame:
    """Limits of every valid snapshot, keyed by ``(snapshot_id, Product_id)``."""
    return explode_limits(parse_snapshot_bodies(snapshots)).select(*LIMITS_COLUMNS)


def limits_from_response(spark, path: str) -> DataFrame:
    """Limits from one saved supplier response file (a JSON array document)."""
    raw = (spark.read.text(path, wholetext=True)
           .select(F.lit(None).cast("bigint").alias("snapshot_id"),
                   F.current_timestamp().alias("fetched_at"),
                   F.col("value").alias("body")))
    return explode_limits(parse_snapshot_bodies(raw)).select(*LIMITS_COLUMNS)


# DuckDB statement of the limits (for tests): every valid snapshot exploded
# to ``all_limits`` and the newest valid one as ``limits``.  Shared as a CTE by
# the limits and classification statements.
_LIMIT_VALUE_SQL = r"""CASE
    WHEN json_type(e) <> 'OBJECT' THEN NULL
    WHEN json_type(e, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND isfinite(CAST(json_extract(e, '$.{k}') AS DOUBLE)) THEN CAST(json_extract(e, '$.{k}') AS DOUBLE)
    WHEN json_type(e, '$.{k}') = 'VARCHAR'
         AND regexp_full_match(trim(json_extract_string(e, '$.{k}'), ' ' || chr(9) || chr(10) || chr(13)),
                               '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(json_extract_string(e, '$.{k}'), ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)
END"""

LIMITS_CTE = """
valid_snapshots AS (
    SELECT * FROM supplier_snapshots WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
all_entries AS (
    SELECT snapshot_id, fetched_at, CAST(generate_subscripts(json_extract(body, '$[*]'), 1) AS BIGINT) AS Product_id,
           unnest(json_extract(body, '$[*]')) AS e
    FROM valid_snapshots
),
all_limits AS (
    SELECT snapshot_id, fetched_at, Product_id,
           """ + _LIMIT_VALUE_SQL.format(k="min_temp") + """ AS min_temp,
           """ + _LIMIT_VALUE_SQL.format(k="max_temp") + """ AS max_temp
    FROM all_entries
),
newest AS (
    SELECT snapshot_id FROM valid_snapshots ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
),
limits AS (
    SELECT l.*, (min_temp IS NOT NULL AND max_temp IS NOT NULL) AS limits_valid
    FROM all_limits l JOIN newest USING (snapshot_id)
)"""

# Limits of the newest valid snapshot (DuckDB, for tests).
CURRENT_LIMITS_SQL = "WITH" + LIMITS_CTE + """
SELECT snapshot_id, fetched_at, Product_id, min_temp, max_temp, limits_valid FROM limits
"""
