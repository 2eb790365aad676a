"""Audits of the supplier limits: usable responses, coverage and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.sources.limits import LIMITS_CTE, all_limits, parse_snapshot_bodies
from frostline.session import row_bound_of, sized_broadcast


def products_without_limits(catalog: DataFrame, limits: DataFrame) -> DataFrame:
    """Catalog products the limits cannot judge: 'missing' (no row) or 'invalid'."""
    lim = limits.select(F.col("Product_id").alias("_pid"), "limits_valid")
    joined = catalog.join(sized_broadcast(lim, row_bound=row_bound_of(limits)),
                          F.col("Product_id") == F.col("_pid"), "left")
    reason = (F.when(F.col("_pid").isNull(), F.lit("missing"))
              .when(~F.col("limits_valid"), F.lit("invalid")))
    return (joined.select("Product_id", "Product_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def validation_report(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per supplier response: usable or not, entry counts, missed catalog products.

    Catalog products beyond the array are the catalog size minus the catalog
    products found among the array positions: an equi-join, not a range join.
    """
    parsed = parse_snapshot_bodies(snapshots)
    lim = all_limits(snapshots)
    counts = lim.groupBy("snapshot_id").agg(
        F.count("*").alias("entries"),
        F.count(F.when(F.col("limits_valid"), 1)).alias("valid_entries"),
        F.count(F.when(~F.col("limits_valid"), 1)).alias("invalid_entries"),
        F.count(F.when(F.col("limits_valid") & (F.col("min_temp") > F.col("max_temp")), 1))
        .alias("inverted_entries"))
    cat_ids = catalog.select(F.col("Product_id").alias("_pid"))
    covered = (lim.join(sized_broadcast(cat_ids), F.col("Product_id") == F.col("_pid"), "inner")
               .groupBy("snapshot_id").agg(F.count("*").alias("_covered")))
    n_catalog = cat_ids.count()
    base = parsed.select("snapshot_id", "fetched_at", "body_valid")
    out = base.join(counts, "snapshot_id", "left").join(covered, "snapshot_id", "left")
    valid = F.col("body_valid")

    def cnt(name):
        return F.when(valid, F.coalesce(F.col(name), F.lit(0))).cast("bigint").alias(name)

    return out.select(
        "snapshot_id", "fetched_at", "body_valid",
        cnt("entries"), cnt("valid_entries"), cnt("invalid_entries"), cnt("inverted_entries"),
        F.when(valid, F.lit(n_catalog) - F.coalesce(F.col("_covered"), F.lit(0)))
        .cast("bigint").alias("missing_products"))


def change_log(snapshots: DataFrame) -> DataFrame:
    """Per product, each valid snapshot whose limits differ from the previous valid one.

    A product absent from a snapshot has null limits; nulls compare equal.
    Each snapshot learns its successor from a window over the (few) valid
    snapshot keys; limits rows are then shifted to that successor and matched
    with a full outer equi-join, so no snapshot x product grid is built.
    """
    valid = parse_snapshot_bodies(snapshots).where("body_valid").select("snapshot_id", "fetched_at")
    order = Window.orderBy("fetched_at", "snapshot_id")
    seq = valid.withColumn("next_snapshot", F.lead("snapshot_id").over(order)) \
        .withColumn("is_first", F.row_number().over(order) == 1)
    lim = all_limits(snapshots).select("snapshot_id", "Product_id", "min_temp", "max_temp")
    nxt = sized_broadcast(seq.select(F.col("snapshot_id").alias("_sid"), "next_snapshot"))
    shifted = (lim.join(nxt, F.col("snapshot_id") == F.col("_sid"))
               .where(F.col("next_snapshot").isNotNull())
               .select(F.col("next_snapshot").alias("snapshot_id"), "Product_id",
                       F.col("min_temp").alias("old_min"), F.col("max_temp").alias("old_max")))
    cur = lim.select("snapshot_id", "Product_id", F.col("min_temp").alias("new_min"),
                     F.col("max_temp").alias("new_max"))
    paired = cur.join(shifted, ["snapshot_id", "Product_id"], "full_outer")
    info = sized_broadcast(seq.select("snapshot_id", "fetched_at", "is_first"))
    paired = paired.join(info, "snapshot_id", "inner").where(~F.col("is_first"))
    same = (F.col("old_min").eqNullSafe(F.col("new_min")) & F.col("old_max").eqNullSafe(F.col("new_max")))
    return paired.where(~same).select("Product_id", "snapshot_id", "fetched_at",
                                      "old_min", "old_max", "new_min", "new_max")


# DuckDB statements of the limits audits (for tests).
PRODUCTS_WITHOUT_LIMITS_SQL = "WITH" + LIMITS_CTE + """
SELECT c.Product_id, c.Product_name, CASE WHEN l.Product_id IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM product_catalog c LEFT JOIN limits l ON l.Product_id = c.Product_id
WHERE l.Product_id IS NULL OR NOT l.limits_valid
"""

LIMITS_VALIDATION_SQL = "WITH" + LIMITS_CTE + """,
counts AS (
    SELECT snapshot_id, count(*) AS entries,
           count(*) FILTER (WHERE min_temp IS NOT NULL AND max_temp IS NOT NULL) AS valid_entries,
           count(*) FILTER (WHERE min_temp IS NULL OR max_temp IS NULL) AS invalid_entries,
           count(*) FILTER (WHERE min_temp > max_temp) AS inverted_entries
    FROM all_limits GROUP BY snapshot_id
),
sizes AS (SELECT snapshot_id, json_array_length(body) AS n FROM valid_snapshots)
SELECT s.snapshot_id, s.fetched_at, (z.snapshot_id IS NOT NULL) AS body_valid,
       CASE WHEN z.snapshot_id IS NOT NULL THEN coalesce(c.entries, 0) END AS entries,
       CASE WHEN z.snapshot_id IS NOT NULL THEN coalesce(c.valid_entries, 0) END AS valid_entries,
       CASE WHEN z.snapshot_id IS NOT NULL THEN coalesce(c.invalid_entries, 0) END AS invalid_entries,
       CASE WHEN z.snapshot_id IS NOT NULL THEN coalesce(c.inverted_entries, 0) END AS inverted_entries,
       CASE WHEN z.snapshot_id IS NOT NULL
            THEN (SELECT count(*) FROM product_catalog p WHERE p.Product_id > z.n) END AS missing_products
FROM supplier_snapshots s LEFT JOIN sizes z USING (snapshot_id) LEFT JOIN counts c USING (snapshot_id)
"""
