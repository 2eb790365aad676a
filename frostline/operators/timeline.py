"""Ordered steps within a group, computed without holding a whole group in one task.

Timeline jobs need, for each reading of a tag on a trip, the next reading's
time or the run of equal values it belongs to.  A window partitioned by the
group would put a whole group into one task; a group that grew without bound
(a tag whose clock is stuck on one trip start, say) would then exhaust it.

Here the rows are windowed per ``(group, time bucket)`` only, so a task
holds at most one bucket (an hour, by default) of one group.  A per-bucket
summary (one row per group and bucket) carries what crosses bucket borders:
the first time of the next bucket, and the last value and change count of
the earlier buckets.  It is joined back by ``(group, bucket)``: the rows are
already partitioned that way by the bucket window, so only the small summary
moves (AQE may broadcast it once its size is measured).  The input is
materialised once (a Parquet table in the shared work folder), because
the row and summary branches read it with different columns and would
otherwise each recompute everything upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.timetext import ntz_micros
from frostline.session import materialize

BUCKET_SECONDS = 3600


def _bucket(t: str, bucket_seconds: int) -> Column:
    return F.floor(ntz_micros(F.col(t)) / F.lit(bucket_seconds * 1_000_000))


def with_next_time(rows: DataFrame, keys: list[str], t: str, out: str = "next_time",
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the next value of ``t`` within ``keys`` (null for the last row).

    ``t`` must be distinct within ``keys``.
    """
    r = materialize(rows.withColumn("_b", _bucket(t, bucket_seconds)), "timeline")
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(t)
    r = r.withColumn("_next_in", F.lead(t).over(in_bucket))
    summary = r.groupBy(*keys, "_b").agg(F.min(t).alias("_b_first"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.select(*keys, "_b", F.lead("_b_first").over(by_bucket).alias("_next_first"))
    joined = r.join(summary, [*keys, "_b"], "inner")
    return (joined.withColumn(out, F.coalesce(F.col("_next_in"), F.col("_next_first")))
            .drop("_b", "_next_in", "_next_first"))


def with_run_id(rows: DataFrame, keys: list[str], t: str, value: str, out: str = "run_id",
                bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the number of the run of equal ``value`` each row is in, within ``keys``
    in ``t`` order (1 for the first run).  Nulls equal nulls and NaN equals NaN.

    ``t`` must be distinct within ``keys``.
    """
    r = materialize(rows.withColumn("_b", _bucket(t, bucket_seconds)), "timeline")
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(t)
    prev = F.lag(value).over(in_bucket)
    r = (r.withColumn("_first_in_bucket", F.row_number().over(in_bucket) == 1)
         .withColumn("_chg", F.when(F.col("_first_in_bucket") | prev.eqNullSafe(F.col(value)), 0).otherwise(1))
         .withColumn("_local", F.sum("_chg").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    summary = r.groupBy(*keys, "_b").agg(
        F.min_by(F.col(value), F.col(t)).alias("_first_v"),
        F.max_by(F.col(value), F.col(t)).alias("_last_v"),
        F.sum("_chg").alias("_local_total"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    first_chg = (F.when(F.lag("_b").over(by_bucket).isNull(), F.lit(1))
                 .when(F.lag("_last_v").over(by_bucket).eqNullSafe(F.col("_first_v")), F.lit(0))
                 .otherwise(F.lit(1)))
    summary = summary.withColumn("_first_chg", first_chg)
    before = F.sum(F.col("_local_total") + F.col("_first_chg")).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, "_b", "_first_chg", F.coalesce(before, F.lit(0)).alias("_before"))
    joined = r.join(summary, [*keys, "_b"], "inner")
    return (joined.withColumn(out, F.col("_before") + F.col("_first_chg") + F.col("_local"))
            .drop("_b", "_first_in_bucket", "_chg", "_local", "_first_chg", "_before"))


def with_earlier(rows: DataFrame, keys: list[str], t: str, totals: dict[str, tuple[str, str]],
                 bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add totals over the earlier rows of the same ``keys``: ``{out: ("sum" or "max", column)}``.

    Rows before ``t`` count, the row itself doesn't; without any a sum is 0 and
    a maximum null.  ``t`` must be distinct within ``keys`` and not null.
    """
    r = materialize(rows.withColumn("_b", _bucket(t, bucket_seconds)), "timeline")
    before = Window.partitionBy(*keys, "_b").orderBy(t).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    of = {"sum": F.sum, "max": F.max}
    summary = r.groupBy(*keys, "_b").agg(*[of[how](c).alias(f"_in_{out}") for out, (how, c) in totals.items()])
    summary = summary.select(*keys, "_b", *[of[how](f"_in_{out}").over(earlier).alias(f"_b_{out}") for out, (how, _) in totals.items()])
    r = r.select("*", *[of[how](c).over(before).alias(f"_r_{out}") for out, (how, c) in totals.items()])
    joined = r.join(summary, [*keys, "_b"], "inner")

    def combined(out: str, how: str) -> Column:
        row, bucket = F.col(f"_r_{out}"), F.col(f"_b_{out}")
        return F.greatest(row, bucket) if how == "max" else F.coalesce(row, F.lit(0)) + F.coalesce(bucket, F.lit(0))

    return joined.select(*rows.columns, *[combined(out, how).alias(out) for out, (how, _) in totals.items()])
