"""Judge messages with the supplier limits that were current when each arrived.

For a message published at ``t`` the limits come from the valid snapshot with
the latest ``fetched_at <= t`` (ties: larger ``snapshot_id``).  This is an
as-of join, done without sorting the messages:

1. The few valid snapshots become validity intervals ``[fetched_at, next)``
   (a window over the snapshot keys only).
2. Closed intervals are exploded to the UTC days they touch, so a message
   finds its candidates by an equi-join on its publish day and keeps the one
   interval containing ``t``.  The interval table is broadcast after a size
   check.  The last, open interval is applied by a comparison with its start.
3. Limits are then looked up by ``(snapshot_id, Product_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.timetext import instant_to_utc_ntz
from frostline.operators.classify import classify, full_reject_reason
from frostline.session import sized_broadcast
from frostline.sources.limits import all_limits, parse_snapshot_bodies


def snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, valid_from, valid_to`` of every valid snapshot (``valid_to`` null for the newest)."""
    valid = parse_snapshot_bodies(snapshots).where("body_valid").select("snapshot_id", "fetched_at")
    order = Window.orderBy("fetched_at", "snapshot_id")
    return valid.select("snapshot_id", F.col("fetched_at").alias("valid_from"),
                        F.lead("fetched_at").over(order).alias("valid_to"))


def attach_snapshot(messages: DataFrame, snapshots: DataFrame, at: str = "publish_time") -> DataFrame:
    """Add ``snapshot_id``: the snapshot current at ``at`` (null before the first one)."""
    iv = snapshot_intervals(snapshots)
    closed = iv.where(F.col("valid_to").isNotNull())
    days = closed.select(
        F.col("snapshot_id").alias("_iv_sid"), "valid_from", "valid_to",
        F.explode(F.sequence(F.to_date(instant_to_utc_ntz(F.col("valid_from"))),
                             F.to_date(instant_to_utc_ntz(F.col("valid_to"))))).alias("_day"))
    staged = messages.withColumn("_at_day", F.to_date(instant_to_utc_ntz(F.col(at))))
    cond = ((F.col("_at_day") == F.col("_day")) & (F.col("valid_from") <= F.col(at))
            & (F.col(at) < F.col("valid_to")))
    joined = staged.join(sized_broadcast(days), cond, "left").drop("_at_day", "_day", "valid_from", "valid_to")
    open_iv = sized_broadcast(iv.where(F.col("valid_to").isNull())
                              .select(F.col("snapshot_id").alias("_open_sid"), F.col("valid_from").alias("_open_from")))
    with_open = joined.join(open_iv, F.col(at) >= F.col("_open_from"), "left")
    return (with_open.withColumn("snapshot_id", F.coalesce(F.col("_iv_sid"), F.col("_open_sid")))
            .drop("_iv_sid", "_open_sid", "_open_from"))


def judge_as_of(parsed: DataFrame, snapshots: DataFrame, at: str = "publish_time") -> DataFrame:
    """Full reject reason and status of each parsed message under its as-of limits.

    Adds ``snapshot_id`` (the snapshot used) and the limits columns.
    """
    with_sid = attach_snapshot(parsed, snapshots, at)
    lim = all_limits(snapshots).select(
        F.col("snapshot_id").alias("_lim_sid"), F.col("Product_id").alias("_lim_pid"),
        "min_temp", "max_temp", "limits_valid")
    cond = (F.col("snapshot_id") == F.col("_lim_sid")) & (F.col("Product_id") == F.col("_lim_pid"))
    joined = with_sid.join(sized_broadcast(lim), cond, "left")
    joined = joined.withColumn("_has_limits", F.col("_lim_pid").isNotNull()).drop("_lim_sid", "_lim_pid")
    return classify(full_reject_reason(joined))

