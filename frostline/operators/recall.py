"""Which goods were on board while a trip's cooling was failing, and what their tags showed.

Readings and episodes are matched with stretches of failing cooling by the
hours they touch, so that a long trip isn't compared with itself as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.timetext import ntz_micros
from frostline.operators.excursions import MAX_SILENCE_SECONDS, episodes, finite, trip_wide_excursions
from frostline.session import materialize, sized_broadcast

_HOUR = 3_600_000_000


def _hour(micros: Column) -> Column:
    return F.floor(micros / F.lit(_HOUR))


def _each_hour(start: Column, end: Column) -> Column:
    """One row for each hour that the time from ``start`` to ``end`` touches."""
    return F.explode(F.sequence(_hour(start), _hour(end)))


def recall_candidates(accepted: DataFrame, margin_seconds: int = MAX_SILENCE_SECONDS) -> DataFrame:
    """Every tag and product of a trip for each stretch with several tags out of range at once.

    ``condition`` is 'out' if the tag was out of range during the stretch,
    'not_out' if it only has readings within ``margin_seconds`` of it, and
    'unobserved' without any.  The counts and extremes are those of the
    readings within the margin.
    """
    accepted = materialize(accepted.where("Rfid_id IS NOT NULL AND Measurement_time IS NOT NULL AND Trip_time IS NOT NULL").select(
        "Trip_time", "Rfid_id", "Product_id", "Measurement_time", "Temp_now", "status"), "readings")
    found = materialize(episodes(accepted).select("Trip_time", "Rfid_id", "episode_start", "episode_end"), "episodes")
    stretches = materialize(trip_wide_excursions(found).select("Trip_time", "excursion_start", "excursion_end"), "stretches")
    stretch, goods = ["Trip_time", "excursion_start"], ["Trip_time", "Rfid_id", "Product_id"]
    start, end = ntz_micros(F.col("excursion_start")), ntz_micros(F.col("excursion_end"))

    margin = margin_seconds * 1_000_000
    around = stretches.select(*stretch, (start - margin).alias("_from"), (end + margin).alias("_to")).select("*", _each_hour(F.col("_from"), F.col("_to")).alias("_hour"))
    temp, at = finite(F.col("Temp_now")), ntz_micros(F.col("Measurement_time"))
    times = accepted.groupBy(*goods, at.alias("_at")).agg(F.count("*").alias("n"), F.min(temp).alias("low"), F.max(temp).alias("high"))
    near = times.withColumn("_hour", _hour(F.col("_at"))).join(sized_broadcast(around), ["Trip_time", "_hour"]).where("_at BETWEEN _from AND _to")
    near = materialize(near.groupBy(*stretch, "Rfid_id", "Product_id").agg(
        F.sum("n").alias("readings"), F.min("low").alias("coldest"), F.max("high").alias("warmest")), "near-readings")

    during = stretches.select("*", _each_hour(start, end).alias("_hour"))
    lasting = found.select("*", _each_hour(ntz_micros(F.col("episode_start")), ntz_micros(F.col("episode_end"))).alias("_hour"))
    out = lasting.join(sized_broadcast(during), ["Trip_time", "_hour"]).where("episode_start <= excursion_end AND excursion_start <= episode_end")
    shown = (out.select(*stretch, "Rfid_id", F.lit(True).alias("_out")).unionByName(near.select(*stretch, "Rfid_id", F.lit(False).alias("_out")))
             .groupBy(*stretch, "Rfid_id").agg(F.max("_out").alias("_out")))

    on_board = accepted.select(*goods).distinct().join(sized_broadcast(stretches), "Trip_time")
    condition = F.when(F.col("_out"), "out").when(~F.col("_out"), "not_out").otherwise("unobserved")
    return on_board.join(shown, [*stretch, "Rfid_id"], "left").join(near, [*stretch, "Rfid_id", "Product_id"], "left").select(
        *stretch, "excursion_end", "Rfid_id", "Product_id", condition.alias("condition"), F.coalesce("readings", F.lit(0)).alias("readings"), "coldest", "warmest")
