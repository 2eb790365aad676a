"""Where a truck was when it raised an alert, by the positions it reported itself.

Alerts and positions come from different receivers and rarely share a time.
Both are put on one timeline for each trip, on which every alert takes the last
position before it or the first one after it, whichever is nearer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.timetext import epoch_ntz, ntz_micros, seconds_between
from frostline.operators.deviation import position
from frostline.operators.timeline import with_earlier
from frostline.session import materialize, sized_broadcast


def _mirrored(t: Column) -> Column:
    """A time as far before 1970 as ``t`` is after it, so that later times come first."""
    return F.timestamp_add("MICROSECOND", -ntz_micros(t), epoch_ntz())


def reported_places(tracked: DataFrame) -> DataFrame:
    """``trip_id, at, place``: one position for each time of a trip, that of the smallest message id.

    A receiver without a fix reports latitude and longitude 0, which is no position.
    """
    found = tracked.select("trip_id", "message_id", F.col("Measurement_time").alias("at"), position(F.col("Location")).alias("_p"))
    found = found.where("trip_id IS NOT NULL AND at IS NOT NULL AND _p IS NOT NULL AND NOT (_p.lat = 0 AND _p.lon = 0)")
    return found.groupBy("trip_id", "at").agg(F.min(F.struct("message_id", "_p.lat", "_p.lon")).alias("place"))


def alert_positions(alerts: DataFrame, trips: DataFrame, tracked: DataFrame) -> DataFrame:
    """Every alert and trip with the position nearest in time, the earlier of two equally near.

    ``alerts`` belong to the trips that start at their ``Trip_time``; one
    without a trip is kept with nulls.  ``seconds_apart`` is negative for a
    position from before the alert.
    """
    known = trips.select("trip_id", "truck_id", F.col("trip_start").alias("Trip_time"))
    raised = materialize(alerts.select("message_id", "Rfid_id", "Temp_now", "Measurement_time", "Trip_time").join(sized_broadcast(known), "Trip_time", "left"), "alerts")
    asked = raised.where("trip_id IS NOT NULL AND Measurement_time IS NOT NULL").select("trip_id", F.col("Measurement_time").alias("at")).distinct()
    places = reported_places(tracked)
    times = asked.withColumn("place", F.lit(None).cast(places.schema["place"].dataType)).unionByName(places)
    times = times.groupBy("trip_id", "at").agg(F.max("place").alias("place"))
    placed = lambda t: F.when(F.col("place").isNotNull(), F.struct(t.alias("t"), F.col("place.lat").alias("lat"), F.col("place.lon").alias("lon")))
    times = times.select("trip_id", "at", _mirrored(F.col("at")).alias("_mirror"), placed(F.col("at")).alias("_here"), placed(_mirrored(F.col("at"))).alias("_here_mirrored"))
    times = with_earlier(times, ["trip_id"], "at", {"_before": ("max", "_here")})
    times = with_earlier(times, ["trip_id"], "_mirror", {"_after": ("max", "_here_mirrored")})
    at = ntz_micros(F.col("at"))
    before, after = at - ntz_micros(F.col("_before.t")), -ntz_micros(F.col("_after.t")) - at
    nearest = (F.when(F.col("_here").isNotNull(), F.struct("_here.lat", "_here.lon", F.lit(0).cast("long").alias("apart")))
               .when(F.col("_after").isNull() | (before <= after), F.when(F.col("_before").isNotNull(), F.struct("_before.lat", "_before.lon", (-before).alias("apart"))))
               .otherwise(F.struct("_after.lat", "_after.lon", after.alias("apart"))))
    found = times.select("trip_id", F.col("at").alias("Measurement_time"), nearest.alias("_nearest"))
    return raised.join(found, ["trip_id", "Measurement_time"], "left").select(
        "message_id", "trip_id", "truck_id", "Rfid_id", "Temp_now", "Measurement_time", F.col("_nearest.lat").alias("latitude"),
        F.col("_nearest.lon").alias("longitude"), seconds_between(F.lit(0), F.col("_nearest.apart")).alias("seconds_apart"))
