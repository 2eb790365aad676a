"""How far a truck's reported position lies from its route.

The nearest of a route's waypoints is found exactly, without comparing every
position with every waypoint.  Positions fall into cells of a grid.  Once per
cell, the waypoints that can be nearest to any point in it are picked: those
whose distance from the cell's centre exceeds the smallest one by at most the
cell's width.  Large cells narrow a route down for the small ones, which leave
a handful of waypoints to measure for each position.  This holds at any
distance, so a truck far off its route needs no special case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.geo import haversine_km
from frostline.session import materialize, sized_broadcast

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PAIR = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$"
CELL_DEGREES = [0.064, 0.002]  # large cells, then small ones within them
_ROUNDING = 1e-9


def position(text: Column) -> Column:
    """``lat, lon`` of 'latitude,longitude' text in degrees; null for anything else and for points off the globe."""
    lat, lon = (F.regexp_extract(text, _PAIR, i).try_cast("double") for i in (1, 2))
    return F.when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.struct(lat.alias("lat"), lon.alias("lon")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _on_sphere(point: Column) -> list[Column]:
    """The point on a sphere of radius 1."""
    lat, lon = F.radians(point["lat"]), F.radians(point["lon"])
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _can_be_nearest(waypoints: Column, cell: Column, degrees: float) -> Column:
    """The waypoints that are nearest to some point of a grid cell."""
    centre = F.struct(((cell["y"] + 0.5) * degrees).alias("lat"), ((cell["x"] + 0.5) * degrees).alias("lon"))
    # No point of the cell is further from its centre than half its height plus half its width.
    slack = F.lit(2) * F.radians(F.lit(degrees)) + _ROUNDING

    def near(here: Column) -> Column:
        distance = lambda w: F.sqrt(sum((w[axis] - here[i]) * (w[axis] - here[i]) for i, axis in enumerate("xyz")))
        measured = F.transform(waypoints, lambda w: F.struct(distance(w).alias("distance"), w.alias("waypoint")))
        return _let(measured, lambda m: _let(F.array_min(m["distance"]) + slack, lambda most: F.transform(
            F.filter(m, lambda w: w["distance"] <= most), lambda w: w["waypoint"])))

    return _let(F.array(*_on_sphere(centre)), near)


def _cell(point: Column, degrees: float) -> Column:
    return F.struct(F.floor(point["lat"] / degrees).alias("y"), F.floor(point["lon"] / degrees).alias("x"))


def waypoint_lists(routes: DataFrame) -> DataFrame:
    """``file_name, waypoints``: the distinct places along each route."""
    places = routes.select("file_name", position(F.col("coordinate")).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    x, y, z = _on_sphere(F.col("_p"))
    return places.groupBy("file_name").agg(F.collect_list(F.struct("_p.lat", "_p.lon", x.alias("x"), y.alias("y"), z.alias("z"))).alias("waypoints"))


def route_deviations(tracked: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Every row of ``tracked`` with ``truck_id`` and ``deviation_km``, the distance to its trip's nearest waypoint.

    ``tracked`` has ``trip_id`` and ``Location``.  The distance is null where the
    trip, its route or a proper position is missing.
    """
    t = trips.select("trip_id", "truck_id", "route_file")
    placed = materialize(tracked.join(sized_broadcast(t), "trip_id", "left").withColumn("_at", position(F.col("Location"))), "positions")
    large, small = CELL_DEGREES
    found = placed.where(F.col("_at").isNotNull() & F.col("route_file").isNotNull())
    ratio = round(large / small)
    cells = materialize(found.select(F.col("route_file").alias("file_name"), _cell(F.col("_at"), small).alias("_small")).distinct(), "cells")
    cells = cells.withColumn("_large", F.struct(F.floor(F.col("_small.y") / ratio).alias("y"), F.floor(F.col("_small.x") / ratio).alias("x")))
    lists = waypoint_lists(routes)
    narrowed = materialize(cells.select("file_name", "_large").distinct().join(sized_broadcast(lists), "file_name").select(
        "file_name", "_large", _can_be_nearest(F.col("waypoints"), F.col("_large"), large).alias("waypoints")), "large-cells")
    nearest = materialize(cells.join(sized_broadcast(narrowed), ["file_name", "_large"]).select(
        F.col("file_name").alias("route_file"), "_small", _can_be_nearest(F.col("waypoints"), F.col("_small"), small).alias("waypoints")), "small-cells")
    at = F.col("_at")
    closest = F.array_min(F.transform("waypoints", lambda w: haversine_km(at["lat"], at["lon"], w["lat"], w["lon"])))
    measured = placed.withColumn("_small", _cell(at, small)).join(sized_broadcast(nearest), ["route_file", "_small"], "left")
    return measured.select(*tracked.columns, "truck_id", closest.alias("deviation_km"))
