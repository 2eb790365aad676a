"""Route geometry, trip schedules and trip progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.geo import coordinate_lat, coordinate_lon, haversine_km
from frostline.functions.timetext import ntz_micros
from frostline.operators.readings import ROUTE_STEP_SECONDS
from frostline.session import sized_broadcast
from frostline.sources.routes import ROUTE_POINTS_CTE


def route_lengths(routes: DataFrame) -> DataFrame:
    """Per route file: number of waypoints and great-circle length in km.

    Consecutive waypoints are paired by an equi-join on ``pos + 1``; repeated
    points add zero and a route of fewer than two points has length 0.
    """
    pts = routes.select("file_name", "pos", coordinate_lat(F.col("coordinate")).alias("lat"),
                        coordinate_lon(F.col("coordinate")).alias("lon"))
    nxt = pts.select(F.col("file_name").alias("_f"), (F.col("pos") - 1).alias("_p"),
                     F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    legs = pts.join(nxt, (F.col("file_name") == F.col("_f")) & (F.col("pos") == F.col("_p")), "left")
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    return (legs.groupBy("file_name")
            .agg(F.count("*").alias("waypoints"),
                 F.coalesce(F.sum(dist), F.lit(0.0)).alias("length_km")))


def route_stops(routes: DataFrame, step_seconds: int = ROUTE_STEP_SECONDS) -> DataFrame:
    """Planned stops: runs of one waypoint repeated at consecutive positions.

    One row per run of at least two equal points: ``file_name``, ``first_pos``,
    ``last_pos``, ``points`` and ``stop_seconds`` (the scheduled wait,
    ``step * (points - 1)``).  A window per route file is bounded by the size
    of that one route document.
    """
    w = Window.partitionBy("file_name").orderBy("pos")
    changed = F.when(F.lag("coordinate").over(w).eqNullSafe(F.col("coordinate")), 0).otherwise(1)
    runs = (routes.withColumn("_chg", changed)
            .withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("file_name", "_run")
            .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"),
                 F.any_value("coordinate").alias("coordinate"), F.count("*").alias("points")))
    return (runs.where(F.col("points") >= 2)
            .select("file_name", "first_pos", "last_pos", "coordinate", "points",
                    ((F.col("points") - 1) * step_seconds).cast("bigint").alias("stop_seconds")))


def with_empty_routes(lengths: DataFrame, route_files: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add files whose route is an empty array (0 waypoints, 0 km)."""
    empty = (route_files.select("file_name")
             .join(lengths.select("file_name"), "file_name", "left_anti")
             .join(rejected.select("file_name"), "file_name", "left_anti")
             .select("file_name", F.lit(0).cast("bigint").alias("waypoints"),
                     F.lit(0.0).alias("length_km")))
    return lengths.unionByName(empty)


def trip_schedules(trips: DataFrame, routes: DataFrame, step_seconds: int = ROUTE_STEP_SECONDS) -> DataFrame:
    """Every waypoint of every trip with its time ``trip_start + step * pos``.

    Trips naming a missing file or an empty route give no rows.  The route
    table is broadcast when its size is bounded, so trips stream through
    without a shuffle.
    """
    t = trips.select("trip_id", "route_file", "trip_start")
    joined = t.join(sized_broadcast(routes), F.col("route_file") == F.col("file_name"), "inner")
    return joined.select(
        "trip_id", "pos", "coordinate",
        F.timestamp_add("SECOND", F.col("pos") * step_seconds, F.col("trip_start")).alias("waypoint_time"),
        "trip_start")


def trip_progress(trips: DataFrame, routes: DataFrame, measurements: DataFrame,
                  step_seconds: int = ROUTE_STEP_SECONDS) -> DataFrame:
    """How far each trip with a known, non-empty route had got by its last measurement."""
    sizes = routes.groupBy("file_name").agg(F.count("*").alias("route_points"))
    known = trips.join(sized_broadcast(sizes), F.col("route_file") == F.col("file_name"), "inner")
    per_trip = (measurements.where(F.col("measured_at").isNotNull())
                .groupBy("trip_id")
                .agg(F.count("*").alias("readings"), F.max("measured_at").alias("last_measured")))
    joined = known.join(per_trip, "trip_id", "left")
    elapsed = ntz_micros(F.col("last_measured")) - ntz_micros(F.col("trip_start"))
    raw_pos = F.floor(elapsed / F.lit(step_seconds * 1_000_000))
    last_pos = F.when(elapsed >= 0, F.least(raw_pos, F.col("route_points") - 1)).cast("bigint")
    return joined.select(
        "trip_id",
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
        "last_measured",
        F.col("route_points").cast("bigint").alias("route_points"),
        last_pos.alias("last_pos"),
    ).withColumn("completed", F.coalesce(F.col("last_pos") == F.col("route_points") - 1, F.lit(False)))


# DuckDB statements of the route jobs (for tests).
ROUTE_LENGTH_SQL = "WITH" + ROUTE_POINTS_CTE + """,
pts AS (
    SELECT file_name, pos,
           CAST(split_part(coordinate, ',', 1) AS DOUBLE) AS lat,
           CAST(split_part(coordinate, ',', 2) AS DOUBLE) AS lon
    FROM route_points
),
legs AS (
    SELECT a.file_name,
           2 * 6371.0088 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
    FROM pts a JOIN pts b ON a.file_name = b.file_name AND b.pos = a.pos + 1
)
SELECT a.file_name, CAST(len(a.points) AS BIGINT) AS waypoints,
       coalesce((SELECT sum(km) FROM legs WHERE legs.file_name = a.file_name), 0.0) AS length_km
FROM route_arrays a
"""

TRIP_SCHEDULE_SQL = "WITH" + ROUTE_POINTS_CTE + """
SELECT t.trip_id, r.pos, r.coordinate, t.trip_start + r.pos * INTERVAL 3 SECOND AS waypoint_time
FROM trips t JOIN route_points r ON r.file_name = t.route_file
"""

TRIP_PROGRESS_SQL = "WITH" + ROUTE_POINTS_CTE + """,
sizes AS (SELECT file_name, CAST(len(points) AS BIGINT) AS route_points FROM route_arrays WHERE len(points) > 0),
per_trip AS (
    SELECT trip_id, count(*) AS readings, max(measured_at) AS last_measured
    FROM measurements WHERE measured_at IS NOT NULL GROUP BY trip_id
),
joined AS (
    SELECT t.trip_id, t.trip_start, s.route_points, coalesce(p.readings, 0) AS readings, p.last_measured
    FROM trips t JOIN sizes s ON s.file_name = t.route_file LEFT JOIN per_trip p ON p.trip_id = t.trip_id
),
progress AS (
    SELECT *, CASE WHEN last_measured >= trip_start
                   THEN least(CAST(floor(epoch_us(last_measured - trip_start) / 3000000) AS BIGINT), route_points - 1)
              END AS last_pos
    FROM joined
)
SELECT trip_id, CAST(readings AS BIGINT) AS readings, last_measured, route_points, last_pos,
       coalesce(last_pos = route_points - 1, false) AS completed
FROM progress
"""

ROUTE_STOPS_SQL = "WITH" + ROUTE_POINTS_CTE + """,
marked AS (
    SELECT file_name, pos, coordinate,
           CASE WHEN lag(coordinate) OVER (PARTITION BY file_name ORDER BY pos) IS NOT DISTINCT FROM coordinate
                THEN 0 ELSE 1 END AS chg
    FROM route_points
),
runs AS (
    SELECT *, sum(chg) OVER (PARTITION BY file_name ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT file_name, min(pos) AS first_pos, max(pos) AS last_pos, any_value(coordinate) AS coordinate,
       count(*) AS points, CAST((count(*) - 1) * 3 AS BIGINT) AS stop_seconds
FROM runs GROUP BY file_name, run HAVING count(*) >= 2
"""
