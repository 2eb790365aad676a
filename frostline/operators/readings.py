"""From raw sensor measurements to the seven-field reading a producer publishes.

The next-waypoint lookup is an as-of join: each measurement gets the first
waypoint of its trip's schedule strictly later than its time.  Waypoints are
timed on a fixed step (``trip_start + step * pos``), so the index of that
waypoint is computed arithmetically and the as-of join becomes an equi-join on
``(route_file, pos)``.  No schedule is materialised and nothing is sorted; the
route table is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.timetext import ntz_micros, render_time
from frostline.session import sized_broadcast
from frostline.sources.routes import ROUTE_POINTS_CTE

ROUTE_STEP_SECONDS = 3

READING_COLUMNS = ["Rfid_id", "Product_id", "Name", "Measurement_time", "Temp_now", "Trip_time", "Location"]


def attach_catalog(measurements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner lookup of ``Rfid_id, Product_name`` on ``product_id = Product_id``.

    Rows with a null or unknown product are dropped; the catalog holds one row
    per product, so every other row appears once.
    """
    cat = catalog.select(F.col("Product_id").alias("_cat_pid"), "Rfid_id", "Product_name")
    joined = measurements.join(sized_broadcast(cat), measurements["product_id"] == F.col("_cat_pid"), "inner")
    return joined.drop("_cat_pid")


def next_waypoint_pos(at: Column, trip_start: Column, step_seconds: int = ROUTE_STEP_SECONDS) -> Column:
    """Index of the first waypoint timed strictly after ``at``.

    Waypoint ``i`` is at ``trip_start + step * i``.  A time before the start
    gets 0; a time exactly on waypoint ``i`` gets ``i + 1``.
    """
    elapsed = ntz_micros(at) - ntz_micros(trip_start)
    step = F.lit(step_seconds * 1_000_000)
    return F.when(elapsed < 0, F.lit(0)).otherwise(F.floor(elapsed / step) + 1).cast("int")


def attach_next_waypoint(rows: DataFrame, routes: DataFrame, at: str, trip_start: str, route_file: str,
                         out: str = "Location", step_seconds: int = ROUTE_STEP_SECONDS) -> DataFrame:
    """Add ``out``: the coordinate of the next waypoint, or '' when there is none.

    '' also when the time, the trip start or the route is missing, or the route
    is empty.  No row is dropped or repeated: ``(file_name, pos)`` is unique.
    """
    pos = F.when(F.col(route_file).isNotNull(),
                 next_waypoint_pos(F.col(at), F.col(trip_start), step_seconds))
    staged = rows.withColumn("_wp_pos", pos)
    wp = routes.select(F.col("file_name").alias("_wp_file"), F.col("pos").alias("_wp_pos2"),
                       F.col("coordinate").alias("_wp_coord"))
    cond = (F.col(route_file) == F.col("_wp_file")) & (F.col("_wp_pos") == F.col("_wp_pos2"))
    joined = staged.join(sized_broadcast(wp), cond, "left")
    return (joined.withColumn(out, F.coalesce(F.col("_wp_coord"), F.lit("")))
            .drop("_wp_pos", "_wp_file", "_wp_pos2", "_wp_coord"))


def attach_trips(measurements: DataFrame, trips: DataFrame) -> DataFrame:
    """Left lookup of ``route_file, trip_start`` by ``trip_id`` (trip ids are unique)."""
    t = trips.select(F.col("trip_id").alias("_trip_id"), "route_file", "trip_start")
    joined = measurements.join(sized_broadcast(t), measurements["trip_id"] == F.col("_trip_id"), "left")
    return joined.drop("_trip_id")


def locate_measurements(measurements: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Each measurement with ``route_file, trip_start`` and its next-waypoint ``Location``."""
    with_trip = attach_trips(measurements, trips)
    return attach_next_waypoint(with_trip, routes, "measured_at", "trip_start", "route_file")


def assemble(measurements: DataFrame, catalog: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The reading record per measurement with a catalog product.

    Temperatures are rounded half-to-even to 2 decimals (null and NaN kept);
    times are rendered as wire text, without a zero fraction.
    """
    located = locate_measurements(attach_catalog(measurements, catalog), trips, routes)
    return located.select(
        "measurement_id",
        "Rfid_id",
        F.col("product_id").alias("Product_id"),
        F.col("Product_name").alias("Name"),
        render_time(F.col("measured_at")).alias("Measurement_time"),
        F.bround(F.col("temp_c"), 2).alias("Temp_now"),
        render_time(F.col("trip_start")).alias("Trip_time"),
        "Location",
    )


# DuckDB statements of the measurement jobs (for tests).  The next waypoint is
# found with DuckDB's own ASOF join over a materialised schedule, an
# independent route to the same answer as the computed index above.
CATALOG_LOOKUP_SQL = """
SELECT m.measurement_id, m.product_id, c.Rfid_id, c.Product_name
FROM measurements m JOIN product_catalog c ON m.product_id = c.Product_id
"""

_SCHEDULE_CTE = ROUTE_POINTS_CTE + """,
schedule AS (
    SELECT t.trip_id, r.coordinate, t.trip_start + r.pos * INTERVAL 3 SECOND AS waypoint_time
    FROM trips t JOIN route_points r ON r.file_name = t.route_file
)"""

NEXT_WAYPOINT_SQL = "WITH" + _SCHEDULE_CTE + """
SELECT m.measurement_id, m.trip_id, m.measured_at, coalesce(s.coordinate, '') AS Location
FROM measurements m ASOF LEFT JOIN schedule s ON m.trip_id = s.trip_id AND m.measured_at < s.waypoint_time
"""

READING_RECORD_SQL = "WITH" + _SCHEDULE_CTE + r""",
located AS (
    SELECT m.*, coalesce(s.coordinate, '') AS Location
    FROM measurements m ASOF LEFT JOIN schedule s ON m.trip_id = s.trip_id AND m.measured_at < s.waypoint_time
)
SELECT l.measurement_id, c.Rfid_id, l.product_id AS Product_id, c.Product_name AS Name,
       regexp_replace(strftime(l.measured_at, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', '') AS Measurement_time,
       CASE WHEN isnan(l.temp_c) THEN l.temp_c ELSE round_even(l.temp_c, 2) END AS Temp_now,
       regexp_replace(strftime(t.trip_start, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', '') AS Trip_time,
       l.Location
FROM located l
JOIN product_catalog c ON c.Product_id = l.product_id
LEFT JOIN trips t ON t.trip_id = l.trip_id
"""
