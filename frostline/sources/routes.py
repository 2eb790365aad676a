"""Routes: ordered waypoint lists, one JSON array of '"lat,lon"' strings per file.

Bodies are parsed with built-in JSON functions and exploded with their
positions, so routes of any number and length are read in parallel.  A body
that is not an array of strings goes to a quarantine frame with a reason
instead of being half-read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.codecs import parse_array
from frostline.functions.json_fields import variant_type

ROUTE_COLUMNS = ["file_name", "pos", "coordinate"]


def route_bodies_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, body`` for every route file under ``path`` (one whole text per file).

    ``file_name`` is the path relative to ``path``, e.g. ``routes/route-001.json``.
    """
    root = path.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body")))
    # file paths come back as URIs (file:/..., hdfs://host/...); keep what follows the root
    rel = F.regexp_replace(F.col("file_path"), r"^.*?" + re.escape(root.split("://")[-1]) + "/", "")
    return raw.select(rel.alias("file_name"), "body")


def _checked(route_files: DataFrame) -> DataFrame:
    arr = parse_array(F.col("body"))
    all_strings = F.forall(arr, lambda e: variant_type(e) == "STRING")
    reason = (F.when(arr.isNull(), F.lit("not_an_array"))
              .when(~all_strings, F.lit("non_string_waypoint")))
    return route_files.select("file_name", arr.alias("points"), reason.alias("reject_reason"))


def parse_routes(route_files: DataFrame) -> DataFrame:
    """One row per waypoint: ``file_name, pos`` (0-based) and ``coordinate`` (text unchanged).

    An empty array gives no rows; repeated points keep their own positions.
    Files that fail the check are left out; see :func:`route_rejects`.
    """
    ok = _checked(route_files).where(F.col("reject_reason").isNull())
    return ok.select(
        "file_name",
        F.posexplode(F.transform("points", lambda e: F.try_variant_get(e, "$", "string")))
        .alias("pos", "coordinate"),
    ).select("file_name", F.col("pos").cast("int").alias("pos"), "coordinate")


def route_rejects(route_files: DataFrame) -> DataFrame:
    """Route files whose body is not a JSON array of strings, with the reason."""
    return _checked(route_files).where(F.col("reject_reason").isNotNull()).select(
        "file_name", "reject_reason")


def route_sizes(routes: DataFrame) -> DataFrame:
    """``file_name, route_points`` for every parsed route (empty routes give 0)."""
    return routes.groupBy("file_name").agg(F.count("*").alias("route_points"))


# DuckDB statement of the route rows over a ``route_files`` view; shared as a
# CTE by the other route queries.
ROUTE_POINTS_CTE = """
route_arrays AS (
    SELECT file_name, json_extract_string(body, '$[*]') AS points
    FROM route_files
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
route_points AS (
    SELECT file_name, CAST(generate_subscripts(points, 1) - 1 AS INTEGER) AS pos, unnest(points) AS coordinate
    FROM route_arrays
)"""

# Waypoint rows of every route file (DuckDB, for tests).
ROUTE_WAYPOINTS_SQL = "WITH" + ROUTE_POINTS_CTE + """
SELECT file_name, pos, coordinate FROM route_points
"""
