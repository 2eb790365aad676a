"""Waypoint geometry as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG mean radius R1).
EARTH_RADIUS_KM = 6371.0088


def coordinate_lat(coordinate: Column) -> Column:
    """Latitude in decimal degrees from '"lat,lon"' text; null if unparsable."""
    return F.trim(F.split_part(coordinate, F.lit(","), F.lit(1))).try_cast("double")


def coordinate_lon(coordinate: Column) -> Column:
    """Longitude in decimal degrees from '"lat,lon"' text; null if unparsable."""
    return F.trim(F.split_part(coordinate, F.lit(","), F.lit(2))).try_cast("double")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in decimal degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding overshoot above 1; a null point gives null (``least``
    # would skip the null and return 1).
    root = F.sqrt(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))
