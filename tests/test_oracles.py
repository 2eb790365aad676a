"""Jobs against their DuckDB statements over the stored sf0.001 tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from frostline import jobs
from frostline.operators import alerts, classify, limits_audit, parse, quality, readings, route_metrics
from frostline.sources import catalog, limits, routes

CASES = {
    "source_routes": (jobs.source_routes, routes.ROUTE_WAYPOINTS_SQL),
    "source_product_catalog": (jobs.source_product_catalog, catalog.CATALOG_SQL),
    "source_supplier_limits": (jobs.source_supplier_limits, limits.CURRENT_LIMITS_SQL),
    "parse_readings": (jobs.parse_readings, parse.PARSED_READINGS_SQL),
    "reject_unclassifiable": (jobs.reject_unclassifiable, classify.REJECT_REASON_SQL),
    "classify_temperature": (jobs.classify_temperature, classify.TEMPERATURE_STATUS_SQL),
    "join_supplier_limits": (jobs.join_supplier_limits, classify.LIMITS_LOOKUP_SQL),
    "decode_push_envelopes": (jobs.decode_push_envelopes, alerts.DECODED_ENVELOPES_SQL),
    "filter_alerts": (jobs.filter_alerts, alerts.ALERT_PAYLOADS_SQL),
    "join_product_catalog": (jobs.join_product_catalog, readings.CATALOG_LOOKUP_SQL),
    "asof_next_waypoint": (jobs.asof_next_waypoint, readings.NEXT_WAYPOINT_SQL),
    "assemble_readings": (jobs.assemble_readings, readings.READING_RECORD_SQL),
    "export_route_schedules": (jobs.export_route_schedules, route_metrics.TRIP_SCHEDULE_SQL),
    "route_length": (jobs.route_length, route_metrics.ROUTE_LENGTH_SQL),
    "trip_progress": (jobs.trip_progress, route_metrics.TRIP_PROGRESS_SQL),
    "route_stops": (jobs.route_stops, route_metrics.ROUTE_STOPS_SQL),
    "dedupe_messages": (jobs.dedupe_messages, quality.DELIVERY_COUNTS_SQL),
    "duplicate_delivery_report": (jobs.duplicate_delivery_report, quality.DUPLICATE_DELIVERIES_SQL),
    "late_delivery_backlog": (jobs.late_delivery_backlog, quality.LATE_BACKLOG_SQL),
    "products_without_limits": (jobs.products_without_limits, limits_audit.PRODUCTS_WITHOUT_LIMITS_SQL),
    "limits_validation_report": (jobs.limits_validation_report, limits_audit.LIMITS_VALIDATION_SQL),
}


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_statement(spark, duck, small_dir, name):
    job, sql = CASES[name]
    res = duck.sql(sql)
    cols = res.columns
    expected = collections.Counter(tuple(norm(v) for v in row) for row in res.fetchall())
    df = job(spark, small_dir)
    assert df.columns == cols
    got = collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    assert got == expected
