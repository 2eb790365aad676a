"""Supplier limits, routes and the next-waypoint lookup on hand-built inputs.

Snapshot bodies, routes and trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from frostline.operators.limits_audit import change_log, validation_report
from frostline.operators.readings import locate_measurements
from frostline.operators.route_metrics import route_lengths, route_stops, trip_progress, trip_schedules
from frostline.plans.asof_limits import attach_snapshot
from frostline.sources.limits import all_limits, current_limits
from frostline.sources.routes import parse_routes, route_rejects
from tests.helpers import snapshots

UTC = dt.timezone.utc


def at(h, m=0, s=0, us=0):
    return dt.datetime(2026, 3, 1, h, m, s, us, tzinfo=UTC)


BODIES = [
    (1, at(1), '[{"min_temp": 0, "max_temp": 4}, {"min_temp": " -1 ", "max_temp": "2.5"}]'),
    (2, at(2), '<html><body>502 Bad Gateway</body></html>'),
    (3, at(3), '[{"min_temp": 1, "max_temp": 4, "sku": "A"}, {"min_temp": "n/a", "max_temp": 2}, '
               '{"max_temp": 3}, "oops", {"min_temp": "NaN", "max_temp": null}, {"min_temp": 9, "max_temp": 2}]'),
    (4, at(3), '[{"min_temp": 1, "max_temp": 4'),
    (5, at(4), ''),
]


@pytest.fixture(scope="module")
def snaps(spark):
    return snapshots(spark, BODIES)


def test_newest_valid_snapshot_is_used(snaps):
    rows = sorted(current_limits(snaps).collect(), key=lambda r: r["Product_id"])
    assert {r["snapshot_id"] for r in rows} == {3}
    got = [(r["Product_id"], r["min_temp"], r["max_temp"], r["limits_valid"]) for r in rows]
    assert got == [(1, 1.0, 4.0, True), (2, None, 2.0, False), (3, None, 3.0, False), (4, None, None, False),
                   (5, None, None, False), (6, 9.0, 2.0, True)]


def test_ties_in_fetch_time_go_to_the_larger_id(spark):
    s = snapshots(spark, [(7, at(5), '[{"min_temp": 1, "max_temp": 2}]'),
                          (8, at(5), '[{"min_temp": 3, "max_temp": 4}]')])
    (row,) = current_limits(s).collect()
    assert (row["snapshot_id"], row["min_temp"]) == (8, 3.0)


def test_padded_numeric_text_is_read(snaps):
    first = {r["Product_id"]: r for r in all_limits(snaps).where("snapshot_id = 1").collect()}
    assert (first[2]["min_temp"], first[2]["max_temp"]) == (-1.0, 2.5)


def test_validation_report(spark, snaps):
    catalog = spark.createDataFrame([(i, f"T{i}", f"p{i}") for i in range(1, 9)],
                                    "Product_id BIGINT, Rfid_id STRING, Product_name STRING")
    got = {r["snapshot_id"]: r for r in validation_report(snaps, catalog).collect()}
    assert not got[2]["body_valid"] and got[2]["entries"] is None and got[2]["missing_products"] is None
    assert not got[4]["body_valid"] and not got[5]["body_valid"]
    r = got[3]
    assert (r["entries"], r["valid_entries"], r["invalid_entries"], r["inverted_entries"], r["missing_products"]) \
        == (6, 2, 4, 1, 2)
    assert (got[1]["entries"], got[1]["missing_products"]) == (2, 6)


def test_change_log_counts_absent_products_as_null(snaps):
    rows = {(r["Product_id"], r["snapshot_id"]): r for r in change_log(snaps).collect()}
    assert set(rows) == {(1, 3), (2, 3), (3, 3), (6, 3)}
    assert (rows[(2, 3)]["old_min"], rows[(2, 3)]["new_min"], rows[(2, 3)]["new_max"]) == (-1.0, None, 2.0)
    assert (rows[(6, 3)]["old_min"], rows[(6, 3)]["new_min"]) == (None, 9.0)


def test_snapshot_current_at_publish_time(spark, snaps):
    msgs = spark.createDataFrame([(1, at(0, 30)), (2, at(1)), (3, at(2, 59, 59)), (4, at(3)), (5, at(23))],
                                 "message_id BIGINT, publish_time TIMESTAMP")
    got = {r["message_id"]: r["snapshot_id"] for r in attach_snapshot(msgs, snaps).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 3, 5: 3}


ROUTES = [
    ("r/abc.json", '["A", "B", "C"]'),
    ("r/spaced.json", '[\n  "40.00000,-3.00000",\n  "40.00000,-3.00000",\n  "40.00900,-3.00000"\n]'),
    ("r/empty.json", "[]"),
    ("r/bad.json", '["A", 2]'),
    ("r/broken.json", '["A", "B"'),
]


@pytest.fixture(scope="module")
def route_files(spark):
    return spark.createDataFrame(ROUTES, "file_name STRING, body STRING")


def test_routes_are_read_in_order_and_bad_files_quarantined(route_files):
    rows = sorted((r["file_name"], r["pos"], r["coordinate"]) for r in parse_routes(route_files).collect())
    assert [r for r in rows if r[0] == "r/abc.json"] == [("r/abc.json", 0, "A"), ("r/abc.json", 1, "B"),
                                                         ("r/abc.json", 2, "C")]
    assert not [r for r in rows if r[0] in ("r/empty.json", "r/bad.json", "r/broken.json")]
    rejects = {r["file_name"]: r["reject_reason"] for r in route_rejects(route_files).collect()}
    assert rejects == {"r/bad.json": "non_string_waypoint", "r/broken.json": "not_an_array"}


def test_route_length_adds_zero_for_a_stop(route_files):
    got = {r["file_name"]: (r["waypoints"], r["length_km"]) for r in route_lengths(parse_routes(route_files))
           .where("file_name = 'r/spaced.json'").collect()}
    waypoints, km = got["r/spaced.json"]
    assert waypoints == 3
    # 0.009 degrees of latitude on a 6371.0088 km sphere
    assert km == pytest.approx(6371.0088 * 0.009 * 3.141592653589793 / 180, rel=1e-9)


T = dt.datetime(2026, 3, 1, 8, 0, 0)


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame([(1, "TRK-1", "r/abc.json", T), (2, "TRK-2", "r/empty.json", T),
                                  (3, None, "r/missing.json", T)],
                                 "trip_id BIGINT, truck_id STRING, route_file STRING, trip_start TIMESTAMP_NTZ")


LOOKUPS = [
    (T - dt.timedelta(seconds=10), "A"),
    (T - dt.timedelta(microseconds=1), "A"),
    (T, "B"),
    (T + dt.timedelta(seconds=2, microseconds=999999), "B"),
    (T + dt.timedelta(seconds=3), "C"),
    (T + dt.timedelta(seconds=5, microseconds=999999), "C"),
    (T + dt.timedelta(seconds=6), ""),
    (T + dt.timedelta(hours=5), ""),
    (None, ""),
]


def test_next_waypoint_is_strictly_later(spark, route_files, trips):
    rows = [(i, 1, 1, t, 3.0) for i, (t, _) in enumerate(LOOKUPS)]
    rows += [(100, 2, 1, T, 3.0), (101, 3, 1, T, 3.0), (102, 99, 1, T, 3.0), (103, None, 1, T, 3.0)]
    meas = spark.createDataFrame(rows, "measurement_id BIGINT, trip_id BIGINT, product_id BIGINT, "
                                       "measured_at TIMESTAMP_NTZ, temp_c DOUBLE")
    got = {r["measurement_id"]: r["Location"] for r in
           locate_measurements(meas, trips, parse_routes(route_files)).collect()}
    assert len(got) == len(rows)
    for i, (_, expected) in enumerate(LOOKUPS):
        assert got[i] == expected, LOOKUPS[i]
    assert got[100] == got[101] == got[102] == got[103] == ""


def test_schedules_and_progress(spark, route_files, trips):
    sched = sorted((r["trip_id"], r["pos"], r["coordinate"], r["waypoint_time"])
                   for r in trip_schedules(trips, parse_routes(route_files)).collect())
    assert sched == [(1, i, c, T + dt.timedelta(seconds=3 * i)) for i, c in enumerate("ABC")]
    meas = spark.createDataFrame([(1, 1, T + dt.timedelta(seconds=4)), (2, 1, T + dt.timedelta(seconds=4)),
                                  (3, 1, None)], "measurement_id BIGINT, trip_id BIGINT, measured_at TIMESTAMP_NTZ")
    (row,) = trip_progress(trips, parse_routes(route_files), meas).collect()
    assert (row["trip_id"], row["readings"], row["route_points"], row["last_pos"], row["completed"]) == \
        (1, 2, 3, 1, False)


def test_route_stops(spark):
    files = spark.createDataFrame([("r.json", '["A", "B", "B", "B", "C", "A", "A"]'), ("e.json", "[]")],
                                  "file_name STRING, body STRING")
    got = sorted(tuple(r) for r in route_stops(parse_routes(files)).collect())
    assert got == [("r.json", 1, 3, "B", 3, 6), ("r.json", 5, 6, "A", 2, 3)]
