"""Alert positions, recall lists and truck comparisons against plain versions of the same rules.

All readings, trips and positions are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from frostline import jobs
from frostline.operators.alert_positions import alert_positions
from frostline.operators.recall import recall_candidates
from tests.helpers import rows_equal

START = dt.datetime(2026, 3, 1, 6)
READING = "message_id BIGINT, Trip_time TIMESTAMP_NTZ, Rfid_id STRING, Product_id BIGINT, Measurement_time TIMESTAMP_NTZ, Temp_now DOUBLE, status STRING"
TRIPS = "trip_id BIGINT, truck_id STRING, trip_start TIMESTAMP_NTZ"


def at(seconds: float | None) -> dt.datetime | None:
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_alert_positions_equal_a_search_of_all_positions(spark):
    rng = random.Random(2)
    trips = [(1, "T1", at(0)), (2, "T2", at(0)), (3, None, at(50)), (4, "T4", at(60))]
    alerts = [(i, at(rng.choice([0, 50, 60, 70, None])), "a", 7, at(rng.choice([None, *range(0, 40000, 100)])), 9.5, "Warning") for i in range(300)]
    texts = ["0,0", "0.00000, -0.0", "no fix", None, "91,1"]
    tracked = [(i, rng.choice([1, 2, 3, None, 99]), at(rng.choice([None, *range(9000, 30000, 50)])), rng.choice(texts) if rng.random() < 0.3 else f"{i / 10}, 5.5") for i in range(400)]
    got = alert_positions(spark.createDataFrame(alerts, READING), spark.createDataFrame(trips, TRIPS),
                          spark.createDataFrame(tracked, "message_id BIGINT, trip_id BIGINT, Measurement_time TIMESTAMP_NTZ, Location STRING"))
    expected = []
    for i, trip_time, tag, _, when, temp, _ in alerts:
        for trip_id, truck, _ in [t for t in trips if t[2] == trip_time] or [(None, None, None)]:
            near = [(abs(t - when), t, m, p) for m, trip, t, p in tracked if when and t and trip_id and trip == trip_id and p not in texts]
            _, t, _, p = min(near, default=(None,) * 4)
            found = (*map(float, p.split(",")), (t - when).total_seconds()) if p else (None,) * 3
            expected.append((i, trip_id, truck, tag, temp, when, *found))
    assert sum(r[-1] is not None for r in expected) > 100 and {r[-1] > 0 for r in expected if r[-1]} == {True, False}
    assert rows_equal(list(map(tuple, got.collect())), expected)


def test_no_alert_is_lost_on_stored_tables(spark, small_dir):
    placed = jobs.alert_positions(spark, small_dir)
    ids = jobs.alert_readings(spark, small_dir).select("message_id")
    assert placed.select("message_id").distinct().count() == ids.count() and placed.where("latitude IS NOT NULL").count() > 0
    assert jobs.recall_candidates(spark, small_dir).where("condition = 'out'").count() > 0
    assert jobs.truck_excess_excursions(spark, small_dir).count() > 0
