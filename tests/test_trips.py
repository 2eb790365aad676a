"""Jobs over whole trips, against plain versions of the same rules.

All readings, trips and routes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter

from frostline import jobs
from frostline.operators.deviation import route_deviations

START = dt.datetime(2026, 3, 1, 6)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def plain_wide(episodes: list[tuple[str, int, int]]) -> list[tuple]:
    """Every half second is looked at, so that the gaps between whole seconds are seen too."""
    last = max(e for _, _, e in episodes)
    out, run = [], None
    for half in range(0, 2 * last + 3):
        tags = {tag for tag, s, e in episodes if 2 * s <= half <= 2 * e}
        if len(tags) >= 2:
            run = run or [half, half, set(), 0]
            run[1], run[2], run[3] = half, run[2] | tags, max(run[3], len(tags))
        elif run:
            out.append((at(run[0] / 2), at(run[1] / 2), len(run[2]), run[3], (run[1] - run[0]) / 2))
            run = None
    return out


def kilometres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_deviation_equals_a_search_of_all_waypoints(spark):
    rng = random.Random(6)
    lines = {"a": [(40 + i * 0.0007, -3 + math.sin(i / 30) / 50) for i in range(600)], "b": [(-17.5, 179.9 + i * 0.001) for i in range(90)] + [(89.99, 10.0)], "empty": []}
    trips = [(1, "T1", "a"), (2, None, "b"), (3, "T3", "empty"), (4, "T4", "missing")]
    near = lambda p, spread: (p[0] + rng.gauss(0, spread), p[1] + rng.gauss(0, spread))
    points = [(1, p) for p in lines["a"][::60]] + [(1, near(rng.choice(lines["a"]), s)) for s in (0.0001, 0.01, 0.3, 5) for _ in range(60)]
    points += [(2, (rng.uniform(-90, 90), rng.uniform(-180, 180))) for _ in range(150)] + [(i, (0.0, 0.0)) for i in (1, 3, 4, 9)] + [(2, (-17.5, -179.99)), (2, (90.0, 180.0))]
    texts = [(i, f"{lat!r} ,  {lon!r}") for i, (lat, lon) in points] + [(1, t) for t in ("", "no fix", None, "1,2,3", "91,0", "0,181", "NaN,1", "1", "+40.,-3e0")]
    tracked = spark.createDataFrame([(n, i, t) for n, (i, t) in enumerate(texts)], "message_id BIGINT, trip_id BIGINT, Location STRING")
    routes = spark.createDataFrame([(f, i, f"{p[0]!r},{p[1]!r}") for f, line in lines.items() for i, p in enumerate(line)], "file_name STRING, pos INT, coordinate STRING")
    got = {r["message_id"]: r for r in route_deviations(tracked, spark.createDataFrame(trips, "trip_id BIGINT, truck_id STRING, route_file STRING"), routes).collect()}
    files = {i: lines.get(f, []) for i, _, f in trips}
    points += [(1, None)] * 8 + [(1, (40.0, -3.0))]
    assert len(got) == len(texts)
    for n, (i, p) in enumerate(points):
        expected = min((kilometres(p, w) for w in files.get(i, [])), default=None) if p else None
        assert expected is None and got[n]["deviation_km"] is None or math.isclose(got[n]["deviation_km"], expected, rel_tol=1e-9, abs_tol=1e-9), (n, p, expected, got[n])
    assert all(got[n]["deviation_km"] == 0 for n in range(10)) and got[0]["truck_id"] == "T1"


def test_route_deviation_keeps_every_message_once(spark, small_dir):
    got = jobs.trip_route_deviation(spark, small_dir)
    assert got.count() == got.select("message_id").distinct().count() == spark.read.parquet(f"{small_dir}/tracked_messages.parquet").select("message_id").distinct().count()
