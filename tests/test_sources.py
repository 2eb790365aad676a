"""Readers of document files and schema conformance.

The files are written by the tests; their content is made up.
"""

from __future__ import annotations

import json
from frostline.sources.catalog import read_catalog
from frostline.sources.limits import limits_from_response
from frostline.sources.messages import read_distinct_messages
from frostline.sources.routes import parse_routes, route_bodies_from_folder
from tests.helpers import messages


def test_routes_from_a_folder_of_files(spark, tmp_path):
    (tmp_path / "routes").mkdir()
    (tmp_path / "routes" / "a.json").write_text('[\n  "1.0,2.0",\n  "1.5,2.5"\n]')
    (tmp_path / "routes" / "b.json").write_text("[]")
    bodies = route_bodies_from_folder(spark, str(tmp_path))
    names = sorted(r["file_name"] for r in bodies.collect())
    assert names == ["routes/a.json", "routes/b.json"]
    rows = sorted((r["file_name"], r["pos"], r["coordinate"]) for r in parse_routes(bodies).collect())
    assert rows == [("routes/a.json", 0, "1.0,2.0"), ("routes/a.json", 1, "1.5,2.5")]


def test_limits_from_a_saved_response(spark, tmp_path):
    path = tmp_path / "limits.json"
    path.write_text(json.dumps([{"min_temp": " 2 ", "max_temp": 4}, {"min_temp": "n/a", "max_temp": 1}]))
    rows = sorted((r["Product_id"], r["min_temp"], r["max_temp"], r["limits_valid"])
                  for r in limits_from_response(spark, str(path)).collect())
    assert rows == [(1, 2.0, 4.0, True), (2, None, 1.0, False)]


def test_catalog_document(spark, tmp_path):
    path = tmp_path / "products.json"
    path.write_text(json.dumps([{"Rfid_id": "ABCD1234", "Product_id": 1, "Product_name": " Yogur "},
                                {"Rfid_id": "EFGH5678", "Product_id": 2, "Product_name": None}], indent=2))
    rows = sorted(tuple(r) for r in read_catalog(spark, str(path), fmt="json").collect())
    assert rows[0] == (1, "ABCD1234", " Yogur ") and rows[1][2] is None


def test_redelivered_messages_are_dropped_without_moving_payloads(spark, tmp_path):
    path = str(tmp_path / "topic.parquet")
    sent = messages(spark, ["one", "two", "three", "four"]).withColumnRenamed("value", "payload")
    for _ in range(8):  # a file for each delivery, enough of them to be read by all cores
        sent.coalesce(1).write.mode("append").parquet(path)
    found = read_distinct_messages(spark, path)
    assert sorted((r["message_id"], bytes(r["value"])) for r in found.collect()) == [(1, b"one"), (2, b"two"), (3, b"three"), (4, b"four")]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
