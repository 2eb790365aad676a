"""Merge sinks: the newest row per reading identity wins, merging again changes
nothing, and tag-state versions apply exactly once.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frostline.sinks.versioned import VersionedTable
from frostline.streaming.upserts import merge_history, merge_tag_state, read_merged_history, read_tag_state

UTC = dt.timezone.utc
DDL = ("Product_id BIGINT, Rfid_id STRING, Name STRING, Temp_now DOUBLE, Status STRING, Measurement_time STRING, "
       "Processing_time STRING, Trip_time STRING, Location STRING, message_id BIGINT, publish_time TIMESTAMP")


def row(mid, pub_s, temp, tag="t1", mt="2026-03-01 08:00:00", day="2026-03-01"):
    return (1, tag, "n", temp, "Ok", mt, f"{day} 09:00:00", "2026-03-01 07:00:00", "", mid,
            dt.datetime(2026, 3, 1, 9, 0, pub_s, tzinfo=UTC))


def table_rows(spark, path):
    return sorted(((r["Rfid_id"], r["Measurement_time"], r["message_id"], r["Temp_now"])
                   for r in read_merged_history(spark, path).collect()), key=repr)


def test_history_upsert_keeps_the_newest_row_per_identity(spark, tmp_path):
    table = str(tmp_path / "history")
    first = spark.createDataFrame([row(1, 0, 3.0), row(2, 0, 4.0, mt="2026-03-01 08:00:03"),
                                   row(3, 0, 5.0, tag=None, mt="2026-03-02 08:00:00")], DDL)
    merge_history(spark, first, table, "run-0")
    # a producer retry (new id, later publish) and a null-tag repeat
    second = spark.createDataFrame([row(9, 5, 3.5), row(8, 1, 6.0, tag=None, mt="2026-03-02 08:00:00")], DDL)
    merge_history(spark, second, table, "run-1")
    expected = [(None, "2026-03-02 08:00:00", 8, 6.0), ("t1", "2026-03-01 08:00:00", 9, 3.5),
                ("t1", "2026-03-01 08:00:03", 2, 4.0)]
    expected = sorted(expected, key=repr)
    assert table_rows(spark, table) == expected
    merge_history(spark, second, table, "run-2")
    assert table_rows(spark, table) == expected


def test_tag_state_applies_each_batch_once(spark, tmp_path):
    table = str(tmp_path / "state")
    schema = "Rfid_id STRING, Product_id BIGINT, Temp_now DOUBLE, status STRING, Measurement_time TIMESTAMP_NTZ, " \
             "Location STRING, publish_time TIMESTAMP, message_id BIGINT"
    t = dt.datetime(2026, 3, 1, 8)
    b1 = spark.createDataFrame([("A", 1, 3.0, "Ok", t, "x", dt.datetime(2026, 3, 1, tzinfo=UTC), 1),
                                ("A", 1, 9.0, "Warning", t + dt.timedelta(seconds=5), "y",
                                 dt.datetime(2026, 3, 1, tzinfo=UTC), 2)], schema)
    assert merge_tag_state(spark, b1, table, "run2-0")
    assert not merge_tag_state(spark, b1, table, "run2-0")
    # a late reading older than the stored one counts but does not replace it
    b2 = spark.createDataFrame([("A", 1, 1.0, "Ok", t - dt.timedelta(hours=1), "z",
                                 dt.datetime(2026, 3, 2, tzinfo=UTC), 3)], schema)
    # another run, whose key sorts before the first and whose batches count from 0 again
    assert merge_tag_state(spark, b2, table, "run1-0")
    (state,) = read_tag_state(spark, table).collect()
    assert (state["Temp_now"], state["Status"], state["readings_seen"], state["warnings_seen"]) == (9.0, "Warning", 3, 1)
    assert read_tag_state(spark, table).where(F.col("Rfid_id") == "A").count() == 1


def test_a_failed_write_loses_no_stored_row(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "history")
    merge_history(spark, spark.createDataFrame([row(1, 0, 3.0)], DDL), table, "run-0")
    second = spark.createDataFrame([row(2, 1, 4.0)], DDL)

    def stop(*_):
        raise OSError("stopped before the version was put in place")

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "publish", stop)
        with pytest.raises(OSError):
            merge_history(spark, second, table, "run-1")
    assert [r[2] for r in table_rows(spark, table)] == [1]
    assert merge_history(spark, second, table, "run-1") and not merge_history(spark, second, table, "run-1")
    assert [r[2] for r in table_rows(spark, table)] == [2]


def test_merged_segments_keep_all_rows_and_leave_old_ones_alone(spark, tmp_path):
    table = str(tmp_path / "history")
    for i in range(9):
        rows = [row(i, i, float(i)), row(100 + i, i, float(i), mt=f"2026-03-0{i + 1} 08:00:00")]
        merge_history(spark, spark.createDataFrame(rows, DDL), table, f"run-{i}")
        if i == 7:
            merged = VersionedTable(spark, table).current().segments
    now = VersionedTable(spark, table).current().segments
    assert [level for _, level in merged] == [1] and now[0] == merged[0] and len(now) == 2
    expected = {f"2026-03-0{i + 1} 08:00:00" for i in range(9)}
    got = table_rows(spark, table)
    assert len(got) == 9 and {r[1] for r in got} == expected


def test_tag_state_survives_the_removal_of_old_versions(spark, tmp_path):
    table = tmp_path / "state"
    schema = "Rfid_id STRING, Product_id BIGINT, Temp_now DOUBLE, status STRING, Measurement_time TIMESTAMP_NTZ, Location STRING, " \
             "publish_time TIMESTAMP, message_id BIGINT"
    reading = lambda i: spark.createDataFrame([("A", 1, 3.0, "Ok", dt.datetime(2026, 3, 1, 8, i), "x", dt.datetime(2026, 3, 1, tzinfo=UTC), i)], schema)
    for i in range(3):
        merge_tag_state(spark, reading(i), str(table), f"run-{i}")
    for old in sorted((table / "versions").glob("*.json"))[:-1]:
        old.unlink()
    assert not merge_tag_state(spark, reading(1), str(table), "run-1")
    assert merge_tag_state(spark, reading(3), str(table), "run-3")
    assert read_tag_state(spark, str(table)).first()["readings_seen"] == 4
