"""Every job runs on the stored sf0.001 tables with its declared columns, and the
laws between jobs hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frostline import jobs
from frostline.session import materialize

HISTORY = ["Product_id", "Rfid_id", "Name", "Temp_now", "Status", "Measurement_time", "Processing_time", "Trip_time",
           "Location"]


def test_accepted_plus_rejected_equals_input(spark, small_dir):
    reasons = jobs.reject_unclassifiable(spark, small_dir)
    assert reasons.count() == jobs.source_messages(spark, small_dir).count()
    accepted = reasons.where(F.col("reject_reason").isNull()).count()
    assert accepted == jobs.classify_temperature(spark, small_dir).count()


def test_alerts_are_the_warning_rows(spark, small_dir):
    warnings = jobs.classify_temperature(spark, small_dir).where(F.col("status") == "Warning").count()
    assert jobs.excursion_log(spark, small_dir).count() == warnings


def test_backfill_twice_into_one_folder_leaves_the_same_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "backfill")
    first = [tuple(r) for r in jobs.backfill_history(spark, small_dir, out).collect()]
    second = jobs.backfill_history(spark, small_dir, out)
    assert second.count() == len(first)
    assert second.exceptAll(spark.createDataFrame(first, second.schema)).count() == 0


def test_a_rebuild_stores_payloads_of_rejects_only(spark, small_dir, tmp_path, monkeypatch):
    stored = {}
    monkeypatch.setattr(jobs, "materialize", lambda rows, label: stored.setdefault(label, materialize(rows, label)))
    jobs.backfill_history(spark, small_dir, str(tmp_path / "backfill"))
    held = stored["judged"].where("value IS NOT NULL").select("reject_reason").distinct().collect()
    assert held and all(r["reject_reason"] for r in held)
