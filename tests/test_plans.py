"""Physical plans of the main path: JVM-only, broadcast lookups, pruned scans."""

from __future__ import annotations

import re

from frostline import jobs
from frostline.plans.monitor import judged_messages


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_runs_without_python_and_broadcasts_the_limits(spark, small_dir):
    text = plan_text(judged_messages(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text
    # the readings are shuffled at most once (on the message id, for the dedup)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^,]+)", text)
    reading_shuffles = [s for s in shuffles if "message_id" in s]
    assert len(reading_shuffles) <= 1


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.asof_next_waypoint(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    measurement_scan = [s for s in schemas if "measured_at" in s]
    assert measurement_scan and all("temp_c" not in s and "product_id" not in s for s in measurement_scan)


def test_aggregations_combine_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.excursion_rate_daily(spark, small_dir))
    assert text.count("HashAggregate") >= 2
