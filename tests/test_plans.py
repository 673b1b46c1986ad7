"""Plan shape: no Python UDFs, no nested-loop joins against facts, pruned and filtered scans."""

import pytest

from roadmart import jobs
from tests.support import data_dir

BATCH_JOBS = [
    "street_dimension", "camera_staging", "camera_dimension", "segment_dimension", "violation_fact",
    "congestion_fact_deduplicated", "crash_fact", "segment_speed_by_daypart", "violations_by_street",
    "street_risk_scorecard", "segment_speed_changes", "segment_rolling_hour_speed", "slow_speed_episodes",
    "camera_street_prefix_matches", "crash_street_contains_matches", "audit_ambiguous_crash_matches",
    "orphan_fact_keys", "live_congestion_fact", "congestion_reject_rows", "feed_incremental_readings",
    "latest_feed_records", "approx_top_crash_streets", "feed_segment_freshness", "mart_key_audit",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_and_no_nested_loop_join(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns_with_pushed_filter(spark):
    df = jobs.segment_speed_by_daypart(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "traffic_hist" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<time:string,segment_id:bigint,speed:int,bus_count:int,message_count:int>" in scan
    assert "GreaterThan(speed,-1)" in scan


def test_dimension_lookups_are_hash_joins(spark):
    text = plan_text(jobs.crash_fact(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    assert "WindowGroupLimit" in text
