"""Physical-plan checks: the wait-counter jobs stay in the JVM and no window runs unpartitioned
over fact rows; scans read only the columns used."""

import re

import pytest

from fleetlens.plans import fleet, waits


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = {
    "significant_waits": waits.significant_waits,
    "daily_cluster_waits": waits.daily_cluster_waits,
    "collector_health": waits.collector_health,
    "assign_ids": fleet.assign_ids,
    "plan_export_batches": fleet.plan_export_batches,
    "cluster_wait_series": fleet.cluster_wait_series,
    "wait_anomalies": fleet.wait_anomalies,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_in_wait_plans(spark, small_dir, name):
    plan = plan_of(JVM_ONLY[name](spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_windows_are_partitioned(spark, small_dir):
    plan = plan_of(waits.significant_waits(spark, small_dir))
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert windows
    # Every window over ticks or rows names a partition key; only chunk summaries may not.
    for w in windows:
        assert "server_name" in w


def test_scans_read_only_used_columns(spark, small_dir):
    plan = plan_of(fleet.compare_wait_periods(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("wait_count" not in s and "id:" not in s for s in schemas)


def test_collector_health_shuffles_samples_once(spark, small_dir):
    """Samples are brought together by server and day, and not again for each wait type."""
    plan = plan_of(waits.collector_health(spark, small_dir))
    assert not re.search(r"Exchange hashpartitioning\([^\n]*wait_type", plan)


def test_active_counters_are_not_collected_before_the_shuffle(spark, small_dir):
    plan = plan_of(waits.active_counters(spark, small_dir))
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]
