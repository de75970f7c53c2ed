"""Plan shape: no Python in the hot path, pruned scans, one exchange for all window features."""

import re

import pytest

from demandcast.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dense_panel", "feature_table", "shop_stock_plan", "monthly_history",
                                  "forecast_master", "cold_start_run", "card_activity_transitions"])
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.monthly_history(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ration_txn" in line][0]
    for unused in ("MEMBERNAME_ENG", "MEMBER_ID", "card_category", "home_fps"):
        assert unused not in scan.split("ReadSchema")[-1]


def test_window_features_add_no_exchange_after_the_panel(spark, sf001):
    plan = plan_of(jobs.lag_features(spark, sf001))
    # Two shuffles build the panel (per entity-month, then per entity); the window reuses the second.
    assert plan.count("Exchange hashpartitioning") <= 2


def test_windows_are_partitioned(spark, sf001):
    plan = plan_of(jobs.feature_table(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # A window with an empty partition list would run the whole panel in one task.
    assert not any(re.search(r"\], \[\], \[", line) for line in windows)
