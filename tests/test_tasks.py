"""Aggregates that keep most rows in memory take them in tasks of bounded size."""

import pytest
from pyspark.sql import functions as F

from demandcast.operators import analysis, audits, panel, report, tasks
from demandcast.plans.forecast_run import level_features


@pytest.fixture
def lines(spark):
    """400 made-up collection lines in one partition, in two months and with some cards missing."""
    return spark.range(400).coalesce(1).select(
        (F.col("id") / 2).cast("bigint").alias("TXN_NO"), F.when(F.col("id") % 7 > 0, (F.col("id") % 50).cast("string")).alias("card_no"),
        F.concat((F.col("id") % 3).cast("string"), F.lit("0")).alias("home_fps"), (F.col("id") % 4).cast("int").alias("COMMODITY_CODE"),
        F.expr("timestamp_ntz'2024-01-15' + make_interval(0, cast(id % 2 as int))").alias("ALLOTMENT_MONTH"),
        F.expr("date'2024-01-01' + make_ym_interval(0, cast(id % 2 as int))").alias("allotment_yearmonth"), F.lit(2.0).alias("qty"))


def in_small_tasks(found, monkeypatch, *args):
    """Checks that an aggregate deals out its input and finds the same rows as in one task."""
    whole = sorted(map(str, found(*args).collect()))
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    dealt = found(*args)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, dealt.collect())) == whole


def test_no_task_gets_many_rows(lines, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    sizes = tasks.small_tasks(lines, "TXN_NO").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 400
    assert max(r["count"] for r in sizes) < 100


def test_monthly_history(lines, monkeypatch):
    in_small_tasks(report.monthly_history, monkeypatch, lines)


def test_shop_month_history(lines, monkeypatch):
    in_small_tasks(analysis.shop_month_history, monkeypatch, lines)


def test_panel_with_counts(lines, monkeypatch):
    in_small_tasks(panel.dense_panel, monkeypatch, lines, ["home_fps", "COMMODITY_CODE"])


def test_repeated_lines(lines, monkeypatch):
    in_small_tasks(audits.duplicate_line_audit, monkeypatch, lines.union(lines.where("TXN_NO < 20")))


def test_monthly_totals(lines, monkeypatch):
    in_small_tasks(panel.monthly_totals, monkeypatch, lines, ["card_no"])


def test_household_data_joins_a_panel_where_it_lies(spark, lines):
    members = spark.createDataFrame([("1", 1, 40.0, "Male")], "card_no string, member_id int, age double, gender string")
    cards = spark.createDataFrame([("1", "A", 4.0)], "card_no string, CARD_TYPE string, NO_OF_MEMBERS double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found, _ = level_features(lines, "card_commodity", members, cards)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = plan[: plan.index("Window")]  # what happens to the panel after its features are made
    assert joins.count("SortMergeJoin") == 2 and "Exchange" not in joins
