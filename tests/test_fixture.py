"""Operators on the hand-sized fixture, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.metrics import regression_metrics
from demandcast.operators import analysis, audits, features, modeling, panel, report
from demandcast.sources.ingest import typed_cards, typed_members, typed_transactions
from tests import fixture as fx


@pytest.fixture(scope="module")
def inputs(spark):
    lines = typed_transactions(fx.raw_lines(spark))
    cards = typed_cards(fx.raw_cards(spark))
    members = typed_members(fx.raw_members(spark))
    return lines, cards, members


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_dense_panel_counts_and_totals(inputs):
    lines, _, _ = inputs
    p = panel.dense_panel(lines, ["card_no"])
    rows = rows_by(p, "card_no", "month")
    assert len(rows) == 15
    assert sum(r["total_qty"] for r in rows.values()) == 130
    jan = rows[("001", dt.date(2025, 1, 1))]
    assert (jan["num_transactions"], jan["num_commodities"]) == (1, 2)
    apr = rows[("002", dt.date(2025, 4, 1))]
    assert (apr["total_qty"], apr["num_transactions"]) == (0.0, 1)
    # Months before a card's first line count as zero demand.
    assert rows[("003", dt.date(2025, 1, 1))]["total_qty"] == 0.0


def test_window_features_of_one_card(inputs):
    lines, _, _ = inputs
    p = panel.dense_panel(lines, ["card_no"], counts=())
    f = features.time_features(p, ["card_no"]).where("card_no = '001'")
    got = {r["month"].month: r for r in f.collect()}
    expected = {
        1: (35, None, None, None, 0, None, 0.0),
        2: (20, 35, 35, None, 1, 35, 0.5),
        3: (0, 20, 27.5, 10.6066, 2, 27.5, 0.6667),
        4: (30, 0, 18.3333, 17.5594, 2, 18.3333, 0.5),
        5: (25, 30, 16.6667, 15.2753, 3, 21.25, 0.6),
    }
    cols = ["total_qty", "lag_1", "rolling_mean_3m", "rolling_std_3m", "cumulative_active_months",
            "cumulative_avg_qty", "activity_rate"]
    for m, exp in expected.items():
        for c, e in zip(cols, exp):
            v = got[m][c]
            if e is None:
                assert v is None, (m, c, v)
            else:
                assert v == pytest.approx(e, abs=1e-4), (m, c, v)
    assert [got[m]["months_since_start"] for m in range(1, 6)] == [0, 1, 2, 3, 4]


def test_household_profile(inputs):
    _, _, members = inputs
    prof = rows_by(features.household_profile(members), "card_no")
    a = prof["001"]
    assert a["avg_age"] == 39 and a["gender_ratio"] == 0.5
    assert (a["num_children"], a["num_adults"], a["num_elderly"]) == (1, 2, 1)
    b = prof["002"]
    # 'female' is not 'Female'; the member without an age is in no band.
    assert b["avg_age"] == 40 and (b["num_females"], b["num_males"]) == (1, 0)
    assert b["gender_ratio"] == 0.5 and b["num_adults"] == 1 and b["num_children"] == 0


def test_five_months_give_no_training_rows(inputs):
    lines, cards, members = inputs
    p = panel.dense_panel(lines, ["card_no"], counts=())
    ft = features.feature_table(p, ["card_no"], features.household_profile(members), cards)
    rows = modeling.training_rows(ft, features.CARD_FEATURES)
    with pytest.raises(modeling.NoTrainingRows):
        modeling.require_rows(rows)


def test_baseline_horizons(inputs):
    lines, _, _ = inputs
    p = panel.dense_panel(lines, ["card_no"], counts=())
    feats = features.time_features(p, ["card_no"])
    last_row = modeling.scoring_rows(feats, ["lag_1"]).where("card_no = '001'").first()
    assert last_row["lag_1"] == 30 and last_row["prediction_month"] == "2025-06"
    nxt = rows_by(analysis.next_month_baselines(p), "card_no", "method")
    assert nxt[("001", "last_value")]["predicted_qty_kg"] == 25
    assert nxt[("001", "rolling_mean")]["predicted_qty_kg"] == pytest.approx(55 / 3)
    assert nxt[("001", "last_value")]["prediction_month"] == "2025-06"


def test_cold_start_tiers(inputs):
    lines, cards, _ = inputs
    est = rows_by(analysis.cold_start_estimate(cards, lines), "card_no")
    assert set(est) == {"004", "005", "006"}
    assert est["004"]["estimated_qty"] == pytest.approx(22)
    assert est["005"]["estimated_qty"] == pytest.approx(3)
    assert est["006"]["estimated_qty"] == pytest.approx(130 / 15)


def test_inactive_boundary(inputs):
    lines, _, _ = inputs
    p = panel.dense_panel(lines, ["card_no"], counts=())
    out = analysis.inactive_cards(p, 3).collect()
    assert [(r["card_no"], r["last_active_month"], r["months_inactive"]) for r in out] == [
        ("002", dt.date(2025, 2, 1), 3)]
    assert analysis.inactive_cards(p, 4).count() == 0


def test_segment_statistics_and_audit(inputs):
    lines, cards, _ = inputs
    s = analysis.segment_monthly_stats(lines, cards, "A").first()
    assert s["mean_monthly_qty"] == pytest.approx(27.5) and s["median_monthly_qty"] == pytest.approx(27.5)
    assert s["std_monthly_qty"] == pytest.approx(6.4550, abs=1e-4) and s["num_cards"] == 1
    audit = {r["CARD_TYPE"]: r["num_lines"] for r in audits.card_type_audit(lines, cards).collect()}
    assert audit[None] == 1
    with pytest.raises(analysis.EmptySegment):
        analysis.segment_monthly_stats(lines, cards, "Z")


def test_master_views_and_rollups(spark, inputs):
    lines, cards, _ = inputs
    fc = fx.forecast(spark)
    master = report.forecast_master(fc, cards, lines)
    m = {r["card_no"]: (r["CARD_TYPE"], r["home_fps"]) for r in master.collect()}
    assert m == {"001": ("A", "20"), "002": ("PH", "10"), "003": ("PH", "30"), "009": ("PH", "UNKNOWN")}
    ov = report.overall_aggregate(master).first()
    assert (ov["total_predicted_qty_kg"], ov["total_cards"], ov["total_fps"]) == (50, 4, 4)
    assert ov["avg_per_fps"] == 12.5 and ov["avg_per_card"] == 12.5
    v2 = rows_by(report.card_type_breakdown(master), "CARD_TYPE")
    assert (v2["A"]["total_qty_kg"], v2["A"]["share_pct"]) == (30, 60)
    assert (v2["PH"]["total_qty_kg"], v2["PH"]["share_pct"]) == (20, 40)
    allmap = rows_by(report.rollup_forecast(fc, lines, mapping="all"), "home_fps")
    assert {k: (v["predicted_qty_kg"], v["num_entities"]) for k, v in allmap.items()} == {
        "10": (40, 2), "20": (30, 1), "30": (5, 1)}
    latest = report.rollup_forecast(fc, lines, mapping="latest")
    assert latest.agg(F.sum("predicted_qty_kg")).first()[0] == 50


def test_duplicate_type_doubles_master_and_still_reconciles(spark, inputs):
    lines, _, _ = inputs
    cards = typed_cards(fx.raw_cards(spark, fx.CARDS + [("001", "S", "4")]))
    master = report.forecast_master(fx.forecast(spark), cards, lines)
    assert master.agg(F.sum("predicted_qty_kg")).first()[0] == 80
    checks = report.reconcile_totals(master, strict=True).collect()
    assert all(r["matches"] and r["all_match"] for r in checks)


def test_corrupted_view_fails_reconciliation(spark, inputs):
    lines, cards, _ = inputs
    master = report.forecast_master(fx.forecast(spark), cards, lines)
    pivot = report.shop_type_pivot(master)
    broken = report.card_type_breakdown(master).withColumn(
        "total_qty_kg", F.when(F.col("CARD_TYPE") == "A", F.col("total_qty_kg") + 1).otherwise(F.col("total_qty_kg")))
    flags = {r["CARD_TYPE"]: r["matches"] for r in report.reconcile_card_types(pivot, broken).collect()}
    assert flags == {"A": False, "PH": True, "S": True}


def test_metrics_example(spark):
    df = spark.createDataFrame([(10.0, 12.0), (0.0, -1.0), (20.0, 15.0)], "actual double, prediction double")
    m = regression_metrics(df).first()
    assert m["MAE"] == pytest.approx(7 / 3)
    assert m["RMSE"] == pytest.approx(3.1091, abs=1e-4)
    assert m["MAPE"] == pytest.approx(22.5)
    assert m["R2"] == pytest.approx(0.855)


def test_constant_actuals_r2(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "actual double, prediction double")
    off = spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "actual double, prediction double")
    assert regression_metrics(exact).first()["R2"] == 1.0
    assert regression_metrics(off).first()["R2"] == 0.0
    zeros = spark.createDataFrame([(0.0, 1.0)], "actual double, prediction double")
    assert regression_metrics(zeros).first()["MAPE"] is None


def test_optional_unique_card_check(spark, inputs):
    from demandcast.operators.audits import DuplicateCards

    lines, cards, _ = inputs
    report.forecast_master(fx.forecast(spark), cards, lines, unique_cards=True)
    twice = typed_cards(fx.raw_cards(spark, fx.CARDS + [("001", "S", "4")]))
    with pytest.raises(DuplicateCards):
        report.forecast_master(fx.forecast(spark), twice, lines, unique_cards=True)


@pytest.mark.parametrize("values", [
    [5.0], [1.0, 2.0], [3.0, 1.0, 2.0], [7.0] * 9 + [1.0, 100.0], [float(i) for i in range(1, 2001)],
    [float(i % 37) for i in range(5000)], [2.5, None, 2.5, 9.0],
])
def test_exact_median_matches_numpy(spark, values):
    import numpy as np

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = analysis.exact_median(df, "x", buckets=20).first()["median"]
    assert got == pytest.approx(float(np.median([v for v in values if v is not None])))


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert analysis.exact_median(df, "x").first()["median"] is None


def test_pivot_and_top_shops_with_remainder(spark, inputs):
    lines, cards, _ = inputs
    master = report.forecast_master(fx.forecast(spark), cards, lines)
    pivot = {r["home_fps"]: r.asDict() for r in report.shop_type_pivot(master).collect()}
    # No forecast row has type S, yet the column exists and is zero everywhere.
    assert all(r["S"] == 0.0 for r in pivot.values())
    assert pivot["TOTAL"]["FPS_Total"] == 50 and pivot["20"]["A"] == 30 and pivot["UNKNOWN"]["PH"] == 5
    top = report.top_shops_with_remainder(report.shop_breakdown(master), k=2).orderBy("rank").collect()
    assert [(r["rank"], r["home_fps"], r["total_qty_kg"]) for r in top] == [(1, "20", 30.0), (2, "10", 10.0),
                                                                           (3, None, 10.0)]
    assert top[2]["num_cards"] == 2 and top[2]["avg_per_card"] is None
