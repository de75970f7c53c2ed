"""Whole jobs that fit models, with few trees, on the smallest data folder."""

import math

import pytest
from pyspark.sql import functions as F

from demandcast.operators import modeling
from demandcast.operators.features import CARD_FEATURES
from demandcast.plans import jobs
from demandcast.plans.inputs import Inputs
from demandcast.sources.forecast_store import read_store
from demandcast.sources.storage import dataset_path, folders, storage_path


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setitem(modeling.GBT_PARAMS, "maxIter", 3)
    monkeypatch.setitem(modeling.RF_PARAMS, "numTrees", 3)


@pytest.fixture(autouse=True)
def nothing_left_behind(spark):
    before = folders(spark, storage_path(spark, "scratch"))
    yield
    assert folders(spark, storage_path(spark, "scratch")) == before


def test_comparison_agrees_with_single_jobs(spark, sf0001):
    rows = {r.model: r for r in jobs.model_comparison(spark, sf0001).collect()}
    assert set(rows) == {*modeling.MODEL_TYPES, *modeling.BASELINES}
    assert all(r.RMSE >= r.MAE >= 0 and r.R2 <= 1 for r in rows.values())
    for r in jobs.evaluate_baselines(spark, sf0001).collect():
        assert tuple(rows[r.method])[1:] == pytest.approx(tuple(r)[1:])
    boosted = jobs.train_gradient_boosting(spark, sf0001).first()  # from the model that the comparison kept
    assert boosted.RMSE == pytest.approx(rows["gradient_boosting"].RMSE)
    split = {r.split: r["count"] for r in jobs.temporal_split(spark, sf0001).groupBy("split").count().collect()}
    assert (boosted.num_train, boosted.num_test) == (split["train"], split["test"])
    ranks = jobs.feature_importance(spark, sf0001).collect()
    assert sorted(r.feature for r in ranks) == sorted(CARD_FEATURES)


def test_effects_have_a_rank_for_every_model_and_feature(spark, sf0001):
    rows = jobs.feature_effects_by_model(spark, sf0001).collect()
    assert {(r.model, r.rank) for r in rows} == {(m, k) for m in modeling.MODEL_TYPES for k in range(1, 26)}
    assert {r.feature for r in rows} == set(CARD_FEATURES) and all(math.isfinite(r.importance) for r in rows)


def test_best_model_covers_every_card(spark, sf0001):
    rows = jobs.forecast_with_best_model(spark, sf0001).collect()
    cards = Inputs(spark, sf0001).raw("ration_txn").where("card_no is not null").select("card_no").distinct().count()
    assert len(rows) == len({r.card_no for r in rows}) == cards and len({r.model for r in rows}) == 1
    assert all(r.predicted_qty_kg >= 0 and r.prediction_month == "2025-01" for r in rows)


def test_report_on_a_fresh_run(spark, sf0001):
    rows = jobs.forecast_then_report(spark, sf0001).collect()
    runs = read_store(spark, dataset_path(spark, sf0001, "forecast_runs")).where("level = 'card'")
    newest = runs.where(F.col("run_id") == runs.agg(F.max("run_id")).first()[0])
    i = Inputs(spark, sf0001)
    types = i.cards.select("card_no", "CARD_TYPE").distinct()
    total = newest.join(types, "card_no", "left").agg(F.sum("predicted_qty_kg")).first()[0]
    assert sum(r.total_qty_kg for r in rows) == pytest.approx(total) and {r.prediction_month for r in rows} == {"2025-01"}


def test_saved_views_are_the_five_of_one_report(spark, sf0001):
    rows = jobs.save_report_views(spark, sf0001).collect()
    sizes = {r.view: r.num_rows for r in rows}
    assert len(sizes) == 5 and len({r.report_id for r in rows}) == 1
    assert sizes["view3_fps_breakdown"] == jobs.shop_breakdown(spark, sf0001).count()


@pytest.mark.parametrize("job", [jobs.forecast_fps_level, jobs.forecast_commodity_level, jobs.forecast_fps_commodity_level, jobs.forecast_card_commodity_level])
def test_level_jobs_store_one_row_per_entity(spark, sf0001, job):
    forecast = job(spark, sf0001)
    keys = forecast.columns[:-2]
    entities = Inputs(spark, sf0001).raw("ration_txn").select(*keys).dropna().distinct().count()
    rows = forecast.collect()
    assert len(rows) == entities and all(r.predicted_qty_kg >= 0 and math.isfinite(r.predicted_qty_kg) for r in rows)


def test_repaired_lines_stay_for_later_sessions(spark, sf0001):
    clean = jobs.repair_transactions(spark, sf0001)
    stored = [spark.read.parquet(dataset_path(spark, sf0001, "repaired", name)) for name in ("lines", "quarantined")]
    assert stored[0].count() == clean.count() > 0 and stored[1].where("reason is null").count() == 0
