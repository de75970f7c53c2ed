"""Learners on a planted signal: ridge against its closed form, trees against the naive baselines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import modeling
from demandcast.operators.features import CARD_FEATURES
from demandcast.plans.forecast_run import forecast_level, level_features, split_rows
from demandcast.sources.ingest import typed_cards, typed_members, typed_transactions
from tests import planted


@pytest.fixture(scope="module")
def data(spark):
    raw_lines, raw_cards, raw_members = planted.build(spark)
    lines = typed_transactions(raw_lines).cache()
    cards, members = typed_cards(raw_cards).cache(), typed_members(raw_members).cache()
    feats, cols = level_features(lines, "card", members, cards)
    feats = feats.cache()
    train, test = split_rows(feats, cols)
    return lines, cards, members, feats, train.cache(), test.cache()


def test_split_is_temporal(data):
    *_, train, test = data
    assert test.select("month").distinct().count() == 1
    assert train.agg(F.max("month")).first()[0] < test.first()["month"]


def test_ridge_matches_closed_form(data):
    *_, train, _ = data
    model = modeling.fit_ridge(train, CARD_FEATURES)
    pdf = train.select(*CARD_FEATURES, "total_qty").toPandas().astype(float)
    x = pdf[CARD_FEATURES].to_numpy()
    y = pdf["total_qty"].to_numpy()
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    b = np.linalg.solve(z.T @ z + 1.0 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    got = np.array([model.standardised[c] for c in CARD_FEATURES])
    assert np.allclose(got, b, rtol=1e-5, atol=1e-6)
    coef = {r["feature"]: r["coefficient"] for r in modeling.ridge_coefficients(model, train).collect()}
    assert coef["intercept"] == pytest.approx(y.mean())


@pytest.mark.parametrize("model_type", ["gradient_boosting", "random_forest"])
def test_trees_beat_naive_baselines(data, model_type):
    *_, train, test = data
    model = modeling.fit_model(train, CARD_FEATURES, model_type)
    got = modeling.holdout_metrics(model, test).first()
    base = {r["method"]: r for r in modeling.baseline_metrics(test).collect()}
    assert got["RMSE"] < base["last_value"]["RMSE"]
    assert got["RMSE"] <= base["rolling_mean"]["RMSE"]
    assert got["RMSE"] >= got["MAE"] >= 0 and got["R2"] <= 1
    if model_type == "gradient_boosting":
        ranks = modeling.importance_table(model).orderBy("rank").collect()
        assert [r["rank"] for r in ranks] == list(range(1, 26))
        assert sorted(r["feature"] for r in ranks) == sorted(CARD_FEATURES)


def test_unknown_model_type_is_rejected(data):
    *_, train, _ = data
    with pytest.raises(ValueError):
        modeling.fit_model(train, CARD_FEATURES, "xgboost")


def test_card_level_run_forecasts_each_card_once(spark, data, tmp_path):
    lines, cards, members, *_ = data
    run = forecast_level(lines, "card", members, cards, model_type="linear", store_path=str(tmp_path))
    fc = run.forecast
    assert fc.count() == fc.select("card_no").distinct().count() == planted.N_CARDS
    assert fc.where(F.col("predicted_qty_kg") < 0).count() == 0
    assert {r[0] for r in fc.select("prediction_month").distinct().collect()} == {"2025-04"}
    m = run.metrics.first()
    assert m["RMSE"] >= m["MAE"] >= 0


def test_forecaster_refuses_to_score_untrained(data):
    from demandcast.plans.forecast_run import Forecaster, NotTrainedError

    lines, cards, members, *_ = data
    f = Forecaster(lines, "card", members, cards)
    with pytest.raises(NotTrainedError):
        f.predict_next_month()
    f.train("linear")
    assert f.predict_next_month().count() == planted.N_CARDS


def test_next_month_horizon_scores_the_appended_month(data):
    from demandcast.plans.forecast_run import Forecaster

    lines, cards, members, feats, *_ = data
    f = Forecaster(lines, "card", members, cards, horizon="next")
    rows = f.scoring_rows()
    assert {r[0] for r in rows.select("prediction_month").distinct().collect()} == {"2025-04"}
    last_obs = feats.where(F.col("month") == F.lit("2025-03-01").cast("date")).select(
        "card_no", F.col("total_qty").alias("last_qty"))
    joined = rows.join(last_obs, "card_no").where(F.abs(F.col("lag_1") - F.col("last_qty")) > 1e-9)
    assert joined.count() == 0
    f.train("linear")
    fc = f.predict_next_month()
    assert fc.count() == planted.N_CARDS and fc.where("predicted_qty_kg < 0").count() == 0
