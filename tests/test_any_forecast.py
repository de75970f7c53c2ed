"""Forecasts for any entity keys, label and lags, every named level, and the backtest, on a planted signal."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.operators.modeling import NoTrainingRows
from demandcast.plans.backtest import backtest
from demandcast.plans.forecast_run import Forecaster, fitted_model, forecast_level, level_features, split_rows, with_clean_keys
from demandcast.sources.ingest import typed_cards, typed_members, typed_transactions
from tests import planted

FEW_TREES = dict(maxIter=8, stepSize=0.2, minInstancesPerNode=5)


@pytest.fixture(scope="module")
def tables(spark):
    lines, cards, members = planted.build(spark)
    return typed_transactions(lines).cache(), typed_cards(cards).cache(), typed_members(members).cache()


def test_keys_label_and_lags_are_open(tables):
    lines = tables[0]
    # made-up second spellings of every shop and type
    odd = F.col("TXN_NO") % 2 == 0
    mixed = lines.withColumns({"home_fps": F.when(odd, F.concat("home_fps", F.lit(".0 "))).otherwise(F.col("home_fps")),
                               "card_category": F.when(odd, F.lower(F.concat(F.lit(" "), "card_category"))).otherwise(F.col("card_category"))})
    keys = ["home_fps", "card_category"]
    run = Forecaster(with_clean_keys(mixed, keys), keys, label="num_transactions", lags=(1, 4))
    assert run.train("linear").first()["R2"] > 0.8
    features = run.features
    assert [c for c in features.columns if c.startswith("lag_")] == ["lag_1", "lag_4"]
    visits = {(r.home_fps, r.card_category, r.month): r for r in features.collect()}
    counts = lines.groupBy(*keys, F.col("allotment_yearmonth").alias("month")).agg(F.count_distinct("TXN_NO").alias("n"), F.sum("qty").alias("q"))
    for r in counts.collect():
        assert visits[tuple(r)[:3]].num_transactions == r.n
        following = visits.get((r.home_fps, r.card_category, (r.month + dt.timedelta(days=32)).replace(day=1)))
        assert following is None or following.lag_1 == r.n
    first = min(m for _, _, m in visits)
    second = visits["100", "PH", (first + dt.timedelta(days=32)).replace(day=1)]
    earlier = counts.where((F.col("month") == F.lit(first)) & (F.col("home_fps") == "100") & (F.col("card_category") == "PH")).first()
    assert second.cumulative_avg_qty == pytest.approx(earlier.q)  # the history goes by quantity whatever the label
    forecast = run.predict_next_month()
    rows = forecast.collect()
    assert forecast.columns == [*keys, "predicted", "prediction_month"]
    assert len(rows) == counts.select(*keys).distinct().count() and all(r.predicted >= 0 for r in rows)
    run.close()


@pytest.mark.parametrize("level, entities", [("fps", 7), ("commodity", 1), ("fps_commodity", 7), ("card_commodity", planted.N_CARDS)])
def test_every_level_forecasts_its_entities(tables, tmp_path, level, entities):
    lines, cards, members = tables
    household = (members, cards) if level.startswith("card") else ()
    run = forecast_level(lines, level, *household, model_type="linear", store_path=str(tmp_path))
    rows = run.forecast.collect()
    total = lines.where(F.col("ALLOTMENT_MONTH") == F.lit(planted.MONTHS[-1])).agg(F.sum("qty")).first()[0]
    assert len(rows) == entities and {r.prediction_month for r in rows} == {"2025-04"}
    assert sum(r.predicted_qty_kg for r in rows) == pytest.approx(total, rel=0.15)
    assert len(run.feature_cols) == (25 if household else 17)


def test_backtest_never_sees_later_months(tables):
    lines = tables[0]
    last = lines.agg(F.max("allotment_yearmonth")).first()[0]
    changed = lines.withColumn("qty", F.when(F.col("allotment_yearmonth") == F.lit(last), F.col("qty") * 50).otherwise(F.col("qty")))
    one, other = (backtest(*level_features(rows, "fps"), **FEW_TREES).orderBy("month").collect() for rows in (lines, changed))
    assert [r.month.month for r in one] == [8, 9, 10, 11, 12, 1, 2, 3]
    assert [(r.num_train, r.num_test) for r in one] == [(7 * k, 7) for k in range(1, 9)]
    assert one[:-1] == other[:-1] and one[-1] != other[-1]
    assert all(r.RMSE >= r.MAE >= 0 and r.R2 <= 1 and r.last_value_RMSE >= r.last_value_MAE for r in one)


def test_backtest_needs_two_months(tables):
    few = tables[0].where("allotment_yearmonth < '2024-08-01'")
    with pytest.raises(NoTrainingRows):
        backtest(*level_features(few, "fps"))


def test_other_settings_get_another_model(spark, tables, tmp_path):
    features, columns = level_features(tables[0], "fps")
    train, _ = split_rows(features, columns)
    trees = [len(fitted_model(train, columns, "gradient_boosting", str(tmp_path), maxIter=n).pipeline.stages[-1].trees) for n in (2, 3, 2)]
    assert trees == [2, 3, 2] and len(list(tmp_path.iterdir())) == 2
