"""Choice of a model, effects of its inputs and ranges around its forecasts, on planted signals."""

import random

import pytest
from pyspark.sql import functions as F

from demandcast.operators.modeling import NoTrainingRows, fit_model
from demandcast.plans.ranges import forecast_ranges
from demandcast.sources.ingest import typed_cards, typed_members, typed_transactions
from demandcast.sources.storage import folders
from tests import planted

FEW = {"gradient_boosting": dict(maxIter=10, stepSize=0.2), "random_forest": dict(numTrees=10), "linear": {}}


@pytest.fixture(scope="module")
def tables(spark):
    lines, cards, members = planted.build(spark)
    return typed_transactions(lines).cache(), typed_members(members).cache(), typed_cards(cards).cache()


def test_ranges_hold_most_months_and_know_only_earlier_ones(tables, tmp_path):
    lines = tables[0].withColumn("home_fps", F.pmod(F.col("card_no").cast("int"), F.lit(100)).cast("string"))
    run = [r.asDict() for r in forecast_ranges(lines, "fps", str(tmp_path / "a"), **FEW["gradient_boosting"]).collect()]
    assert len(run) == 100 and {r["prediction_month"] for r in run} == {"2025-04"}
    assert all(0 <= r["low_kg"] <= r["predicted_qty_kg"] <= r["high_kg"] and 0 <= r["holdout_low_kg"] <= r["holdout_high_kg"] for r in run)
    assert 70 <= sum(r["holdout_low_kg"] <= r["holdout_kg"] <= r["holdout_high_kg"] for r in run) <= 99
    other = lines.withColumn("qty", F.when(F.col("allotment_yearmonth") == "2025-03-01", 999.0).otherwise(F.col("qty")))
    changed = {r.home_fps: r for r in forecast_ranges(other, "fps", str(tmp_path / "b"), **FEW["gradient_boosting"]).collect()}
    for r in run:
        assert (r["holdout_low_kg"], r["holdout_high_kg"]) == pytest.approx(tuple(changed[r["home_fps"]][-2:]))


def test_ranges_need_enough_months(tables, tmp_path):
    with pytest.raises(NoTrainingRows):
        forecast_ranges(tables[0].where("allotment_yearmonth < '2024-11-01'"), "fps", str(tmp_path / "a"))
