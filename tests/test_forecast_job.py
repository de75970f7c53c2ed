"""The whole card-level forecasting job on the smallest data folder."""

import math

from pyspark.sql import functions as F

from demandcast.plans import jobs
from demandcast.plans.inputs import Inputs
from demandcast.sources.forecast_store import read_store
from demandcast.sources.storage import dataset_path


def test_card_level_job_forecasts_every_card_once(spark, sf0001):
    fc = jobs.forecast_card_level(spark, sf0001)
    rows = fc.collect()
    cards = Inputs(spark, sf0001).raw("ration_txn").where("card_no IS NOT NULL").select("card_no").distinct()
    assert len(rows) == cards.count() == len({r["card_no"] for r in rows})
    assert all(math.isfinite(r["predicted_qty_kg"]) and r["predicted_qty_kg"] >= 0 for r in rows)
    assert {r["prediction_month"] for r in rows} == {"2025-01"}
    stored = read_store(spark, dataset_path(spark, sf0001, "forecast_runs")).where(F.col("level") == "card")
    newest = stored.agg(F.max("run_id")).first()[0]
    assert stored.where(F.col("run_id") == newest).count() == len(rows)
