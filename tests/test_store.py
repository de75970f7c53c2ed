"""Forecast-run store and report-view store."""

import os

import pytest

from demandcast.sources import forecast_store
from tests import fixture as fx


def test_rewriting_a_run_replaces_it(spark, tmp_path):
    path = os.path.join(tmp_path, "runs")
    fc = fx.forecast(spark)
    rows = forecast_store.as_store_rows(fc, "card", 20250101000000)
    forecast_store.write_runs(rows, path)
    other = forecast_store.as_store_rows(fc.limit(2), "card", 20250201000000)
    forecast_store.write_runs(other, path)
    again = forecast_store.write_runs(rows, path)
    counts = {r["run_id"]: r["count"] for r in again.groupBy("run_id").count().collect()}
    assert counts == {20250101000000: 4, 20250201000000: 2}
    latest = forecast_store.latest_run(again, "card")
    assert latest.select("run_id").distinct().first()[0] == 20250201000000


def test_round_trip_keeps_every_value(spark, sf0001, tmp_path):
    saved = spark.read.parquet(os.path.join(sf0001, "saved_forecasts.parquet"))
    back = forecast_store.write_runs(saved, os.path.join(tmp_path, "store"))
    assert back.columns == saved.columns
    assert back.exceptAll(saved).count() == 0 and saved.exceptAll(back).count() == 0


def test_missing_level_fails_clearly(spark):
    saved = forecast_store.as_store_rows(fx.forecast(spark), "card", 20250101000000)
    with pytest.raises(forecast_store.NoForecastRun):
        forecast_store.latest_run(saved, "fps")


def test_new_runs_never_replace_each_other(spark, tmp_path):
    path = str(tmp_path / "runs")
    first, _ = forecast_store.save_forecast(fx.forecast(spark), "card", path)
    second, _ = forecast_store.save_forecast(fx.forecast(spark), "card", path)
    assert first != second
    assert forecast_store.read_store(spark, path).count() == 8
