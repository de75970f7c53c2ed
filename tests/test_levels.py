"""Forecasts between levels on hand-sized rows made up for the tests."""

import pytest

from demandcast.operators.levels import reconcile_levels, split_forecast
from demandcast.sources.forecast_store import NoForecastRun
from demandcast.sources.ingest import typed_transactions
from tests.fixture import forecast, month, raw_lines

SAVED = "run_id long, level string, card_no string, home_fps string, COMMODITY_CODE int, predicted_qty_kg double, prediction_month string"
LINES = [(1, "001", month(2025, 1), "10.0", 41, "10"), (2, "002", month(2025, 1), "20", 43, "5"), (3, "002", month(2025, 2), "20", 41, "5")]


def saved(spark, *more):
    rows = [(9, "card", "001", None, None, 30.0, "2025-06"), (9, "card", "002", None, None, 10.0, "2025-06"), (9, "card", "007", None, None, -3.0, "2025-06")]
    return spark.createDataFrame([*rows, *more], SAVED)


def test_shops_and_commodities_agree_with_every_level(spark, tmp_path):
    # start values 9 + 1, 1, 1, 4 + 1; shops 30 and 10, commodities 60 % and 40 % of 40
    rows = saved(spark, (1, "commodity", None, None, 41, 99.0, "2025-06"), (3, "commodity", None, None, 41, 3.0, "2025-06"),
                 (3, "commodity", None, None, 43, 2.0, "2025-06"), (4, "commodity", None, None, 43, 7.0, "2025-07"), (3, "commodity", None, None, None, 5.0, "2025-06"),
                 (5, "fps_commodity", None, "10.0", 41, 4.0, "2025-06"), (5, "fps_commodity", None, "10", 41, 5.0, "2025-06"), (5, "fps_commodity", None, "20", 43, 4.0, "2025-06"))
    found = {(r.home_fps, r.COMMODITY_CODE): r.predicted_qty_kg for r in reconcile_levels(rows, typed_transactions(raw_lines(spark, LINES)), str(tmp_path / "plan")).collect()}
    # x rice at shop 10 solves x (x - 14) / ((30 - x) (24 - x)) = 10 * 5 / (1 * 1)
    x = (50 * 54 - 14 - ((50 * 54 - 14) ** 2 - 4 * 49 * 50 * 720) ** 0.5) / (2 * 49)
    expected = {("10", 41): x, ("10", 43): 30 - x, ("20", 41): 24 - x, ("20", 43): x - 14, ("UNKNOWN", 41): 0, ("UNKNOWN", 43): 0}
    assert found == pytest.approx(expected, rel=1e-6)


def test_a_month_without_commodity_forecast_is_refused(spark, tmp_path):
    for more in ((), ((3, "commodity", None, None, 41, 0.0, "2025-06"),)):
        with pytest.raises(NoForecastRun):
            reconcile_levels(saved(spark, *more), typed_transactions(raw_lines(spark, LINES)), str(tmp_path / "plan"))


def test_a_split_keeps_the_total_for_any_keys(spark):
    lines = typed_transactions(raw_lines(spark))
    found = {tuple(r)[:1]: tuple(r)[1:] for r in split_forecast(forecast(spark), ["card_no"], lines, ["home_fps"]).collect()}
    assert found == {("10",): (pytest.approx(30 * 55 / 110 + 10), 2), ("20",): (pytest.approx(15), 1), ("30",): (5.0, 1), (None,): (5.0, 1)}
    shops = spark.createDataFrame([("10", 8.0), ("20", 2.0), ("99", 1.0)], "home_fps string, predicted_qty_kg double")
    found = {(r.home_fps, r.COMMODITY_CODE): r.predicted_qty_kg for r in split_forecast(shops, ["home_fps"], lines, ["home_fps", "COMMODITY_CODE"]).collect()}
    assert found == pytest.approx({("10", 41): 8 * 45 / 70, ("10", 43): 8 * 25 / 70, ("20", 41): 2.0, (None, None): 1.0})
    assert [r.num_entities for r in split_forecast(shops, ["home_fps"], lines, ["home_fps"]).collect()] == [1, 1, 1]
