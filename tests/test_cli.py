"""The command line: forecast into a store, then report from that store."""

import os

from demandcast.__main__ import main
from demandcast.sources.forecast_store import read_store


def test_forecast_then_report(spark, sf0001, tmp_path, capsys):
    store, views, csv = str(tmp_path / "store"), str(tmp_path / "views"), str(tmp_path / "csv")
    assert main(["forecast", "--level", "card", "--model", "linear", "--data-dir", sf0001, "--store", store,
                 "--csv", csv]) == 0
    stored = read_store(spark, store)
    assert stored.select("level").distinct().collect()[0][0] == "card"
    assert spark.read.option("header", True).csv(csv).count() == stored.count()
    assert main(["report", "--data-dir", sf0001, "--store", store, "--views", views]) == 0
    out = capsys.readouterr().out
    assert "view3_fps_breakdown" in out and "stored run" in out
    assert len(os.listdir(views)) == 5


def test_segment_command(sf0001, capsys):
    assert main(["segment", "--data-dir", sf0001, "--segment", "A"]) == 0
    assert "median_monthly_qty" in capsys.readouterr().out
