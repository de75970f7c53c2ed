"""Sketch-based jobs against their exact counterparts on the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from demandcast.operators import analysis, approx, report
from demandcast.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(spark, request):
    return Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_monthly_history_counts_within_five_percent(inputs):
    exact = {r["allotment_yearmonth"]: r for r in report.monthly_history(inputs.lines).collect()}
    est = {r["allotment_yearmonth"]: r for r in approx.approx_monthly_history(inputs.lines).collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        a = est[k]
        assert a["total_qty_kg"] == pytest.approx(e["total_qty_kg"])
        for c in ("num_transactions", "num_cards"):
            assert abs(a[c] - e[c]) <= 0.05 * e[c]


def test_shop_reach_within_five_percent(inputs):
    raw = inputs.raw("ration_txn")
    exact = {r["home_fps"]: r for r in raw.where("home_fps IS NOT NULL").groupBy("home_fps").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("card_no").alias("c")).collect()}
    est = {r["home_fps"]: r for r in approx.approx_shop_reach(raw).collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        assert est[k]["num_lines"] == e["n"]
        assert abs(est[k]["num_cards"] - e["c"]) <= 0.05 * e["c"]


def test_top_shops_cover_heavy_hitters(inputs):
    raw = inputs.raw("ration_txn").where("home_fps IS NOT NULL")
    counts = {r[0]: r[1] for r in raw.groupBy("home_fps").count().collect()}
    total = sum(counts.values())
    top = approx.approx_top_shops(raw, 20).collect()
    assert [r["rank"] for r in top] == list(range(1, min(20, len(counts)) + 1))
    for r in top:
        assert abs(r["est_lines"] - counts[r["home_fps"]]) <= 0.001 * total
    heavy = {s for s, n in counts.items() if n > 0.01 * total}
    if len(heavy) < 20:
        assert heavy <= {r["home_fps"] for r in top}
    est = [r["est_lines"] for r in top]
    assert est == sorted(est, reverse=True)


def test_segment_quantiles_within_rank_bound(inputs):
    cards = inputs.raw("ration_cards")
    sums = analysis.segment_card_months(inputs.lines, cards, ["A", "PH", "S"]).where("monthly_qty IS NOT NULL")
    values = {}
    for r in sums.collect():
        values.setdefault(r["CARD_TYPE"], []).append(r["monthly_qty"])
    got = {r["CARD_TYPE"]: r for r in approx.approx_segment_quantiles(inputs.lines, cards).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[t][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            # Some rank the value occupies lies within 0.01 n of the exact quantile's rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
