"""Sketch-based variants of the history queries for very large histories.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose partial sketches merge across tasks in
constant memory; quantiles use the Greenwald-Khanna summary of ``percentile_approx``.  Sums and line counts stay
exact, since they cost no more than the sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.codes import REPORT_CARD_TYPES
from demandcast.functions.parsing import year_month_label
from demandcast.operators.analysis import segment_card_months
from demandcast.operators.report import top_k

# Relative standard deviation of the HyperLogLog++ distinct counts (1%: a 5% error is five deviations away).
DISTINCT_RSD = 0.01
# Accuracy of the approximate quantiles: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_history(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Monthly history with sketched distinct visits and cards; quantities exact."""
    return (
        lines.where(F.col("ALLOTMENT_MONTH").isNotNull())
        .groupBy(year_month_label("ALLOTMENT_MONTH").alias("allotment_yearmonth"))
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty_kg"),
            F.approx_count_distinct("TXN_NO", rsd).alias("num_transactions"),
            F.approx_count_distinct("card_no", rsd).alias("num_cards"),
        )
        .withColumn("avg_per_card", F.try_divide(F.col("total_qty_kg"), F.col("num_cards")).cast("double"))
    )


def approx_segment_quantiles(lines: DataFrame, cards: DataFrame,
                             segments: Sequence[str] = REPORT_CARD_TYPES,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of per-card monthly totals per card type, with the exact number of totals."""
    sums = segment_card_months(lines, cards, segments).where(F.col("monthly_qty").isNotNull())
    q = F.percentile_approx("monthly_qty", [0.25, 0.5, 0.75], accuracy)
    return sums.groupBy("CARD_TYPE").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "CARD_TYPE", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def approx_shop_reach(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per shop: exact line count and sketched distinct cards.  Each shop's sketch is merged from per-task
    partial sketches, so a shop holding a large share of the lines costs no more than any other."""
    return (
        lines.where(F.col("home_fps").isNotNull())
        .groupBy("home_fps")
        .agg(F.count(F.lit(1)).alias("num_lines"), F.approx_count_distinct("card_no", rsd).alias("num_cards"))
    )


def approx_top_shops(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k shops with the most lines, in one aggregation pass and a top-k sort.

    Line counts per shop combine map-side, so the pass reads the history once and shuffles one row per shop and
    task; the counts returned are exact, which meets any error bound on the estimates.
    """
    counts = lines.where(F.col("home_fps").isNotNull()).groupBy("home_fps").agg(
        F.count(F.lit(1)).alias("est_lines"))
    return top_k(counts, k, [F.desc("est_lines"), F.asc("home_fps")], ["home_fps", "est_lines"])
