"""Holdout accuracy measures as aggregate expressions.

All four metrics come out of one aggregation, so scoring a holdout set is a single pass with map-side partial
aggregation, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative and absolute tolerance of a total check: |a - b| <= ABS_TOL + REL_TOL * |b|, b being the anchor.
REL_TOL = 1e-5
ABS_TOL = 1e-8


def clip_at_zero(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.greatest(col, F.lit(0.0))


def close_to(value: Column, anchor: Column) -> Column:
    """True when ``value`` matches ``anchor`` within the total-check tolerance."""
    return F.abs(value - anchor) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(anchor)


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "prediction",
                       group_cols: tuple[str, ...] = ()) -> DataFrame:
    """MAE, RMSE, MAPE (percent, over actual > 0) and R2 of clipped predictions.

    R2 = 1 - SSE / SST.  When every actual is equal (SST = 0) R2 is 1 for an exact fit and 0 otherwise.
    MAPE is NULL when no actual is positive.
    """
    y = F.col(actual).cast("double")
    p = clip_at_zero(F.col(predicted).cast("double"))
    err = y - p
    aggs = [
        F.avg(F.abs(err)).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        (F.avg(F.when(y > 0, F.abs(err) / y)) * 100.0).alias("MAPE"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        F.count(y).alias("_n"),
    ]
    grouped = scored.groupBy(*group_cols).agg(*aggs) if group_cols else scored.agg(*aggs)
    r2 = (
        F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst"))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .when(F.col("_n") > 0, F.lit(0.0))
    )
    return grouped.select(*group_cols, "MAE", "RMSE", "MAPE", r2.alias("R2"))
