"""How a model would have done in every past month, each time fitted on the months before it only."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.modeling import (
    MONTH,
    NoTrainingRows,
    baseline_metrics,
    fit_model,
    holdout_metrics,
    training_rows,
)
from demandcast.sources.storage import ScratchTable

log = logging.getLogger("demandcast.backtest")

# Fits that run side by side: each consists of many small jobs, which alone leave most of a cluster idle.
FITS_AT_ONCE = 6
METRICS = ("MAE", "RMSE", "MAPE", "R2")
SCHEMA = ("month date, num_train bigint, num_test bigint, MAE double, RMSE double, MAPE double, R2 double, last_value_MAE double, "
          "last_value_RMSE double, rolling_mean_MAE double, rolling_mean_RMSE double")


def backtest(features: DataFrame, feature_cols: Sequence[str], model_type: str = "gradient_boosting", **params) -> DataFrame:
    """One row per month but the first: accuracy of a model that knew only earlier months, next to both baselines.

    ``features`` is a feature table of quantities.  Rows that lack a feature don't count.  They are stored once, by month, and every
    fit reads the months it may see.  What reaches the driver is one row of metrics per month.
    """
    complete = training_rows(features, feature_cols)
    with ScratchTable(complete, "backtest", partition_by=MONTH) as rows:
        sizes = {r[0]: r[1] for r in rows.groupBy(MONTH).count().orderBy(MONTH).collect()}
        if len(sizes) < 2:
            raise NoTrainingRows(f"a backtest needs two months with complete feature rows; there are {len(sizes)}")
        months = list(sizes)

        def fit(month):
            model = fit_model(rows.where(F.col(MONTH) < F.lit(month)), feature_cols, model_type, **params)
            found = holdout_metrics(model, rows.where(F.col(MONTH) == F.lit(month))).first()
            log.info("%s: %s", month, found)
            return [found[m] for m in METRICS]

        naive = {(r.month, r.method): r for r in baseline_metrics(rows, by=(MONTH,)).collect()}
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            models = list(pool.map(fit, months[1:]))
    out = []
    for k, month in enumerate(months[1:], 1):
        baselines = [naive[month, method][m] for method in ("last_value", "rolling_mean") for m in ("MAE", "RMSE")]
        out.append((month, sum(sizes[m] for m in months[:k]), sizes[month], *models[k - 1], *baselines))
    return features.sparkSession.createDataFrame(out, SCHEMA)
