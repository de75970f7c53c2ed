"""Forecasts with a range that should hold the actual demand nine times out of ten."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.metrics import clip_at_zero
from demandcast.functions.parsing import year_month_label
from demandcast.operators.features import MONTH, QTY
from demandcast.operators.modeling import NoTrainingRows, fit_model, training_rows
from demandcast.plans.forecast_run import level_features
from demandcast.sources.storage import ScratchTable, kept

log = logging.getLogger("demandcast.ranges")

# Share of errors outside a range, half of them on each side.
OUTSIDE = 0.1
# Months whose errors make a range; no model has seen the months that it errs in.
ERROR_MONTHS = 3
# Errors count in relation to the forecast plus this share of the mean forecast, so that small shops don't distort them.
FLOOR = 0.1


def forecast_ranges(lines: DataFrame, level: str, path: str, model_type: str = "gradient_boosting", **params) -> DataFrame:
    """Next month's forecast of each entity with its range, and the last month replayed from earlier months only.

    Every month is forecast by a model fitted on all months before it.  A range is the forecast plus the 5th and 95th
    percentile of the relative errors of the three months before.  So the replayed range knows nothing of its own month.
    The five fits run side by side.  The result is written to ``path``.
    """
    features, columns = level_features(lines, level, horizon="next")
    with ScratchTable(features, "range_features", partition_by=MONTH) as rows:
        keys = [c for c in rows.columns if c not in (*columns, MONTH, QTY)]
        months = [r[0] for r in training_rows(rows, columns).select(MONTH).distinct().orderBy(MONTH).collect()]
        if len(months) < ERROR_MONTHS + 3:
            raise NoTrainingRows(f"ranges with a replay need {ERROR_MONTHS + 2} months with complete feature rows before "
                                 f"the forecast month; there are {max(0, len(months) - 1)}")

        def forecast(month) -> DataFrame:
            train = training_rows(rows.where(F.col(MONTH) < F.lit(month)), columns)
            model = fit_model(train, columns, model_type, **params)
            scored = model.predict(rows.where(F.col(MONTH) == F.lit(month)).fillna(0, columns))
            return scored.select(*keys, MONTH, QTY, clip_at_zero("prediction").alias("forecast"))

        recent = months[-2 - ERROR_MONTHS :]
        with ThreadPoolExecutor(len(recent)) as pool:
            forecasts = list(pool.map(forecast, recent))

        def ranged(at: int) -> DataFrame:
            held_out = reduce(DataFrame.union, forecasts[at - ERROR_MONTHS : at])
            floor = FLOOR * (held_out.agg(F.avg("forecast")).first()[0] or 0.0) or 1.0
            error = (F.col(QTY) - F.col("forecast")) / (F.col("forecast") + floor)
            low, high = held_out.agg(F.percentile_approx(error, [OUTSIDE / 2, 1 - OUTSIDE / 2], 10_000)).first()[0]
            width = F.col("forecast") + floor
            return forecasts[at].withColumns({"low": clip_at_zero(F.col("forecast") + min(low, 0.0) * width),
                                              "high": F.col("forecast") + max(high, 0.0) * width})

        coming, replayed = ranged(len(recent) - 1), ranged(len(recent) - 2)
        replayed = replayed.select(*keys, F.col(QTY).alias("holdout_kg"), F.col("low").alias("holdout_low_kg"), F.col("high").alias("holdout_high_kg"))
        found = kept(coming.join(replayed, keys).select(
            *keys, year_month_label(MONTH).alias("prediction_month"), F.col("forecast").alias("predicted_qty_kg"),
            F.col("low").alias("low_kg"), F.col("high").alias("high_kg"), "holdout_kg", "holdout_low_kg", "holdout_high_kg"), path)
    inside = F.avg(F.col("holdout_kg").between(F.col("holdout_low_kg"), F.col("holdout_high_kg")).cast("double"))
    log.info("share of entities whose last month lies in its range: %.3f", found.agg(inside).first()[0])
    return found
