"""A whole forecasting run at one level: panel, features, holdout fit, metrics, next-month forecast, store.

Levels and their entity keys: card, fps (shop), commodity, fps_commodity and card_commodity, or any list of columns of
the collection lines.  Card levels add the eight household features.  The feature table is written once to the shared folder, partitioned by month, so the
split, the fit and the scoring read only the months and columns they need, and a lost executor costs no more than
reading again.  A run that is stored removes the table when it ends.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.parsing import clean_key
from demandcast.operators.features import MODEL_LAGS, QTY, feature_columns, feature_table, household_profile
from demandcast.operators.modeling import (
    SETTINGS,
    FittedModel,
    fit_model,
    holdout_metrics,
    importance_table,
    require_rows,
    scoring_rows,
    temporal_split,
    training_rows,
)
from demandcast.operators.panel import dense_panel
from demandcast.sources.forecast_store import LEVEL_KEYS, save_forecast, save_run_details
from demandcast.sources.storage import ScratchTable, exists
from demandcast.functions.metrics import clip_at_zero

log = logging.getLogger("demandcast.forecast")


@dataclass
class ForecastRun:
    level: str
    keys: list[str]
    feature_cols: list[str]
    model: FittedModel
    metrics: DataFrame
    forecast: DataFrame
    run_id: int | None = None

    def importances(self) -> DataFrame:
        return importance_table(self.model)


# Forecast horizons: score the last observed month's row and label it next month (the default), or extend
# the panel by one month and score that row, whose lags end at the last observed month.
HORIZONS = ("last_row", "next")


def level_keys(level: str | Sequence[str]) -> list[str]:
    return LEVEL_KEYS[level] if isinstance(level, str) else list(level)


def with_clean_keys(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines whose text among ``keys`` has one spelling per entity, so that `` ph`` and ``PH`` are forecast together."""
    text = [name for name, kind in lines.select(*keys).dtypes if kind == "string"]
    return lines.withColumns({name: clean_key(name) for name in text})


def level_features(lines: DataFrame, level: str | Sequence[str], members: DataFrame | None = None,
                   cards: DataFrame | None = None, with_household: bool = True, horizon: str = "last_row",
                   label: str = QTY, lags: Sequence[int] = MODEL_LAGS) -> tuple[DataFrame, list[str]]:
    """Feature table of a level and the list of its model features.

    ``level`` names a level or lists the columns that make up an entity.  ``label`` is the measure to forecast:
    ``total_qty``, ``num_transactions`` or ``num_commodities``.

    With ``horizon='next'`` the panel carries one extra, zero-filled month after the last observed one; that
    month's rows are for scoring only and never for training.
    """
    if horizon not in HORIZONS:
        raise ValueError(f"unknown horizon {horizon!r}; use one of {HORIZONS}")
    keys = level_keys(level)
    panel = dense_panel(lines, keys, counts=() if label == QTY else (label,), extra_months=1 if horizon == "next" else 0)
    household = with_household and "card_no" in keys and members is not None and cards is not None
    profile = household_profile(members) if household else None
    feats = feature_table(panel, keys, profile, cards if household else None, label, lags)
    return feats, feature_columns(keys, household, lags)


def on_disk(features: DataFrame) -> ScratchTable:
    """A feature table written once for all steps that read it."""
    return ScratchTable(features, "features", partition_by="month")


def fitted_model(train: DataFrame, feature_cols: list[str], model_type: str, store: str, **params) -> FittedModel:
    """The model of these training rows: the one kept under ``store``, or else a new one, which is then kept.

    Stored models go by the number and a checksum of their training rows, their columns and the learner's settings, so
    neither other rows nor other settings ever get an old model.
    """
    spark = train.sparkSession
    checksum = F.sum(F.xxhash64(*feature_cols, QTY).cast("decimal(38,0)"))
    rows, total = train.agg(F.count(F.lit(1)), checksum).first()
    settings = json.dumps([list(feature_cols), QTY, SETTINGS[model_type], params], sort_keys=True)
    path = f"{store}/{model_type}-{rows}-{total}-{hashlib.sha1(settings.encode()).hexdigest()[:12]}"
    if exists(spark, f"{path}/complete"):
        return FittedModel(model_type, list(feature_cols), PipelineModel.load(f"{path}/model"), QTY)
    model = fit_model(train, feature_cols, model_type, **params)
    model.pipeline.write().overwrite().save(f"{path}/model")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")
    return model


def split_rows(features: DataFrame, feature_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    rows = require_rows(training_rows(features, feature_cols))
    split = temporal_split(rows)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    if train.isEmpty():
        raise ValueError("no training rows precede the holdout month")
    return train, test


def forecast_level(lines: DataFrame, level: str = "card", members: DataFrame | None = None,
                   cards: DataFrame | None = None, model_type: str = "gradient_boosting",
                   store_path: str | None = None, horizon: str = "last_row", **model_params) -> ForecastRun:
    """Fit one global model for a level on all months but the last usable one, score the last panel month.

    Each entity gets one forecast row: when repeated card rows give a card several feature rows, their clipped
    predictions are averaged.  With ``store_path`` the forecast is saved as a new run of the level and the
    returned forecast is that run as read back; its metrics, importances and model are kept with it.
    """
    f = Forecaster(lines, level, members, cards, horizon=horizon)
    metrics = f.train(model_type, **model_params)
    m = metrics.first()
    metrics = lines.sparkSession.createDataFrame([m], metrics.schema)
    log.info("%s level %s holdout: MAE %.4f RMSE %.4f MAPE %s R2 %.4f", level, model_type, m["MAE"], m["RMSE"],
             m["MAPE"], m["R2"])
    if model_type != "linear":
        log.info("importances: %s", sorted(f.model.importances(), key=lambda fv: -fv[1]))
    run = ForecastRun(level, f.keys, f.feature_cols, f.model, metrics, f.predict_next_month())
    if store_path is not None:
        run.run_id, stored = save_forecast(run.forecast, level, store_path)
        run.forecast = stored.select(*f.keys, "predicted_qty_kg", "prediction_month")
        importances = None if model_type == "linear" else run.importances()
        save_run_details(store_path, level, run.run_id, metrics, importances, f.model.pipeline)
        f.close()
        log.info("stored %s forecast as run %d", level, run.run_id)
    return run


class NotTrainedError(RuntimeError):
    """Raised when a forecast or importance is asked of a forecaster that has not been trained."""


class Forecaster:
    """Step-by-step use of one level's run: prepare features, train with a holdout, then forecast.

    >>> f = Forecaster(lines, "card", members, cards)
    >>> metrics = f.train("gradient_boosting")      # one-row DataFrame: MAE, RMSE, MAPE, R2
    >>> forecast = f.predict_next_month()          # keys, predicted_qty_kg, prediction_month
    """

    def __init__(self, lines: DataFrame, level: str | Sequence[str] = "card", members: DataFrame | None = None,
                 cards: DataFrame | None = None, horizon: str = "last_row", label: str = QTY,
                 lags: Sequence[int] = MODEL_LAGS):
        if horizon not in HORIZONS:
            raise ValueError(f"unknown horizon {horizon!r}; use one of {HORIZONS}")
        self.level = level
        self.horizon = horizon
        self.keys = level_keys(level)
        self.label, self.lags = label, tuple(lags)
        self._lines, self._members, self._cards = lines, members, cards
        self.features: DataFrame | None = None
        self._table: ScratchTable | None = None
        self.feature_cols: list[str] = []
        self.model: FittedModel | None = None

    def prepare(self) -> DataFrame:
        """Builds and materialises the level's feature table."""
        feats, self.feature_cols = level_features(self._lines, self.level, self._members, self._cards,
                                                  horizon=self.horizon, label=self.label, lags=self.lags)
        self._table = on_disk(feats)
        self.features = self._table.rows
        return self.features

    def close(self) -> None:
        """Remove the feature table; forecasts that were not stored or collected yet can't be read afterwards."""
        if self._table:
            self._table.remove()
        self.features = self._table = None

    def _observed(self) -> DataFrame:
        """Feature rows of observed months (the appended forecast month is excluded)."""
        if self.horizon == "last_row":
            return self.features
        last = F.broadcast(self.features.agg(F.max("month").alias("_m")))
        return self.features.crossJoin(last).where(F.col("month") < F.col("_m")).drop("_m")

    def scoring_rows(self) -> DataFrame:
        """The rows the forecast scores, features filled with 0, with their ``prediction_month``."""
        if self.features is None:
            self.prepare()
        offset = 1 if self.horizon == "last_row" else 0
        return scoring_rows(self.features, self.feature_cols, label_offset=offset)

    def train(self, model_type: str = "gradient_boosting", **params) -> DataFrame:
        """Fits on all usable months but the last and returns the holdout metrics."""
        if self.features is None:
            self.prepare()
        train, test = split_rows(self._observed(), self.feature_cols)
        self.model = fit_model(train, self.feature_cols, model_type, self.label, **params)
        return holdout_metrics(self.model, test)

    def _require_model(self) -> FittedModel:
        if self.model is None:
            raise NotTrainedError("train the forecaster before scoring or asking for importances")
        return self.model

    def predict_next_month(self) -> DataFrame:
        """One clipped forecast per entity, scored from the last panel month's features.

        Its column is ``predicted_qty_kg`` for quantities and ``predicted`` for other labels.
        """
        model = self._require_model()
        scored = model.predict(self.scoring_rows())
        return scored.groupBy(*self.keys).agg(
            F.avg(clip_at_zero("prediction")).alias("predicted_qty_kg" if self.label == QTY else "predicted"),
            F.first("prediction_month").alias("prediction_month"),
        )

    def feature_importance(self) -> DataFrame:
        return importance_table(self._require_model())
