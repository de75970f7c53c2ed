"""Holdout split, naive baselines, learners, scoring and accuracy.

One global regressor per level is shared by all entities.  The learners run as distributed jobs over the
training rows; only model parameters and scalars (a month bound, a row count) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.metrics import clip_at_zero, regression_metrics
from demandcast.functions.parsing import year_month_label
from demandcast.operators.trees import fit_boosted, fit_forest

MONTH = "month"
QTY = "total_qty"
MODEL_TYPES = ("gradient_boosting", "random_forest", "linear")
BASELINES = ("last_value", "rolling_mean")
# Column each naive baseline copies: the previous month, or the mean of the previous three months.
BASELINE_SOURCE = {"last_value": "lag_1", "rolling_mean": "rolling_mean_3m"}

# Gradient-boosted trees: 100 trees of depth at most 6, 20 rows per leaf, 80% of the features per split,
# seed 42, learning rate 0.1.  Each tree is fitted to the squared-loss gradient 2 * (label - prediction), so a
# step size of 0.05 shrinks each tree's correction by the same 0.1 as a learner fitting plain residuals.
GBT_PARAMS = dict(maxIter=100, maxDepth=6, minInstancesPerNode=20, stepSize=0.05,
                  featureSubsetStrategy="0.8", seed=42)
# Random forest: 100 trees of depth at most 10, 5 rows per leaf, all features at each split, seed 42.
RF_PARAMS = dict(numTrees=100, maxDepth=10, minInstancesPerNode=5, featureSubsetStrategy="all", seed=42)
# Ridge penalty on the standardised coefficients.
RIDGE_ALPHA = 1.0
# Everything that decides which model a learner makes of given rows.
SETTINGS = {"gradient_boosting": GBT_PARAMS, "random_forest": RF_PARAMS, "linear": {"alpha": RIDGE_ALPHA}}


class NoTrainingRows(ValueError):
    """Raised when no feature row has every feature present."""


def training_rows(features: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Feature rows with every model feature present (copies kept); lazy."""
    return features.dropna(subset=list(feature_cols))


def require_rows(df: DataFrame, what: str = "training rows") -> DataFrame:
    if df.isEmpty():
        raise NoTrainingRows(f"no {what}: every feature row lacks some feature (at least seven panel months and, "
                             "at card levels, member and size data are needed)")
    return df


def temporal_split(rows: DataFrame) -> DataFrame:
    """Adds ``split``: 'test' for the greatest month among the rows, 'train' for every earlier month.

    The greatest month is a one-row aggregate joined back by broadcast; no random selection.
    """
    last = F.broadcast(rows.agg(F.max(MONTH).alias("_test_month")))
    return rows.crossJoin(last).withColumn(
        "split", F.when(F.col(MONTH) == F.col("_test_month"), "test").otherwise("train")
    ).drop("_test_month")


def scoring_rows(features: DataFrame, feature_cols: Sequence[str], label_offset: int = 1,
                 bounds: DataFrame | None = None) -> DataFrame:
    """Each entity's feature row at the last panel month, NULL features as 0, labelled ``label_offset`` months on.

    With the default offset this is the default horizon: the scored row's lags end one month before the
    last month and its calendar is the last month's, so the value describes the last observed month while
    carrying the next month's label.  A panel extended by one month is scored with offset 0 instead.

    ``bounds`` is the one-row frame of the panel's month range (``last_month``); without it the last month is
    found by scanning ``features`` once more.
    """
    if bounds is None:
        last = features.agg(F.max(MONTH).alias("_last_month"))
    else:
        last = bounds.select(F.col("last_month").alias("_last_month"))
    rows = features.crossJoin(F.broadcast(last)).where(F.col(MONTH) == F.col("_last_month"))
    rows = rows.fillna(0, subset=list(feature_cols))
    return rows.withColumn("prediction_month", year_month_label(F.add_months("_last_month", label_offset))).drop(
        "_last_month"
    )


def baseline_predictions(rows: DataFrame, method: str) -> DataFrame:
    """Adds ``prediction``: the baseline's source column, NULL as 0, negatives as 0."""
    src = BASELINE_SOURCE[method]
    return rows.withColumn("prediction", clip_at_zero(F.coalesce(F.col(src).cast("double"), F.lit(0.0))))


def assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep")


@dataclass
class FittedModel:
    """A fitted pipeline with the features it expects and, for ridge, the standardised coefficients."""

    model_type: str
    feature_cols: list[str]
    pipeline: PipelineModel
    label: str = QTY
    standardised: dict[str, float] = field(default_factory=dict)

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Adds ``output``, the model's raw prediction."""
        scored = self.pipeline.transform(rows).drop("features")
        return scored if output == "prediction" else scored.withColumnRenamed("prediction", output)

    def importances(self) -> list[tuple[str, float]]:
        """(feature, importance) of a tree model; empty for ridge."""
        if self.model_type == "linear":
            return []
        vec = self.pipeline.stages[-1].featureImportances.toArray()
        return [(f, float(v)) for f, v in zip(self.feature_cols, vec)]


def fit_trees(train: DataFrame, feature_cols: Sequence[str], model_type: str = "gradient_boosting",
              label: str = QTY, **overrides) -> FittedModel:
    """Fit a tree ensemble; ``overrides`` replace settings of ``GBT_PARAMS`` or ``RF_PARAMS``."""
    if model_type == "gradient_boosting":
        model = fit_boosted(train, feature_cols, label, **{**GBT_PARAMS, **overrides})
    elif model_type == "random_forest":
        model = fit_forest(train, feature_cols, label, **{**RF_PARAMS, **overrides})
    else:
        raise ValueError(f"unknown model type {model_type!r}; choose one of {MODEL_TYPES}")
    return FittedModel(model_type, list(feature_cols), PipelineModel([assembler(feature_cols), model]), label)


def fit_ridge(train: DataFrame, feature_cols: Sequence[str], label: str = QTY,
              alpha: float = RIDGE_ALPHA) -> FittedModel:
    """Ridge regression on standardised features, intercept not penalised.

    Minimises ``sum (y - b0 - sum_j b_j z_j)^2 + alpha * sum_j b_j^2`` with ``z_j = (x_j - mean_j) / sd_j``
    (population deviation; a constant feature gives ``z_j = 0``).  MLlib's normal-equation solver standardises
    label and features and scales the penalty by the label's deviation and the row count, so
    ``regParam = alpha * sd(y) / n`` gives exactly this objective.  The coefficients on the standardised scale
    are ``b_j * sd_j`` of MLlib's original-scale coefficients.
    """
    cols = list(feature_cols)
    data = train.select(*cols, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = data.agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_pop(label).alias("sd_y"),
            *[F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(cols)],
        ).first()
        n = stats["n"]
        if n == 0:
            raise NoTrainingRows("no training rows for the ridge model")
        sd_y = stats["sd_y"] or 0.0
        reg = alpha * sd_y / n
        lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", elasticNetParam=0.0,
                              regParam=reg, standardization=True, fitIntercept=True)
        model = Pipeline(stages=[assembler(cols), lr]).fit(data)
    finally:
        data.unpersist()
    lin = model.stages[-1]
    sds = [stats[f"sd_{i}"] or 0.0 for i in range(len(cols))]
    coef = {c: float(b) * sd for c, b, sd in zip(cols, lin.coefficients.toArray(), sds)}
    return FittedModel("linear", cols, model, label, coef)


def ridge_coefficients(model: FittedModel, train: DataFrame) -> DataFrame:
    """One row per feature with its standardised coefficient, plus ``intercept`` (the mean training label)."""
    spark = train.sparkSession
    mean_y = train.agg(F.avg(model.label)).first()[0]
    rows = [(f, model.standardised[f]) for f in model.feature_cols] + [("intercept", float(mean_y))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_model(train: DataFrame, feature_cols: Sequence[str], model_type: str = "gradient_boosting",
              label: str = QTY, **overrides) -> FittedModel:
    if model_type == "linear":
        return fit_ridge(train, feature_cols, label, **overrides)
    return fit_trees(train, feature_cols, model_type, label, **overrides)


def holdout_metrics(model: FittedModel, test: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE, R2 of the model's clipped predictions on the test rows."""
    scored = model.predict(test).select(F.col(model.label).alias("actual"), "prediction")
    return regression_metrics(scored)


def baseline_metrics(test: DataFrame, methods: Sequence[str] = BASELINES, by: Sequence[str] = ()) -> DataFrame:
    """One row per baseline (and value of ``by``) with its accuracy; all are scored in one aggregation."""
    stacked = test.select(
        *by,
        F.col(QTY).alias("actual"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("method"),
                     clip_at_zero(F.coalesce(F.col(BASELINE_SOURCE[m]).cast("double"), F.lit(0.0)))
                     .alias("prediction"))
            for m in methods
        ])).alias("_b"),
    ).select(*by, "actual", "_b.method", "_b.prediction")
    return regression_metrics(stacked, group_cols=(*by, "method"))


def importance_table(model: FittedModel) -> DataFrame:
    """(feature, importance, rank): rank 1 is the most important, ties by feature name; none for ridge."""
    spark = SparkSession.getActiveSession()
    ranked = sorted(model.importances(), key=lambda fv: (-fv[1], fv[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
