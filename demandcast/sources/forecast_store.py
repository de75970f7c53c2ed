"""The forecast-run store: forecasts of every level, partitioned by ``level`` and ``run_id``.

A run is written with dynamic partition overwrite, so writing a run again (after a stop and restart) replaces
exactly that run's partition and never duplicates it.  Readers filter on ``level`` and ``run_id``, which prunes
partitions instead of scanning every stored run.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.storage import claim_stamp, exists
from demandcast.sources.tables import RAW_SCHEMAS, struct_type

log = logging.getLogger("demandcast.store")

STORE_COLUMNS = [name for name, _ in RAW_SCHEMAS["saved_forecasts"]]
ENTITY_COLUMNS = ("card_no", "home_fps", "COMMODITY_CODE")
# Entity keys of each forecast level.
LEVEL_KEYS = {
    "card": ["card_no"],
    "fps": ["home_fps"],
    "commodity": ["COMMODITY_CODE"],
    "fps_commodity": ["home_fps", "COMMODITY_CODE"],
    "card_commodity": ["card_no", "COMMODITY_CODE"],
}


class NoForecastRun(LookupError):
    """Raised when the store holds no run of the requested level."""


class StoreMismatch(RuntimeError):
    """Raised when a run read back has a different row count from what was written."""


def as_store_rows(forecast: DataFrame, level: str, run_id: int,
                  created_at: _dt.datetime | None = None) -> DataFrame:
    """A level's forecast (its keys, ``predicted_qty_kg``, ``prediction_month``) in the store's columns."""
    keys = LEVEL_KEYS[level]
    created = created_at or _dt.datetime.strptime(str(run_id), "%Y%m%d%H%M%S")
    cols = {
        "run_id": F.lit(run_id).cast("bigint"),
        "level": F.lit(level),
        "created_at": F.lit(created).cast("timestamp_ntz"),
        "card_no": F.col("card_no") if "card_no" in keys else F.lit(None).cast("string"),
        "home_fps": F.col("home_fps") if "home_fps" in keys else F.lit(None).cast("string"),
        "COMMODITY_CODE": F.col("COMMODITY_CODE") if "COMMODITY_CODE" in keys else F.lit(None).cast("int"),
        "predicted_qty_kg": F.col("predicted_qty_kg").cast("double"),
        "prediction_month": F.col("prediction_month"),
    }
    return forecast.select(*[cols[c].alias(c) for c in STORE_COLUMNS])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, in store column order (partition columns typed by the fixed schema)."""
    return spark.read.schema(struct_type("saved_forecasts")).parquet(path).select(*STORE_COLUMNS)


def write_runs(rows: DataFrame, path: str, verify: bool = True) -> DataFrame:
    """Write forecast rows (store columns) partitioned by level and run, replacing runs written before.

    With ``verify`` the rows per run are counted before and after and a difference raises.  Returns the
    per-run counts (one row per run).
    """
    spark = rows.sparkSession
    rows = rows.select(*STORE_COLUMNS)
    expected = rows.groupBy("level", "run_id").agg(F.count(F.lit(1)).alias("expected_rows"))
    expected_rows = expected.collect() if verify else []
    # Every task writes its own files into the run's folder; a run is never funnelled through one task.
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("level", "run_id")
        .parquet(path)
    )
    stored = read_store(spark, path)
    if verify:
        runs = spark.createDataFrame(expected_rows, "level string, run_id bigint, expected_rows bigint")
        got = stored.join(F.broadcast(runs.select("level", "run_id")), ["level", "run_id"], "left_semi") \
            .groupBy("level", "run_id").agg(F.count(F.lit(1)).alias("stored_rows"))
        bad = runs.join(got, ["level", "run_id"], "left").where(
            F.coalesce("stored_rows", F.lit(0)) != F.col("expected_rows")).collect()
        if bad:
            raise StoreMismatch(f"runs read back with other row counts: {bad}")
        log.info("stored %d runs under %s", len(expected_rows), path)
    return stored


def claimed_run_id(spark: SparkSession, path: str, level: str) -> int:
    """A fresh run id of a level, which no other job gets: what starts in the same second takes the next free one."""
    return claim_stamp(spark, f"{path}-claims/{level}", lambda run_id: exists(spark, f"{path}/level={level}/run_id={run_id}"))


def save_forecast(forecast: DataFrame, level: str, path: str, run_id: int | None = None) -> tuple[int, DataFrame]:
    """Store a level's forecast as a new run; returns the run id and the run as read back.

    Without ``run_id`` a fresh id is chosen, so a new run never replaces an earlier one; passing the id of a
    stored run replaces that run (a rerun after a stop).
    """
    run_id = run_id or claimed_run_id(forecast.sparkSession, path, level)
    stored = write_runs(as_store_rows(forecast, level, run_id), path)
    run = stored.where((F.col("level") == level) & (F.col("run_id") == run_id))
    return run_id, run


def run_details_path(path: str, level: str, run_id: int) -> str:
    """Folder next to the store at ``path`` with what a run leaves besides its forecast."""
    return f"{path}-details/{level}/{run_id}"


def save_run_details(path: str, level: str, run_id: int, metrics: DataFrame, importances: DataFrame | None,
                     model: PipelineModel) -> None:
    """Keep a run's holdout metrics, feature importances and fitted model for later sessions."""
    folder = run_details_path(path, level, run_id)
    metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    if importances is not None:
        importances.write.mode("overwrite").parquet(f"{folder}/importances")
    model.write().overwrite().save(f"{folder}/model")


def latest_run_id(saved: DataFrame, level: str = "card") -> int:
    """Greatest run id of a level; raises :class:`NoForecastRun` when the level has none."""
    run_id = saved.where(F.col("level") == level).agg(F.max("run_id")).first()[0]
    if run_id is None:
        raise NoForecastRun(f"no saved forecast run of level {level!r}")
    return int(run_id)


def latest_run(saved: DataFrame, level: str = "card") -> DataFrame:
    """Rows of the newest run of a level: its keys, ``predicted_qty_kg``, ``prediction_month``, ``run_id``."""
    run_id = latest_run_id(saved, level)
    keys = LEVEL_KEYS.get(level, ["card_no"])
    return saved.where((F.col("level") == level) & (F.col("run_id") == run_id)).select(
        *keys, "predicted_qty_kg", "prediction_month", "run_id"
    )
