"""How much of each shop's monthly forecast is collected while lines keep arriving.

Each micro-batch stores its own sums per shop and month under its batch id, so a batch that runs again after a
restart replaces its earlier attempt and every line counts once.  The result is then written anew from all sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.parsing import parse_number, shop_id, year_month_label
from demandcast.streaming.lines import line_stream

_SUMS = "home_fps string, prediction_month string, kg double, batch_id bigint"
_RESULT = ("home_fps string, prediction_month string, forecast_kg double, collected_kg double, remaining_kg double, "
           "batch_id bigint")


def shop_forecast(saved: DataFrame) -> DataFrame:
    """The newest shop-level run, summed per shop and month."""
    rows = saved.where("level = 'fps' and home_fps is not null")
    newest = saved.where("level = 'fps'").agg(F.max("run_id").alias("run_id"))
    return rows.join(F.broadcast(newest), "run_id").groupBy(
        shop_id("home_fps").alias("home_fps"), "prediction_month").agg(F.sum("predicted_qty_kg").alias("forecast_kg"))


def drawdown_stream(spark: SparkSession, source: str, saved: DataFrame, root: str, available_now: bool = True):
    """Start the stream over ``source``; its tables and progress lie under ``root``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.where("home_fps is not null and ALLOTMENT_MONTH is not null").groupBy(
            shop_id("home_fps").alias("home_fps"), year_month_label("ALLOTMENT_MONTH").alias("prediction_month")).agg(
            F.sum(parse_number("qty")).alias("kg"))
        sums.write.mode("overwrite").parquet(f"{root}/sums/batch_id={batch_id}")
        every = spark.read.schema(_SUMS).parquet(f"{root}/sums").where(F.col("batch_id") <= batch_id)
        taken = every.groupBy("home_fps", "prediction_month").agg(F.sum("kg").alias("kg"))
        result = shop_forecast(saved).join(taken, ["home_fps", "prediction_month"], "left").withColumn(
            "collected_kg", F.coalesce("kg", F.lit(0.0))).drop("kg")
        result.withColumn("remaining_kg", F.col("forecast_kg") - F.col("collected_kg")).write.mode(
            "overwrite").parquet(f"{root}/drawdown/batch_id={batch_id}")

    writer = line_stream(spark, source).writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """The result after the latest batch."""
    rows = spark.read.schema(_RESULT).parquet(f"{root}/drawdown")
    latest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(latest), "batch_id").drop("batch_id")
