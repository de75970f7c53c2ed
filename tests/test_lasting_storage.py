"""What jobs keep is found again, and fitted models do not depend on how their rows were stored."""

import os

from pyspark.sql import functions as F

from demandcast.operators.modeling import fit_trees
from demandcast.plans import jobs
from demandcast.sources.storage import STORAGE_SETTING, dataset_path
from tests.compare import rows_of


def test_storage_folder_is_the_setting_itself(spark, tmp_path):
    spark.conf.set(STORAGE_SETTING, str(tmp_path))
    try:
        first = dataset_path(spark, "/data/x", "runs")
        assert first.startswith(str(tmp_path))
        assert first == dataset_path(spark, "/data/x/", "runs")
    finally:
        spark.conf.unset(STORAGE_SETTING)


def test_tree_model_is_the_same_from_any_partitioning(spark):
    rows = spark.range(12_000).select(
        (F.col("id") % 97).cast("double").alias("a"), (F.col("id") * 7 % 1009).cast("double").alias("b"),
        (F.col("id") % 97 + F.sin("id")).alias("total_qty"))
    found = []
    for parts in (2, 8):
        model = fit_trees(rows.repartition(parts), ["a", "b"], maxIter=2)
        scored = model.predict(rows.where("a < 20")).agg(F.sum("prediction"), F.stddev("prediction")).first()
        found.append([round(x, 6) for x in scored])
    assert found[0] == found[1]


def test_streams_read_files_and_folders_and_go_on(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "ration_txn.parquet"))
    raw.repartition(5).write.parquet(str(tmp_path / "ration_txn.parquet"))
    spark.read.parquet(os.path.join(sf0001, "saved_forecasts.parquet")).write.parquet(str(tmp_path / "saved_forecasts.parquet"))
    one, many = (rows_of(tuple(r) for r in jobs.stream_shop_drawdown(spark, d).collect()) for d in (sf0001, str(tmp_path)))
    assert len(one) == len(many) > 0
    assert jobs.stream_ingest_transactions(spark, str(tmp_path)).count() == raw.count()
    raw.limit(10).write.mode("append").parquet(str(tmp_path / "ration_txn.parquet"))
    assert jobs.stream_ingest_transactions(spark, str(tmp_path)).count() == raw.count() + 10
