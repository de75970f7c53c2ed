"""Upkeep of the streamed line table: many small files of each month merged into few, while others keep reading.

The merged lines go to a new folder, and readers switch to it once it is complete; until then, and if the merge stops
halfway, they read the batches as before.  The replaced folders stay as long as someone reads them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.storage import claim, delete, folders
from demandcast.streaming.lines import LineTable

log = logging.getLogger("demandcast.streaming")

# Bytes of a month's stored files for which the merged month gets one file.
FILE_BYTES = 128 * 2**20


def month_files(lines: DataFrame) -> DataFrame:
    """Per month of the stored lines: ``num_files`` and their ``bytes``.  ``lines`` are read straight from files."""
    files = lines.select("month", "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy("month").agg(F.count(F.lit(1)).alias("num_files"), F.sum("file_size").alias("bytes"))


def stored_files(spark: SparkSession, table: LineTable) -> DataFrame:
    """:func:`month_files` of what readers see now."""
    batches, merged = spark.read.schema(table.schema()).parquet(table.path), table.merged(spark)
    if merged is None:
        return month_files(batches)
    last, folder = merged
    both = month_files(batches.where(F.col("batch_id") > last)).union(month_files(spark.read.schema(table.schema()).parquet(folder)))
    return both.groupBy("month").agg(F.sum("num_files").alias("num_files"), F.sum("bytes").alias("bytes"))


def merge(spark: SparkSession, table: LineTable) -> None:
    """Write all batches stored so far to a new folder, a file for each 128 MB of a month, and switch readers to it.

    Batches that arrive meanwhile stay as they are.  Lines keep their batch and bucket and are sorted by bucket, so reading
    one bucket still skips most of a file.
    """
    lines = table.read(spark)
    last = lines.agg(F.max("batch_id")).first()[0]
    if last is None or table.merged(spark) and table.merged(spark)[0] == last:
        return
    lines = lines.where(F.col("batch_id") <= last)
    parts = stored_files(spark, table).select(F.col("month").alias("of"), F.ceil(F.col("bytes") / FILE_BYTES).alias("parts"))
    dealt = lines.join(F.broadcast(parts), F.col("month").eqNullSafe(F.col("of")))
    part = F.pmod(F.xxhash64("TXN_NO", "card_no", "qty"), F.col("parts"))
    dealt = dealt.withColumn("part", part).repartition("month", "part").sortWithinPartitions("month", "part", "bucket", "card_no")
    folder = f"{table.merged_path}/through-{last}-{uuid.uuid4().hex}"
    dealt.drop("of", "parts", "part").write.partitionBy("month").parquet(folder)
    table.written[folder] = folder
    log.info("merged all batches up to %d", last)


@contextmanager
def reading(spark: SparkSession, table: LineTable) -> Iterator[DataFrame]:
    """The stored lines, none of whose files are removed before the block ends."""
    mark = f"{table.path}-readers/{uuid.uuid4().hex}"
    claim(spark, mark)
    try:
        yield table.read(spark)
    finally:
        delete(spark, mark)


def remove_merged(spark: SparkSession, table: LineTable) -> int:
    """Remove the folders that ``table`` wrote and a merge has replaced, unless someone is :func:`reading`.

    Returns how many are left.  What other runs wrote is theirs to remove.
    """
    last, newest = table.merged(spark) or (-1, None)
    replaced = [key for key in table.written if (key <= last if isinstance(key, int) else key != newest)]
    if folders(spark, f"{table.path}-readers"):
        return len(replaced)
    for key in replaced:
        delete(spark, table.written.pop(key))
    return 0


def merge_history(spark: SparkSession, table: LineTable) -> DataFrame:
    """Merge the table's files, and tell for each month its lines, quantity and number of files before and after."""
    before = {r.month: r.num_files for r in stored_files(spark, table).collect()}
    merge(spark, table)
    remove_merged(spark, table)
    files = [(month, before[month], n) for month, n, _ in stored_files(spark, table).collect()]
    files = spark.createDataFrame(files, "of date, files_before bigint, files_after bigint")
    sums = table.read(spark).groupBy("allotment_yearmonth").agg(
        F.count(F.lit(1)).alias("num_lines"), F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"))
    rows = sums.join(F.broadcast(files), F.col("allotment_yearmonth").eqNullSafe(F.col("of")))
    return rows.select("allotment_yearmonth", "num_lines", "total_qty", "files_before", "files_after")
