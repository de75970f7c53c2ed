"""Continuous ingestion of collection lines into the typed line table.

The typed line table is laid out ``batch_id=<n>/month=<first of month>/bucket=<card hash bucket>``:

* ``batch_id`` makes every micro-batch's write idempotent (a replay overwrites its own folder);
* ``month`` and ``bucket`` let the incremental monthly tables re-read only the (month, card bucket)
  partitions a batch touched, however old the month (late lines are accepted without a watermark).

:mod:`demandcast.streaming.merging` writes all batches up to some number to one folder with few files. Its name carries
that number, and it counts from the moment its write is complete; readers then take those batches from there.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.ingest import typed_transactions, unparsable_count
from demandcast.sources.storage import exists, folders
from demandcast.sources.tables import bind_by_name, struct_type

log = logging.getLogger("demandcast.streaming")

# Number of card hash buckets per month in the stored line and monthly tables.  A late batch rewrites about
# 1/buckets of each month it touches; raise it for large histories (each batch also commits months x buckets
# partition folders, which dominates for small batches).
DEFAULT_BUCKETS = 4
# Most bytes of new files in one micro-batch, so that a long history arrives in batches the cluster can hold.
BATCH_BYTES = 16 * 2**30
# Columns of the typed line table kept by the stream.
STREAM_LINE_COLUMNS = ["TXN_NO", "card_no", "TXNDATETIME2", "home_fps", "card_category", "ALLOTMENT_MONTH",
                       "COMMODITY_CODE", "qty", "allotment_yearmonth"]
_PARTITIONS = ["batch_id", "month", "bucket"]


def card_bucket(card: Column | str, buckets: int) -> Column:
    c = F.col(card) if isinstance(card, str) else card
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw collection lines of a table that grows by Parquet files, bound by name to the fixed schema.

    ``source`` is the table's folder or, for a table that is a single file, that file.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(struct_type("ration_txn")).option(*limit)
    # Spark takes a plain path for a folder; a pattern, here one that only this name matches, may also be a file
    source = source.rstrip("/")
    return bind_by_name(reader.parquet(f"{source[:-1]}[{source[-1]}]"), "ration_txn")


class LineTable:
    """The stored typed line table (see module docstring)."""

    def __init__(self, path: str, buckets: int = DEFAULT_BUCKETS):
        self.path = path
        self.merged_path = f"{path}-merged"
        self.buckets = buckets
        # folders that this object wrote, from batch number or merged folder
        self.written: dict[int | str, str] = {}

    def typed(self, raw_batch: DataFrame) -> DataFrame:
        t = typed_transactions(raw_batch).select(*STREAM_LINE_COLUMNS)
        return t.withColumn("month", F.col("allotment_yearmonth")).withColumn(
            "bucket", card_bucket("card_no", self.buckets))

    def write_batch(self, raw_batch: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch, replacing an earlier attempt of the same batch.

        Returns the (persisted) raw batch; the caller unpersists it.  Logs the batch's unparsable quantities.
        """
        raw = raw_batch.persist()
        bad = unparsable_count(raw, "qty").first()[0]
        log.info("batch %d: %d quantities failed to parse", batch_id, bad)
        target = os.path.join(self.path, f"batch_id={batch_id}")
        # Cluster by (month, bucket) so each folder gets few files; what is too large for one task, such as a hot
        # card's lines, is split by size.
        typed = self.typed(raw)
        (typed.hint("rebalance", F.col("month"), F.col("bucket"))
         .write.mode("overwrite").partitionBy("month", "bucket").parquet(target))
        self.written[batch_id] = target
        return raw

    def merged(self, spark: SparkSession) -> tuple[int, str] | None:
        """The last batch of the newest merged folder, and the folder; None if there is none yet."""
        found = []
        for folder in folders(spark, self.merged_path):
            if exists(spark, f"{folder}/_SUCCESS"):
                found.append((int(os.path.basename(folder).split("-")[1]), folder))
        return max(found, default=None)

    def schema(self) -> str:
        return (
            "TXN_NO bigint, card_no string, TXNDATETIME2 timestamp_ntz, home_fps string, card_category string, "
            "ALLOTMENT_MONTH timestamp_ntz, COMMODITY_CODE int, qty double, allotment_yearmonth date, "
            "batch_id bigint, month date, bucket int")

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored lines, with their batch, month and bucket."""
        batches, merged = spark.read.schema(self.schema()).parquet(self.path), self.merged(spark)
        if merged is None:
            return batches
        last, folder = merged
        rows = spark.read.schema(self.schema()).parquet(folder).select(batches.columns)
        return rows.union(batches.where(F.col("batch_id") > last))

    def lines(self, spark: SparkSession) -> DataFrame:
        """The typed line table as the batch job would produce it (partition columns dropped)."""
        return self.read(spark).select(*STREAM_LINE_COLUMNS)


def ingest_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  buckets: int = DEFAULT_BUCKETS, available_now: bool = True, table: LineTable | None = None):
    """Start the ingestion stream; returns the running query (``available_now`` stops it when caught up)."""
    table = table or LineTable(table_path, buckets)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id).unpersist()

    writer = line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
