"""Monthly tables kept current as lines arrive: card x month totals and the monthly history view.

Each micro-batch (1) writes its lines to the line table under its batch id, (2) finds the (month, bucket)
partitions it touched - at most months x buckets pairs, collected as a small list - and (3) recomputes exactly
those partitions from what is stored, reading only the matching folders, then replaces them in the stored table
with dynamic partition overwrite.  A late line for an old month simply touches that month again.  Because every
write is a deterministic function of the line table, replaying a batch after a restart rewrites identical
partitions: no line is counted twice and none is lost.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.panel import monthly_totals
from demandcast.functions.parsing import year_month_label
from demandcast.streaming.lines import DEFAULT_BUCKETS, LineTable, line_stream

log = logging.getLogger("demandcast.streaming")

TOTALS_SCHEMA = (
    "card_no string, total_qty double, num_transactions bigint, num_commodities bigint, month date, bucket int")


def _touched(typed_batch: DataFrame) -> list[tuple]:
    """Distinct (month, bucket) pairs of a batch; bounded by months x buckets, never by lines."""
    return [tuple(r) for r in typed_batch.select("month", "bucket").distinct().collect()]


def _lines_of(spark: SparkSession, table: LineTable, pairs: list[tuple], by_bucket: bool) -> DataFrame:
    """Stored lines of the touched partitions; the IN filters prune folders, the semi-join keeps exact pairs."""
    months = sorted({m for m, _ in pairs if m is not None})
    lines = table.read(spark).where(F.col("month").isin(months))
    if by_bucket:
        buckets = sorted({b for _, b in pairs})
        wanted = spark.createDataFrame([(m, b) for m, b in pairs if m is not None], "month date, bucket int")
        lines = lines.where(F.col("bucket").isin(buckets)).join(F.broadcast(wanted), ["month", "bucket"], "left_semi")
    return lines


class MonthlyTotalsTable:
    """Card x month totals partitioned by ``month`` and card ``bucket``."""

    def __init__(self, path: str, lines: LineTable):
        self.path = path
        self.lines = lines

    def refresh(self, spark: SparkSession, typed_batch: DataFrame, batch_id: int) -> None:
        """Recompute the (month, card bucket) partitions the batch touched from the stored lines."""
        pairs = [p for p in _touched(typed_batch) if p[0] is not None]
        if not pairs:
            return
        src = _lines_of(spark, self.lines, pairs, by_bucket=True)
        fresh = monthly_totals(src, ["card_no"]).withColumn("bucket", F.pmod(
            F.xxhash64("card_no"), F.lit(self.lines.buckets)).cast("int"))
        (fresh.select("card_no", "total_qty", "num_transactions", "num_commodities", "month", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "bucket").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOTALS_SCHEMA).parquet(self.path).select(
            "card_no", "month", "total_qty", "num_transactions", "num_commodities")


class MonthlyHistoryTable:
    """Monthly history (report view 5) kept as exact partials per bucket, so a batch rereads only its buckets.

    * per (month, card bucket): summed quantity and distinct cards - card buckets split the cards disjointly,
      so a month's distinct cards are the sum over its buckets;
    * per (month, visit bucket): distinct visits, from a per-batch table of (month, visit bucket, TXN_NO) keys -
      the same visit can appear under several card spellings, so visits are bucketed by their own number.

    A month's row is the sum of its partials; reading it aggregates a table of months x buckets rows.
    """

    def __init__(self, path: str, lines: LineTable):
        self.path = path
        self.lines = lines
        self.visit_keys = f"{path}/visit_keys"
        self.card_partials = f"{path}/by_card_bucket"
        self.visit_partials = f"{path}/by_visit_bucket"

    def _visit_bucket(self):
        return F.pmod(F.xxhash64("TXN_NO"), F.lit(self.lines.buckets)).cast("int")

    def refresh(self, spark: SparkSession, typed_batch: DataFrame, batch_id: int) -> None:
        dated = typed_batch.where(F.col("month").isNotNull())
        keys = dated.where(F.col("TXN_NO").isNotNull()).select(
            "month", self._visit_bucket().alias("vbucket"), "TXN_NO").distinct()
        # Idempotent: a replayed batch overwrites its own folder of keys.
        (keys.write.mode("overwrite").partitionBy("month", "vbucket")
         .parquet(f"{self.visit_keys}/batch_id={batch_id}"))
        card_pairs = [tuple(r) for r in dated.select("month", "bucket").distinct().collect()]
        visit_pairs = [tuple(r) for r in keys.select("month", "vbucket").distinct().collect()]
        if card_pairs:
            src = _lines_of(spark, self.lines, card_pairs, by_bucket=True)
            part = src.groupBy("month", "bucket").agg(F.sum("qty").alias("qty"),
                                                       F.count_distinct("card_no").alias("cards"))
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "bucket").parquet(self.card_partials))
        if visit_pairs:
            stored = spark.read.schema("TXN_NO bigint, batch_id bigint, month date, vbucket int").parquet(
                self.visit_keys)
            wanted = spark.createDataFrame(visit_pairs, "month date, vbucket int")
            src = (stored.where(F.col("month").isin(sorted({m for m, _ in visit_pairs})))
                   .where(F.col("vbucket").isin(sorted({b for _, b in visit_pairs})))
                   .join(F.broadcast(wanted), ["month", "vbucket"], "left_semi"))
            part = src.groupBy("month", "vbucket").agg(F.count_distinct("TXN_NO").alias("visits"))
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "vbucket").parquet(self.visit_partials))

    def read(self, spark: SparkSession) -> DataFrame:
        cards = spark.read.schema("qty double, cards bigint, month date, bucket int").parquet(
            self.card_partials).groupBy("month").agg(F.sum("qty").alias("_qty"), F.sum("cards").alias("_cards"))
        visits = spark.read.schema("visits bigint, month date, vbucket int").parquet(
            self.visit_partials).groupBy("month").agg(F.sum("visits").alias("_visits"))
        return cards.join(visits, "month", "full").select(
            year_month_label("month").alias("allotment_yearmonth"),
            F.coalesce("_qty", F.lit(0.0)).alias("total_qty_kg"),
            F.coalesce("_visits", F.lit(0)).cast("bigint").alias("num_transactions"),
            F.coalesce("_cards", F.lit(0)).cast("bigint").alias("num_cards"),
        ).withColumn("avg_per_card", F.try_divide(F.col("total_qty_kg"), F.col("num_cards")).cast("double"))


def maintain_stream(spark: SparkSession, source: str, line_path: str, tables: list, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start a stream that appends arriving lines and refreshes the given monthly tables per micro-batch."""
    line_table = tables[0].lines if tables else LineTable(line_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        raw = line_table.write_batch(batch, batch_id)
        typed = line_table.typed(raw).persist()
        try:
            for t in tables:
                t.refresh(spark, typed, batch_id)
        finally:
            typed.unpersist()
            raw.unpersist()
        log.info("batch %d refreshed %d tables", batch_id, len(tables))

    writer = line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_totals_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                          buckets: int = DEFAULT_BUCKETS, **kw):
    lines = LineTable(f"{root}/lines", buckets)
    table = MonthlyTotalsTable(f"{root}/monthly_totals", lines)
    return maintain_stream(spark, source, lines.path, [table], checkpoint, **kw), table


def monthly_history_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                           buckets: int = DEFAULT_BUCKETS, **kw):
    lines = LineTable(f"{root}/lines", buckets)
    table = MonthlyHistoryTable(f"{root}/monthly_history", lines)
    return maintain_stream(spark, source, lines.path, [table], checkpoint, **kw), table
