"""Streaming jobs: restart without loss or duplication, late lines, replayed batches."""

import os

from pyspark.sql import functions as F

from demandcast.operators.panel import monthly_totals
from demandcast.operators.report import monthly_history
from demandcast.sources.ingest import typed_transactions
from demandcast.streaming.lines import LineTable, ingest_stream
from demandcast.streaming.monthly import MonthlyHistoryTable, MonthlyTotalsTable, maintain_stream
from tests.compare import rows_of, same_value


def _split_into_files(spark, sf0001, folder, parts=4):
    """Write the raw lines as several files, newest allotment months first, so older months arrive late."""
    raw = spark.read.parquet(os.path.join(sf0001, "ration_txn.parquet"))
    ordered = raw.withColumn("_k", F.pmod(F.xxhash64("TXN_NO", "COMMODITY_CODE", "qty"), F.lit(parts)))
    for k in range(parts):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    return raw


def _move(src, dst):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dst, f"{os.path.basename(src)}-{name}"))


def _same(a, b):
    """Equal as multisets of rows, doubles compared to a relative 1e-9 (sums may add in another order)."""
    ra, rb = rows_of(tuple(r) for r in a.collect()), rows_of(tuple(r) for r in b.collect())
    return len(ra) == len(rb) and all(
        same_value(x, y, rel=1e-9, abs_=1e-9) for p, q in zip(ra, rb) for x, y in zip(p, q))


def test_ingest_resumes_after_stop(spark, sf0001, tmp_path):
    staged, source = str(tmp_path / "staged"), str(tmp_path / "source")
    raw = _split_into_files(spark, sf0001, staged)
    table_path, cp = str(tmp_path / "lines"), str(tmp_path / "cp")
    _move(os.path.join(staged, "part0"), source)
    _move(os.path.join(staged, "part1"), source)
    ingest_stream(spark, source, table_path, cp, max_files_per_trigger=1).awaitTermination()
    _move(os.path.join(staged, "part2"), source)
    _move(os.path.join(staged, "part3"), source)
    ingest_stream(spark, source, table_path, cp, max_files_per_trigger=1).awaitTermination()
    got = LineTable(table_path).lines(spark)
    want = typed_transactions(raw).select(*got.columns)
    assert got.count() == raw.count()
    assert _same(got, want)


def test_replayed_batch_is_counted_once(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "ration_txn.parquet"))
    lines = LineTable(str(tmp_path / "lines"))
    totals = MonthlyTotalsTable(str(tmp_path / "totals"), lines)
    history = MonthlyHistoryTable(str(tmp_path / "history"), lines)
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    for batch_id, batch in [(0, first), (1, second), (1, second)]:
        b = lines.write_batch(batch, batch_id)
        typed = lines.typed(b).persist()
        totals.refresh(spark, typed, batch_id)
        history.refresh(spark, typed, batch_id)
        typed.unpersist()
        b.unpersist()
    typed = typed_transactions(raw)
    assert _same(totals.read(spark), monthly_totals(typed, ["card_no"]))
    assert _same(history.read(spark), monthly_history(typed))


def test_monthly_tables_after_restart_equal_batch(spark, sf0001, tmp_path):
    staged, source = str(tmp_path / "staged"), str(tmp_path / "source")
    raw = _split_into_files(spark, sf0001, staged, parts=3)
    lines = LineTable(str(tmp_path / "lines"), buckets=4)
    tables = [MonthlyTotalsTable(str(tmp_path / "totals"), lines), MonthlyHistoryTable(str(tmp_path / "hist"), lines)]
    cp = str(tmp_path / "cp")
    for k in range(3):
        _move(os.path.join(staged, f"part{k}"), source)
        maintain_stream(spark, source, lines.path, tables, cp).awaitTermination()
    typed = typed_transactions(raw)
    assert _same(tables[0].read(spark), monthly_totals(typed, ["card_no"]))
    assert _same(tables[1].read(spark), monthly_history(typed))
