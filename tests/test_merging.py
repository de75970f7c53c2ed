"""Merging the files of the streamed line table while others read it."""

from demandcast.sources import storage
from demandcast.streaming import merging
from demandcast.streaming.lines import LineTable
from tests.compare import rows_of
from tests.fixture import month, raw_lines


def add(spark, table, batch_id, rows=8):
    lines = [(batch_id * 100 + k, f"{k:03d}", month(2025, 1 + k % 3), "10", 41, str(k)) for k in range(rows)]
    table.write_batch(raw_lines(spark, lines + lines[:1]), batch_id).unpersist()


def content(df):
    return rows_of(tuple(r) for r in df.collect())


def test_many_batches_end_in_one_file_a_month(spark, tmp_path):
    table = LineTable(str(tmp_path / "lines"), buckets=2)
    for batch_id in range(12):
        add(spark, table, batch_id)
    whole = content(table.read(spark))
    rows = {r.allotment_yearmonth.month: r for r in merging.merge_history(spark, table).collect()}
    assert content(table.read(spark)) == whole and len(whole) == 108
    assert {m: (r.num_lines, r.files_after) for m, r in rows.items()} == {1: (48, 1), 2: (36, 1), 3: (24, 1)}
    assert all(r.files_before >= 12 for r in rows.values())
    assert storage.folders(spark, table.path) == [] or all("batch_id" not in f for f in storage.folders(spark, table.path))
    for batch_id in (12, 13):  # later batches lie beside the merged ones until the next merge
        add(spark, table, batch_id)
    assert table.read(spark).count() == 126
    merging.merge_history(spark, table)
    assert table.read(spark).count() == 126 and len(storage.folders(spark, table.merged_path)) == 1


def test_readers_keep_their_files(spark, tmp_path):
    table = LineTable(str(tmp_path / "lines"), buckets=1)
    for batch_id in range(3):
        add(spark, table, batch_id)
    with merging.reading(spark, table) as lines:
        merging.merge(spark, table)
        assert merging.remove_merged(spark, table) == 3
        assert lines.count() == table.read(spark).count() == 27
    assert merging.remove_merged(spark, table) == 0 and table.read(spark).count() == 27


def test_an_unfinished_merge_changes_nothing(spark, tmp_path):
    table = LineTable(str(tmp_path / "lines"), buckets=1)
    add(spark, table, 0)
    whole = content(table.read(spark))
    table.read(spark).limit(3).write.partitionBy("month").parquet(f"{table.merged_path}/through-0-stopped")
    storage.delete(spark, f"{table.merged_path}/through-0-stopped/_SUCCESS")  # as if the job had been stopped
    assert content(table.read(spark)) == whole
    merging.merge(spark, table)
    merging.merge(spark, table)
    assert content(table.read(spark)) == whole
    add(spark, table, 0)  # a batch that runs again after it was merged
    assert content(table.read(spark)) == whole
