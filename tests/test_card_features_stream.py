"""The streamed card features against the features of all lines at once, on rows made up for the test."""

import random

import pytest

from demandcast.operators import tasks
from demandcast.operators.features import TIME_FEATURES, time_features
from demandcast.operators.panel import dense_panel
from demandcast.sources.ingest import typed_transactions
from demandcast.streaming import card_features
from demandcast.streaming.card_features import CardFeaturesTable, card_features_stream
from demandcast.streaming.lines import LineTable
from tests.compare import rows_of, same_value
from tests.fixture import month, raw_lines


def made_up(seed, n=160):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        m = None if rng.random() < 0.05 else month(2024 + (at := rng.randrange(14)) // 12, at % 12 + 1)
        card = None if rng.random() < 0.05 else f"{rng.randrange(9):03d}"
        rows.append((k, card, m, "10", 41, rng.choice(["5", "0", "-2", "bad", "12.5", "30"])))
    rows += [(900, "undated", None, "10", 41, "4"), (901, None, month(2025, 4), "10", 41, "4"), (902, "late", month(2025, 3), "10", 41, "7")]
    return rows + [(903, None, month(2023, 12), "10", 41, "1"), (904, "late", month(2024, 1), "10", 41, "7"), rows[0]]


def frame(spark, rows):
    import datetime as dt

    data = [(t, c, 1, "Member", (m or month(2024, 1)) + dt.timedelta(days=3), s, "X", m, code, q) for t, c, m, s, code, q in rows]
    return spark.createDataFrame(data, raw_lines(spark, []).schema)


def same(got, lines):
    want = time_features(dense_panel(lines, ["card_no"], counts=()), ["card_no"], extra_lags=())
    want = want.select("card_no", "month", "total_qty", *TIME_FEATURES)
    assert got.dtypes == want.dtypes
    a, b = rows_of(tuple(r) for r in got.collect()), rows_of(tuple(r) for r in want.collect())
    assert len(a) == len(b)
    for p, q in zip(a, b):
        assert all(same_value(x, y, rel=1e-9, abs_=1e-6) for x, y in zip(p, q)), (p, q)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_batches_and_a_repeated_one(spark, tmp_path, seed):
    rows = made_up(seed)
    if seed == 2:
        random.Random(seed).shuffle(rows)
    table = CardFeaturesTable(str(tmp_path / "features"), LineTable(str(tmp_path / "lines"), buckets=2))
    cuts = [0, 40, 41, 110, len(rows)]
    for batch_id in (0, 1, 2, 2, 3, 3):  # a batch runs again if the job stopped before it was marked as done
        raw = table.lines.write_batch(frame(spark, rows[cuts[batch_id] : cuts[batch_id + 1]]), batch_id)
        table.refresh(spark, table.lines.typed(raw), batch_id)
        same(table.read(spark), typed_transactions(frame(spark, rows[: cuts[batch_id + 1]])))


def test_many_lines_are_summed_in_small_tasks(spark, tmp_path, monkeypatch):
    rows, dealt = made_up(4), []
    monkeypatch.setattr(tasks, "TASK_ROWS", 20)
    monkeypatch.setattr(card_features, "small_tasks", lambda *a: dealt.append(tasks.small_tasks(*a)) or dealt[-1])
    table = CardFeaturesTable(str(tmp_path / "features"), LineTable(str(tmp_path / "lines"), buckets=1))
    raw = table.lines.write_batch(frame(spark, rows), 0)
    table.refresh(spark, table.lines.typed(raw), 0)
    assert dealt[0].rdd.getNumPartitions() > 5
    same(table.read(spark), typed_transactions(frame(spark, rows)))


def test_latest_month_only_touches_itself(spark, tmp_path):
    table = CardFeaturesTable(str(tmp_path / "features"), LineTable(str(tmp_path / "lines"), buckets=1))
    batches = [[(k, "001", month(2024, k), "10", 41, "5") for k in range(1, 9)], [(9, "001", month(2024, 9), "10", 41, "5")]]
    for batch_id, rows in enumerate(batches):
        raw = table.lines.write_batch(frame(spark, rows), batch_id)
        table.refresh(spark, table.lines.typed(raw), batch_id)
        files = {p: p.stat().st_mtime_ns for p in (tmp_path / "features" / "state").rglob("*.parquet")}
        if batch_id:
            assert len(files) == 9 and len(set(files) - set(before)) == 1
        before = files


def test_stream_goes_on_after_a_stop(spark, tmp_path):
    source, root = tmp_path / "source", str(tmp_path / "root")
    rows = made_up(3)
    for part in (rows[:90], rows[90:]):
        frame(spark, part).coalesce(1).write.mode("append").parquet(str(source))
        query, table = card_features_stream(spark, str(source), root, f"{root}/progress", buckets=2)
        query.awaitTermination()
    same(table.read(spark), typed_transactions(frame(spark, rows)))
