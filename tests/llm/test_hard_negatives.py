import numpy as np
from demandcast.llm import hard_negatives as mining
from pyspark.sql import functions as F

SCHEMA = "rank int, vec_id long, embedding array<float>, label int, anchor_id string"


def expected(rows, anchors):
    """All pairs compared. ``rows`` maps ids to a label and whole numbers."""
    found = set()
    for a in anchors:
        label, x = rows[a]
        ranked = sorted((-int(np.dot(x, y)), b, other) for b, (other, y) in rows.items() if b != a and len(y) == len(x))
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            found |= {(a, positive, k + 1, b, -score, -s) for k, (s, b, _) in enumerate(fits)}
    return found


def result(spark, rows, every=3):
    df = spark.createDataFrame([(0, i, v, l, "x") for i, v, l in rows], SCHEMA)
    return [tuple(r) for r in mining.hard_negatives(df, F.col("vec_id") % every == 0).collect()]


def clustered(seed, n):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, 12))
    return [(i, (centres[rng.integers(6)] + rng.normal(0, 0.25, 12)).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(n)]


def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    for name, value in {"SHARD": 150, "BLOCK": 60, "WINDOW": 16, "SEARCHES": 25}.items():
        monkeypatch.setattr(mining, name, value)
    rows = clustered(1, 400)
    copies = [(1000 + i, rows[i % 2][1], i % 3) for i in range(90)]
    other_length = [(2000 + i, [1.0, i / 9], i % 2) for i in range(12)]
    zeros = [(3000 + i, [0.0] * 12, i % 3) for i in range(8)]
    every = rows + copies + other_length + zeros
    whole = {i: (l, np.floor(np.array(v, float) * 256).astype(int)) for i, v, l in every}
    odd = [(None, [1.0] * 12, 1), (6003, None, 1), (6006, [1.0, None], 1), (6009, [float("nan")] * 12, 1), (6012, [1.0] * 12, None)]
    found = result(spark, every + odd + every[:5])
    assert len(found) == len(set(found)) and set(found) == expected(whole, [i for i in whole if i % 3 == 0])


def test_windows_out_of_reach_are_not_scored(monkeypatch):
    rows = clustered(2, 600)
    x = np.floor(np.array([v for _, v, _ in rows], float) * 256).astype(np.int64)
    units = x / np.linalg.norm(x, axis=1)[:, None]
    angles = np.arccos((units @ units[:8].T).clip(-1, 1)).astype(np.float32)

    def table(at):
        import pyarrow as pa

        return pa.table({"vec_id": np.arange(600)[at], "label": np.zeros(600, int)[at], "x": pa.array(x[at].tolist()), "angles": pa.array(angles[at].tolist())})

    monkeypatch.setattr(mining, "WINDOW", 20)
    compared = []
    plain = mining.scores
    monkeypatch.setattr(mining, "scores", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    searches, vectors = mining.Vectors(table(slice(0, 50))), mining.Vectors(table(slice(None)))
    least, most = (np.full(50, f(np.int64)) for f in (lambda t: np.iinfo(t).min, lambda t: np.iinfo(t).max))
    at, ids, found = mining.best(searches, least, most, True, vectors, 5)
    assert sum(compared) < 0.6 * 50 * 600
    for k in range(50):
        ranked = sorted((-int(x[searches.ids[k]] @ y), b) for b, y in enumerate(x) if b != searches.ids[k])[:5]
        assert [(-s, i) for s, i in zip(found[at == k], ids[at == k])] == ranked


def test_empty_table_and_no_anchors(spark):
    assert result(spark, []) == []
    assert result(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []
