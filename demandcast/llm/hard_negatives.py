"""Hard negatives: for an anchor and each of its nearest vectors of the same label, the nearest of other labels.

Every vector stores its angles to a few reference directions. By the triangle inequality two vectors lie at least as far
apart as their angles to a reference differ, and at most as far as these add up to. With the vectors' lengths this bounds
the scores of an anchor with a whole window of similar vectors. Only windows whose bounds overlap the wanted scores are
scored, in whole numbers. All anchors meet all vectors in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.storage import stored
from demandcast.llm.whitening import matrix, whole_steps

POSITIVES, NEGATIVES = 5, 10

#: Least and greatest score of a negative, in percent of the positive's score.
HARDNESS = (30, 90)

#: Reference directions, and the vectors from which they are chosen.
REFERENCES, SAMPLE = 16, 2000

#: Vectors and searches that meet in one group, on average.
SHARD, BLOCK = 32_768, 8192

#: Vectors in a window, and searches that are compared with it at once.
WINDOW, SEARCHES = 256, 4096

#: More than the rounding errors of a stored angle, in radians.
SLACK = 1e-5

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def references(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Directions that lie far apart, for each length of vectors in a sample that depends on ids only."""
    by_length: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").collect():
        if any(row.x):
            by_length.setdefault(len(row.x), []).append(row.x)
    found = {}
    for length, sample in by_length.items():
        units = np.array(sample, float)
        units /= np.linalg.norm(units, axis=1)[:, None]
        chosen, nearest = [0], units @ units[0]
        while len(chosen) < min(REFERENCES, len(units)):
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, units @ units[chosen[-1]])
        found[length] = units[chosen]
    return found


def with_angles(vectors: DataFrame, directions: dict[int, np.ndarray]) -> DataFrame:
    """Add the column ``angles`` to the reference directions of a vector's length."""

    def run(batches):
        for batch in batches:
            angles = []
            for x in batch.column("x"):
                x = x.values.to_numpy().astype(float)
                cosines = directions.get(len(x), np.zeros((0, len(x)))) @ x / (np.linalg.norm(x) or 1)
                angles.append(np.arccos(cosines.clip(-1, 1)).astype(np.float32))
            yield batch.append_column("angles", pa.array(angles, pa.list_(pa.float32())))

    return vectors.mapInArrow(run, "vec_id long, label long, x array<long>, anchor boolean, angles array<float>")


class Vectors:
    """The vectors of a table as arrays, in an order that puts alike ones side by side."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        x, angles = (matrix(table.column(c).combine_chunks()) for c in ("x", "angles"))
        ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        near = angles.argmin(1) if angles.shape[1] else np.zeros(len(ids), int)
        least = angles.min(1, initial=np.pi)
        order = np.lexsort((ids, least, near, labels))
        self.order = order
        self.x, self.angles, self.ids, self.labels = x[order], angles[order].astype(float), ids[order], labels[order]
        self.norms = np.linalg.norm(self.x.astype(float), axis=1)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit into a long."""
    if a.shape[1] * float(abs(a).max(initial=0)) * float(abs(b).max(initial=0)) < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def bounds(searches: Vectors, vectors: Vectors, window: slice) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each search can have with the vectors of a window."""
    angles, inside, lengths = searches.angles, vectors.angles[window], vectors.norms[window]
    low, high = inside.min(0), inside.max(0)
    least = np.maximum(angles - high, low - angles).max(1, initial=0)
    most = np.minimum(angles + high, 2 * np.pi - angles - low).min(1, initial=np.pi)
    top, bottom = np.cos(np.maximum(least - SLACK, 0)), np.cos(np.minimum(most + SLACK, np.pi))
    upper = searches.norms * top * np.where(top > 0, lengths.max(), lengths.min())
    lower = searches.norms * bottom * np.where(bottom < 0, lengths.max(), lengths.min())
    return lower - 1 - abs(lower) * 1e-9, upper + 1 + abs(upper) * 1e-9


def best(searches: Vectors, low: np.ndarray, high: np.ndarray, same: bool, vectors: Vectors, count: int):
    """The ``count`` vectors with the greatest scores from ``low`` to ``high``, for each search.

    Wanted are other vectors of the ``same`` label, or those of other labels. Ties go to smaller ids. Returns arrays of
    searches, ids and scores.
    """
    search, ids, found = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, np.int64)
    worst, worst_id = low.copy(), np.full(len(low), np.iinfo(np.int64).max)
    own, labels = searches.ids, searches.labels
    for start in range(0, len(vectors.ids), WINDOW):
        window = slice(start, start + WINDOW)
        first, last = vectors.labels[window][[0, -1]]
        lower, upper = bounds(searches, vectors, window)
        fits = (first <= labels) & (labels <= last) if same else (first != last) | (labels != first)
        left = np.flatnonzero(fits & (upper >= worst) & (lower <= high))
        if not len(left):
            continue
        _, once, place = np.unique(own[left], return_index=True, return_inverse=True)
        s = scores(searches.x[left[once]], vectors.x[window])[place]
        i, j = np.nonzero((s >= worst[left, None]) & (s <= high[left, None]))
        s, i, new, label = s[i, j], left[i], vectors.ids[window][j], vectors.labels[window][j]
        keep = ((label == labels[i]) == same) & (new != own[i]) & ((s > worst[i]) | (new < worst_id[i]))
        search, ids, found = (np.concatenate(p) for p in ((search, i[keep]), (ids, new[keep]), (found, s[keep])))
        order = np.lexsort((ids, -found, search))
        rank = np.arange(len(order)) - np.searchsorted(search[order], search[order])
        order, rank = order[rank < count], rank[rank < count]
        search, ids, found = search[order], ids[order], found[order]
        last_ones = rank == count - 1
        worst[search[last_ones]], worst_id[search[last_ones]] = found[last_ones], ids[last_ones]
    return search, ids, found


def _search(vectors: DataFrame, searches: DataFrame, same: bool, count: int) -> DataFrame:
    """The ``count`` best vectors for every search, which is an anchor alone or one with one of its positives."""

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for start in range(0, len(right) if len(left) else 0, SEARCHES):
            rows = right.slice(start, SEARCHES)
            one = Vectors(rows)
            positive = rows.column("positive_score").to_numpy()[one.order]
            low, high = -(-positive * HARDNESS[0] // 100), positive * HARDNESS[1] // 100
            if same:
                low, high = np.full(len(rows), np.iinfo(np.int64).min), np.full(len(rows), np.iinfo(np.int64).max)
            at, ids, found = best(one, low, high, same, Vectors(left), count)
            named = rows.select(["vec_id", "positive_id", "positive_score"]).take(one.order[at])
            parts.append(pa.Table.from_arrays([*named.columns, pa.array(ids), pa.array(found)], names))
        return pa.concat_tables(parts) if parts else pa.Table.from_pydict({name: pa.array([], pa.int64()) for name in names})

    names = [part.split()[0] for part in FOUND.split(", ")]
    n, m, cores = vectors.count(), searches.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards, blocks = max(1, -(-n // SHARD), min(cores, n // 4096)), max(1, -(-m // BLOCK))
    keys, part = ["length", "shard", "block"], F.xxhash64("vec_id")

    def dealt(rows: DataFrame, shard: Column, block: Column):
        # both sides come from one table, and grouping them together needs columns of their own
        rows = rows.select(*(F.col(c).alias(c) for c in rows.columns), F.size("x").alias("length"), shard.alias("shard"))
        rows = rows.withColumn("block", block)
        return rows.repartition(2 * shards * blocks, *keys).groupBy(*keys)

    every = [F.explode(F.sequence(F.lit(0), F.lit(k - 1))) for k in (shards, blocks)]
    one = dealt(vectors, F.pmod(part, F.lit(shards)).cast("int"), every[1])
    other = dealt(searches, every[0], F.pmod(part, F.lit(blocks)).cast("int"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = one.cogroup(other).applyInArrow(find, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The hardest negatives for all rows that meet the condition ``anchors``.

    Entries count in whole steps of 1/256, rounded down; the score of two vectors is their inner product. An anchor's
    positives are the 5 best other rows of its label. For each of them the 10 best rows of other labels are returned
    whose score is 30 to 90 percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to smaller ids.

    Rows without id, label or vector, or with an entry that is null or not finite, take no part. Vectors meet only
    vectors of their own length. Of rows that repeat an id, the one with the smallest label and vector counts.
    """
    whole = F.struct(F.col(label).cast("long").alias("label"), whole_steps(F.col(vector)).alias("x"), anchors.alias("anchor"))
    rows = embeddings.select(F.col(key).alias("vec_id"), whole.alias("row")).where("vec_id is not null and row.label is not null and row.x is not null")
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")
    rows = stored(with_angles(rows, references(rows)), "vector-angles")
    vectors, chosen = rows.drop("anchor"), rows.where("anchor").drop("anchor")
    alone = chosen.withColumns({"positive_id": F.lit(None).cast("long"), "positive_score": F.lit(0).cast("long")})
    positives = _search(vectors, alone, True, POSITIVES)
    positives = stored(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    pairs = chosen.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _search(vectors, pairs, False, NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
