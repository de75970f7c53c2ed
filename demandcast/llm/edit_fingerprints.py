"""Fingerprints whose likeness follows the edit distance of whole texts.

A reader walks over each text: at every step it writes the character it stands on, then stays or moves on by a random
bit that all texts share for that step and character. After an insertion or deletion two walks soon fall into step
again, so a small edit distance becomes a small number of steps with different characters. A fingerprint keeps the
characters at sampled steps; texts of similar length sample mostly the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import stored

#: Sampled steps, one byte each.
SAMPLES = 128

#: Steps after which the shared random bits repeat.
PERIOD = 4096

#: Bytes of text that are walked over together.
TOGETHER = 8_000_000

#: Samples that have to be equal for a comparison.
BAND = 6

LIKENESS = 0.8


def _shared_bits() -> np.ndarray:
    bits = np.random.default_rng(20).integers(0, 2, (PERIOD, 256), dtype=np.int64)
    bits[:, 0] = 0  # the end of a text is never left
    return bits


def _sampled_steps() -> np.ndarray:
    """Row k: steps at which a random value falls below all earlier ones.

    The last such step within a walk is a uniform choice among its steps, and a longer walk mostly has the same.
    """
    rng, rows = np.random.default_rng(21), np.zeros((SAMPLES, 64), np.int64)
    for k in range(1, rows.shape[1]):
        rows[:, k] = np.minimum((rows[:, k - 1] + 1) / (1 - rng.random(SAMPLES)), 2**50).astype(np.int64)
    return rows


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """The fingerprint of each text, all walked over at once. Null and empty texts have only zero bytes."""
    bits, steps = _shared_bits(), _sampled_steps()
    codes = [(np.frombuffer((t or "").encode("utf-32-le", "replace"), "<u4") % 255 + 1).astype(np.uint8) for t in texts]
    lengths = np.array([len(c) for c in codes], np.int64)
    order = np.argsort(-lengths, kind="stable")
    # the texts one after another, longest first, each ended by a zero
    line = np.zeros(int(lengths.sum()) + len(texts), np.uint8)
    at = np.zeros(len(texts), np.int64)
    end = 0
    for rank, k in enumerate(order):
        at[rank] = end
        line[end : end + lengths[k]] = codes[k]
        end += lengths[k] + 1
    walks = 2 * lengths[order]
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    wanted = np.stack([row[np.searchsorted(row, np.maximum(walks, 1)) - 1] for row in steps], 1)
    ranks, columns = np.divmod(np.argsort(wanted, axis=None, kind="stable"), SAMPLES)
    due = wanted[ranks, columns]
    done, chunk = 0, 64
    for first in range(0, int(walks.max(initial=0)), chunk):
        active = int(np.searchsorted(-walks, -first, side="left"))
        places = np.empty((chunk, active), np.int64)
        here = at[:active]
        for step in range(chunk):
            places[step] = here
            here += bits[(first + step) % PERIOD].take(line.take(here))
        until = int(np.searchsorted(due, first + chunk))
        rank, column, step = ranks[done:until], columns[done:until], due[done:until] - first
        inside = rank < active  # what is left are empty texts
        out[rank[inside], column[inside]] = line[places[step[inside], rank[inside]]]
        done = until
    found = np.empty_like(out)
    found[order] = out
    return [row.tobytes() for row in found]


def with_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Replace text columns by binary fingerprints; ``names`` maps each text column to its fingerprint's name.

    Other columns stay. Whole texts are read; a null text counts as an empty one, and rows that repeat each get theirs.
    """
    others = [c for c in df.columns if c not in names]
    df = df.select(*others, *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += sum(c.nbytes for c in batch.columns)
            if size >= TOGETHER:
                yield convert(held)
                held, size = [], 0
        if held:
            yield convert(held)

    def convert(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        texts = [t for name in names for t in table[name].to_pylist()]
        found, n = fingerprints(texts), table.num_rows
        columns = [table[c].combine_chunks() for c in others]
        columns += [pa.array(found[k * n : (k + 1) * n], pa.binary()) for k in range(len(names))]
        return pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], [*others, *names.values()])

    schema = df.select(*others, *(F.lit(b"").alias(n) for n in names.values())).schema
    return df.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of sampled steps with equal characters, from two binary fingerprints."""
    a, b = F.hex(a), F.hex(b)
    places = F.sequence(F.lit(1), F.lit(2 * SAMPLES - 1), F.lit(2))
    same = F.filter(places, lambda i: F.substr(a, i, F.lit(2)) == F.substr(b, i, F.lit(2)))
    return F.size(same) / F.lit(float(SAMPLES))


def similar(prints: DataFrame, least: float = LIKENESS) -> DataFrame:
    """Links (doc_id, like_id, likeness) among ``prints`` (doc_id, fingerprint) that are alike.

    Documents that share the samples of a band are candidates. In each band value all are compared with the smallest id;
    those unlike it go on without it, until none is left. So a document is linked with the smallest alike one of every band
    value that it isn't the first of, and a group of copies gives a link per copy, not one for any two of them. Two
    fingerprints with a likeness of 0.8 share no band with a probability of 0.002. Rows without an id are left out, and
    rows that repeat count once.
    """
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)),
        lambda i: F.struct(i.alias("band"), F.substring("fingerprint", i * BAND + 1, F.lit(BAND)).alias("value")),
    )
    rows = prints.where("doc_id is not null").select("doc_id", "fingerprint").distinct()
    left = stored(rows.select("doc_id", "fingerprint", F.inline(bands)), "bands")
    links = []
    while not links or not left.isEmpty():
        first = F.min(F.struct("doc_id", "fingerprint")).alias("first")
        firsts = left.groupBy("band", "value").agg(first, F.count("*").alias("n")).where("n > 1")
        met = left.join(firsts, ["band", "value"]).where(F.col("doc_id") > F.col("first.doc_id"))
        alike = likeness(F.col("fingerprint"), F.col("first.fingerprint")).alias("likeness")
        met = stored(met.select("doc_id", "fingerprint", "band", "value", F.col("first.doc_id").alias("like_id"), alike), "met")
        links.append(met.where(F.col("likeness") >= least).select("doc_id", "like_id", "likeness"))
        left = met.where(F.col("likeness") < least).select(left.columns)
    return reduce(DataFrame.union, links).distinct()
