"""Toxicity of documents from their nearest labelled examples.

Words and their five-letter parts that tell toxic from clean examples make up the vocabulary; the parts also catch new
forms of a word. A term stands for a word or part that occurs at least so often, since one doubtful word is common in
clean documents and several are not. Documents are TF-IDF vectors over the terms, with document frequencies counted
over the whole corpus. The examples form an inverted index in blocks: for each term, its weights in the examples and the largest in each block.
A search visits blocks in the order of their upper bounds and stops when no other can hold a nearer example, so the
nearest examples are exact. They vote with their cosines as weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import stored
from demandcast.llm.tasks import map_rows

#: Labelled documents of each kind that are learned from; with more, those of the smallest id hashes are taken.
EXAMPLES_PER_LABEL = 4000

VOCABULARY = 500
PART = 5

#: Least share of the toxic examples that have a term.
SUPPORT = 0.01

#: Least occurrences that a term can ask for.
OFTEN = (1, 2, 3, 5, 8)

NEIGHBOURS = 15
BLOCK = 64

#: Vote of the share of toxic documents among all labelled ones, next to cosines of up to 1 each.
PRIOR_WEIGHT = 0.05

#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def parts(token: str) -> set[str]:
    """The word in a token between white space, and its parts of ``PART`` letters with its ends marked."""
    word = token.lower().strip(".,;:!?\"'()[]{}<>|*-_/")
    marked = f"<{word}>"
    return {marked} | {marked[i : i + PART] for i in range(len(marked) - PART + 1)} if word else set()


def frequent(counts: Counter) -> Iterator[tuple[str, int]]:
    """(word or part, least occurrences) for all terms that these counts meet."""
    return ((part, least) for part, n in counts.items() for least in OFTEN if n >= least)


class _Terms(dict):
    """Words and parts of the vocabulary in each token met so far."""

    def __init__(self, vocabulary: dict[tuple[str, int], int]):
        super().__init__()
        self._vocabulary = vocabulary
        self._parts = {part for part, _ in vocabulary}

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[token] = tuple(sorted(parts(token) & self._parts))
        return found

    def of(self, text: str | None) -> list[int]:
        """Numbers of the terms in ``text``."""
        counts = Counter(chain.from_iterable(map(self.__getitem__, (text or "").split())))
        return [self._vocabulary[t] for t in frequent(counts) if t in self._vocabulary] if counts else []


@dataclass
class Examples:
    """What scoring needs of the labelled examples; its size is bounded by the constants above."""

    vocabulary: dict[tuple[str, int], int]
    idf: np.ndarray
    vectors: list[tuple[int, int, list[int]]]
    toxic_share: float
    votes: tuple[float, float]


def _frequencies(docs: DataFrame, vocabulary: dict[tuple[str, int], int]) -> np.ndarray:
    """How many documents have each term, counted within tasks first. The last number counts all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, n = _Terms(vocabulary), np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n[terms.of(text)] += 1
                n[-1] += 1
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(n), dtype=np.int32), "n": n})

    rows = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(len(vocabulary) + 1)
    for row in rows:
        found[row.term] = row.n
    return found


def _vocabulary(examples: DataFrame, size: int) -> list[tuple[str, int]]:
    """Terms whose presence depends most on the label (chi-squared), among those at least twice as common in toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                n[toxic].update(frequent(Counter(chain.from_iterable(map(parts, (text or "").split())))))
        terms = list(n[0].keys() | n[1].keys())
        for at in range(0, len(terms), 50_000):
            some = terms[at : at + 50_000]
            part, often = [t for t, _ in some], pa.array([k for _, k in some], pa.int32())
            yield pa.RecordBatch.from_pydict({"part": part, "often": often, "clean": [n[0][t] for t in some], "toxic": [n[1][t] for t in some]})

    totals = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return []
    counts = examples.select("text", "toxic").mapInArrow(count, "part string, often int, clean long, toxic long")
    sums = counts.groupBy("part", "often").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= max(3, toxic * SUPPORT))
    p, q, n = F.col("toxic") / toxic, F.col("clean") / clean, (F.col("toxic") + F.col("clean")) / (toxic + clean)
    strength = (p - q) * (p - q) / (n * (1 - n) + 1e-9)
    best = sums.where(p > 2 * q).orderBy(strength.desc(), "part", "often").limit(size)
    return [(r.part, r.often) for r in best.select("part", "often").collect()]


def learn(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL, size: int = VOCABULARY) -> Examples:
    """Learn from the documents that ``labels`` (doc_id, toxic 0 or 1) marks.

    Null labels count as none, and a document with several labels is toxic if one says so. Without documents of both
    kinds there is no vocabulary, and every score is the share of toxic labels.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    kinds = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    chosen = kinds[0].union(kinds[1])  # at most twice per_label rows, so small enough to broadcast
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-examples")
    vocabulary = {term: k for k, term in enumerate(_vocabulary(examples, size))}
    frequency = _frequencies(docs, vocabulary)

    def make():
        terms = _Terms(vocabulary)
        return lambda row: [(row["doc_id"], row["toxic"], terms.of(row["text"]))]

    rows = map_rows(examples, make, "doc_id long, toxic int, terms array<int>").orderBy("doc_id").collect()
    sampled = Counter(r.toxic for r in rows)
    return Examples(
        vocabulary,
        np.log((1 + frequency[-1]) / (1 + frequency[:-1])),
        [(r.doc_id, r.toxic, r.terms) for r in rows if r.terms],
        totals.get(1, 0) / max(1, sum(totals.values())),
        tuple(totals.get(k, 0) / max(1, sampled[k]) for k in (0, 1)),
    )


class Index:
    """Exact search for the nearest examples by cosine."""

    def __init__(self, examples: Examples):
        self.idf = examples.idf
        # examples with the same leading term come together, which keeps the bounds of a block low
        rows = sorted((self.vector(terms), doc_id, toxic) for doc_id, toxic, terms in examples.vectors)
        self.ids = np.array([r[1] for r in rows], np.int64)
        self.toxic = np.array([r[2] for r in rows], np.int64)
        blocks = -(-len(rows) // BLOCK)
        self.weights = np.zeros((len(self.idf), blocks * BLOCK), np.float32)
        for k, (vector, _, _) in enumerate(rows):
            for term, weight in vector:
                self.weights[term, k] = weight
        self.largest = self.weights.reshape(len(self.idf), blocks, BLOCK).max(2, initial=0)

    def vector(self, terms: list[int]) -> list[tuple[int, float]]:
        """Unit TF-IDF vector, heaviest term first."""
        weights = {t: float(self.idf[t]) for t in terms}
        norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return sorted(((t, w / norm) for t, w in weights.items()), key=lambda x: (-x[1], x[0]))

    def nearest(self, terms: list[int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(positions, cosines) of the ``k`` nearest examples, of those that share a term."""
        found = self.vector(terms)
        rows, query = np.array([t for t, _ in found], int), np.array([w for _, w in found], np.float32)
        bounds = query @ self.largest[rows]
        at, cosines = np.zeros(0, int), np.zeros(0, np.float32)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(at) == k and bounds[block] < cosines[-1]:
                break
            here = np.arange(block * BLOCK, (block + 1) * BLOCK)
            at = np.concatenate([at, here])
            cosines = np.concatenate([cosines, query @ self.weights[rows, here[0] : here[-1] + 1]])
            best = np.lexsort((at, -cosines))[:k]
            at, cosines = at[best], cosines[best]
        return at[cosines > 0], cosines[cosines > 0]


def score(docs: DataFrame, examples: Examples) -> DataFrame:
    """Score each row of ``docs`` from 0 to 1: the higher, the likelier toxic.

    ``evidence`` has the words and parts that weigh most, ``<`` and ``>`` marking ends of words, and ``neighbours``
    the ids of the nearest examples. Null and empty texts, like others without such terms, get half
    the share of toxic labels. Rows that repeat each get their result.
    """
    names = list(examples.vocabulary)

    def make():
        terms, index = _Terms(examples.vocabulary), Index(examples)
        weight = np.array(examples.votes)

        def rate(row):
            found = terms.of(row["text"])
            if not found:
                return [(row["doc_id"], blank, [], [])]
            at, cosines = index.nearest(found)
            votes = cosines * weight[index.toxic[at]]
            prior = PRIOR_WEIGHT * examples.toxic_share
            value = float((votes[index.toxic[at] == 1].sum() + prior) / (votes.sum() + PRIOR_WEIGHT))
            evidence = list(dict.fromkeys(names[t][0] for t, _ in index.vector(found)))[:10]
            return [(row["doc_id"], min(value, 1.0), evidence, index.ids[at].tolist())]

        return rate

    blank = examples.toxic_share * 0.5 if examples.vocabulary else examples.toxic_share
    schema = "doc_id long, score double, evidence array<string>, neighbours array<long>"
    return map_rows(docs.select("doc_id", "text"), make, schema)
