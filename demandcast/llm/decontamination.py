"""Benchmark items that leaked into training documents.

The items form a BM25 index. Documents are read in overlapping passages long enough to hold any item whole, and each
passage is a query. Weights are shares of what an item scores against itself, so one threshold serves all items.
Items come in blocks with the largest weight of each term; only blocks that could reach the threshold are scored.
What is retrieved counts as leaked if the passage repeats most of the item, and of both its question and its answer.
Words are compared side by side wherever a run of them agrees, so a changed word counts as one and not as a broken run.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tasks import map_rows

#: Least share of an item's score against itself.
RETRIEVED = 0.5

#: Least share of the item's words that the passage repeats, and least share of its question and of its answer.
REPEATED = 0.8
HALF_REPEATED = 0.5

#: Words in a row that have to agree before those around them are compared.
RUN = 5

#: Items of one index; more of them are searched for in several passes over the documents.
INDEX_ITEMS = 2000
BLOCK = 16

_K1, _B = 1.2, 0.75
_EDGE = re.compile(r"^\W+|\W+$")

#: Distinct tokens a worker remembers before it starts afresh.
REMEMBERED_TOKENS = 500_000


def word(token: str) -> str:
    """A token between white space in small letters, without what surrounds its letters and digits."""
    return _EDGE.sub("", token.lower())


def words_of(text: str | None) -> list[str]:
    return [w for w in map(word, (text or "").split()) if w]


class Passage:
    """Words of a document that items are compared with."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        self._places: dict[int, dict[tuple[str, ...], list[int]]] = {}

    def _places_of(self, length: int) -> dict[tuple[str, ...], list[int]]:
        if length not in self._places:
            found = self._places[length] = defaultdict(list)
            for k in range(len(self.words) - length + 1):
                found[tuple(self.words[k : k + length])].append(k)
        return self._places[length]

    def repeats(self, item: Sequence[str]) -> list[bool]:
        """For each word of ``item`` whether it stands here at its distance from a run of ``RUN`` words that agree.

        An item with fewer words has one run, the whole.
        """
        length = min(RUN, len(item))
        places = self._places_of(length)
        shifts = {at - k for k in range(len(item) - length + 1) for at in places.get(tuple(item[k : k + length]), ())}
        found = [False] * len(item)
        for shift in shifts:
            for k in range(max(0, -shift), min(len(item), len(self.words) - shift)):
                if item[k] == self.words[k + shift]:
                    found[k] = True
        return found


class _Numbers(dict):
    """Number of the term in each token met so far: -1 if no item has it, -2 if the token holds no word."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self._terms = terms

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        found = word(token)
        number = self[token] = self._terms.get(found, -1) if found else -2
        return number


class Index:
    """Block-max index of (item id, text)."""

    def __init__(self, items: list[tuple[int, str]]):
        words = [words_of(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.words = words
        self.passage = 2 * max(map(len, words))
        found = Counter(t for w in words for t in set(w))
        self.terms = {t: k for k, t in enumerate(found)}
        mean = sum(map(len, words)) / len(words)
        postings: list[list[tuple[int, float]]] = [[] for _ in found]
        for item, w in enumerate(words):
            scores = {
                t: math.log(1 + (len(items) - found[t] + 0.5) / (found[t] + 0.5)) * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(w) / mean))
                for t, n in Counter(w).items()
            }
            whole = sum(scores.values())
            for t, score in scores.items():
                postings[self.terms[t]].append((item, score / whole))
        self.items = [np.array([i for i, _ in p]) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        self.largest = np.zeros((len(found), -(-len(items) // BLOCK)), np.float32)
        for largest, numbers, weights in zip(self.largest, self.items, self.weights):
            np.maximum.at(largest, numbers // BLOCK, weights)
        self.numbers = _Numbers(self.terms)

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """(item number, score) of every item that scores at least ``RETRIEVED`` for distinct ``terms``."""
        live = self.largest[terms].sum(0) >= RETRIEVED - 1e-4
        if not live.any():
            return []
        terms = terms.tolist()
        numbers, weights = np.concatenate([self.items[t] for t in terms]), np.concatenate([self.weights[t] for t in terms])
        wanted = live[numbers // BLOCK]
        scores = np.bincount(numbers[wanted], weights[wanted])
        return [(int(k), float(scores[k])) for k in np.flatnonzero(scores >= RETRIEVED - 1e-9)]

    def _retrieved(self, known: np.ndarray, first: int, after: int) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        """(first word, items found) of the passages ``first`` to ``after``, which begin half a passage apart.

        A passage can't score more than a stretch that holds it, so stretches are halved only while they find items.
        """
        step = self.passage // 2
        terms = np.unique(known[first * step : (after + 1) * step])
        found = self.search(terms[terms >= 0])
        if found and after - first == 1:
            yield first * step, found
        elif found:
            middle = (first + after) // 2
            yield from self._retrieved(known, first, middle)
            yield from self._retrieved(known, middle, after)

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Score, repeated share of the question and of the answer for each item number that leaked into ``text``."""
        known = np.array(list(map(self.numbers.__getitem__, (text or "").split())), np.int64)
        known = known[known != -2]
        found: dict[int, tuple[float, float, float]] = {}
        words: list[str] = []
        for at, hits in self._retrieved(known, 0, max(1, -(-len(known) // (self.passage // 2)) - 1)):
            words = words or words_of(text)
            passage = Passage(words[at : at + self.passage])
            for item, score in hits:
                repeated = passage.repeats(self.words[item])
                # a text doesn't say where its answer begins, so its first half is taken as the question
                middle = (len(repeated) + 1) // 2
                question, answer = (sum(half) / len(half) for half in (repeated[:middle], repeated[middle:] or repeated))
                if sum(repeated) >= REPEATED * len(repeated) and min(question, answer) >= HALF_REPEATED:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        return found


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def make():
        index = Index(items)

        def leaks(row):
            for item, values in index.leaks(row["text"]).items():
                yield row["doc_id"], index.ids[item], *values

        return leaks

    schema = "doc_id long, item_id long, score double, question_share double, answer_share double"
    return map_rows(docs.select("doc_id", "text"), make, schema)


def leaked_items(docs: DataFrame, benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row per row of ``docs`` and item (``item_id``, ``text``) that it repeats.

    ``score`` is the item's BM25 score as a share of the one it has against itself; ``question_share`` and
    ``answer_share`` tell how much of it the best passage repeats. Null texts and those without words match nothing,
    on either side; items that repeat, with their ids, count once.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text")
    held, found = [], []
    for row in items.toLocalIterator():
        if words_of(row.text):
            held.append((row.item_id, row.text))
        if len(held) == index_items:
            found.append(_search(docs, held))
            held = []
    if held or not found:
        found.append(_search(docs, held) if held else _search(docs.limit(0), [(0, "none")]))
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item. Rows without an id can't be named, so they stay."""
    leaked = leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
