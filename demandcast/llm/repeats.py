"""Removal of every byte that lies in a string of 200 bytes which occurs more than once in the corpus.

A suffix array of all bytes would be many times larger than the corpus. Here only suffixes at anchors are kept: of each
200-byte window the position whose next 32 bytes have the smallest hash. Equal windows have their anchors at the same
place, so repeats only need to be sought among anchors with equal bytes. An anchor's context spans all windows that
chose it. Contexts that occur twice as a whole are repeated; of those that differ, one each is compared with the others.

That comparison sorts the suffixes that begin at the anchor and scans the lengths of their common prefixes with a
stack, which gives the tree of intervals with a common prefix. The members of an interval are then extended to the left
as far as any other one goes along: where they differ there, they are occurrences of a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import stored
from demandcast.llm.tasks import map_rows

#: Bytes of a string that may not repeat.
LENGTH = 200

#: Contexts that one task sorts together. Larger groups compare their windows by a hash over the whole cluster.
SORTED_TOGETHER = 2000

_SEED = 32
_CHUNK = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)
_BYTES = np.random.default_rng(8).integers(0, 2**64, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_ANCHOR = "group long, context long, doc long, start int, windows int, at int"


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the anchor's bytes, first window, number of windows, distance to the anchor), in text order."""
    found = []
    for base in range(0, len(data) - length + 1, _CHUNK):
        part = np.frombuffer(data, np.uint8, min(len(data) - base, _CHUNK + length - 1), base)
        hashes, width = _BYTES[part], 1
        while width < _SEED:
            hashes = hashes[:-width] * (_FACTOR + np.uint64(2 * width)) + hashes[width:]
            width *= 2
        hashes = (hashes ^ hashes >> np.uint64(29)) * _FACTOR
        least, width, wanted = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1, length - _SEED + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wanted:
            least = np.minimum(least[: width - wanted], least[wanted - width :])
        places = (least & _PLACE).astype(np.int64)
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
        at = places[firsts]
        found.append((hashes[at], firsts + base, np.diff(np.append(firsts, len(places))), at - firsts))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [_rows(doc, (text or "").encode("utf-8", "replace"), length) for doc, text in zip(*(c.to_pylist() for c in part.columns))]
                columns = [np.concatenate(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", "context", "doc", "start", "windows", "at"])

    return texts.mapInArrow(run, _ANCHOR)


def _rows(doc: int, data: bytes, length: int) -> tuple[np.ndarray, ...]:
    groups, starts, windows, at = anchors(data, length)
    ends = (starts + windows + length - 1).tolist()
    contexts = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends)), np.uint64, len(ends))
    contexts ^= at.astype(np.uint64) * _FACTOR
    small = (x.astype(np.int32) for x in (starts, windows, at))
    return groups.view(np.int64), contexts.view(np.int64), np.full(len(at), doc, np.int64), *small


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of all intervals of a suffix array whose neighbours have these common prefixes."""
    stack = [(0, 0)]
    for k, length in enumerate([*common, 0]):
        first = k
        while stack[-1][0] > length:
            top, first = stack.pop()
            yield top, first, k
        if stack[-1][0] < length:
            stack.append((length, first))


def repeated_spans(contexts: list[tuple[bytes, int]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each (context, place of the anchor) the spans that other contexts repeat around their anchors."""
    spans: list[list[tuple[int, int]]] = [[] for _ in contexts]
    right, left = [c[at:] for c, at in contexts], [c[:at][::-1] for c, at in contexts]
    order = sorted(range(len(contexts)), key=right.__getitem__)
    for after, first, last in intervals([_common(right[a], right[b]) for a, b in zip(order, order[1:])]):
        members = sorted(order[first : last + 1], key=left.__getitem__)
        before = [0, *(_common(left[a], left[b]) for a, b in zip(members, members[1:])), 0]
        for k, member in enumerate(members):
            most = max(before[k], before[k + 1])
            if most + after >= length:
                at = contexts[member][1]
                spans[member].append((at - most, at + after))
    return spans


def _compared(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated spans within groups that fit into a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, key=lambda row: row[0]):
            held = list(members)
            found = repeated_spans([(data, at) for *_, at, data in held], length)
            out = [(doc, start + a, start + b) for (_, doc, start, *_), spans in zip(held, found) for a, b in spans]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32()))], ["doc", "first", "after"])

    ordered = contexts.select("group", "doc", "start", "at", "data").repartition("group").sortWithinPartitions("group")
    return ordered.mapInArrow(run, "doc long, first int, after int")


def _hashed(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of groups of any size."""

    def make():
        def windows(row):
            data = row["data"]
            for k in range(len(data) - length + 1):
                yield xxhash.xxh3_64_intdigest(data[k : k + length], row["at"] - k) - 2**63, row["doc"], row["start"] + k

        return windows

    rows = map_rows(contexts, make, "hash long, doc long, first int")
    twice = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return rows.join(twice, "hash").select("doc", "first", (F.col("first") + length).alias("after"))


def _spans(texts: DataFrame, length: int, together: int) -> DataFrame:
    found = _anchors(texts, length)
    again = found.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    found = stored(found.join(again, "group"), "anchors")
    one = F.min(F.struct("doc", "start", "windows", "at")).alias("one")
    classes = stored(found.groupBy("group", "context").agg(F.count("*").alias("n"), one), "contexts")
    whole = found.join(classes.where("n > 1").select("group", "context"), ["group", "context"])
    whole = whole.select("doc", F.col("start").alias("first"), (F.col("start") + F.col("windows") + length - 1).alias("after"))

    sizes = classes.groupBy("group").agg(F.count("*").alias("size"), F.min("n").alias("least")).where("size > 1 and least = 1")
    differ = classes.join(sizes, "group").select("one.doc", F.struct("group", "size", "one.start", "one.windows", "one.at").alias("x"))
    differ = differ.groupBy("doc").agg(F.collect_list("x").alias("places"))

    def make():
        def contexts(row):
            data = row["text"].encode("utf-8", "replace")
            for x in row["places"]:
                yield x["group"], x["size"], row["doc"], x["start"], x["at"], data[x["start"] : x["start"] + x["windows"] + length - 1]

        return contexts

    schema = "group long, size long, doc long, start int, at int, data binary"
    contexts = stored(map_rows(texts.join(differ, "doc"), make, schema), "differing-contexts")
    small, large = contexts.where(F.col("size") <= together), contexts.where(F.col("size") > together)
    return stored(whole.union(_compared(small, length)).union(_hashed(large, length)), "spans")


def without_repeats(docs: DataFrame, length: int = LENGTH, together: int = SORTED_TOGETHER) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers, wherever in the corpus it repeats.

    Per row of ``docs``: ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the other bytes. All strings are judged on the input. A null text is an empty one. Rows that repeat
    are copies of each other, so both lose what is long enough.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    spans = _spans(texts.select("doc", "text"), length, together)
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("first", "after")).alias("spans"))

    def make():
        def cut(row):
            data, out, at, removed, runs = (row["text"] or "").encode("utf-8", "replace"), [], 0, 0, 0
            after = -1
            for first, last in sorted((s["first"], s["after"]) for s in row["spans"] or []):
                runs += first > after
                out.append(data[at : max(at, first)])
                removed += max(0, last - max(at, first))
                at, after = max(at, last), max(after, last)
            yield row["doc_id"], len(data), removed, runs, b"".join([*out, data[at:]])

        return cut

    return map_rows(texts.join(spans, "doc", "left"), make, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
