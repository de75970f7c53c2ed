"""Near-duplicate documents by SimHash, with links of at most three differing bits found by equal blocks of bits.

Cut 64 bits into six blocks: two fingerprints that differ in three bits agree on at least three whole blocks. So each
fingerprint is filed under all 20 choices of three blocks, and only fingerprints under one key are compared. A key that
gathers too many of them is cut again: its other 31 to 33 bits form blocks of four, of which all but three agree. Under
such a finer key there are at most 4096 different fingerprints, so every group fits into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import components
from demandcast.llm.storage import stored
from demandcast.llm.tasks import map_rows

SHINGLE_WORDS = 3
SEED = 42

#: Most differing bits of a link.
DISTANCE = 3

#: Lowest bit and end of each block.
BLOCKS = [(0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64)]

#: Bits per block of a key that is cut again.
FINE_BITS = 4

#: Most fingerprints under one key that are compared with each other at once.
GROUP = 4096

#: The fingerprints of a key are spread over this many tasks before they are grouped.
SALTS = 16

LINK = [("low", pa.int64()), ("high", pa.int64())]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority of that bit over the hashes of all runs of ``words`` words, repeats included.

    Case of A-Z doesn't count. A text with fewer words has one run, the whole; a text without words has 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    whole, last = b" ".join(found), (ends[min(words, len(found)) - 1 :] - 1).tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(last), 65536):
        runs = zip(starts[at : at + 65536], last[at : at + 65536])
        hashes = np.fromiter((xxhash.xxh64_intdigest(whole[a:b], SEED) for a, b in runs), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(last), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, print) with the fingerprint as a signed number."""

    def make():
        return lambda row: [(row["doc_id"], int(np.uint64(fingerprint(row["text"], words)).astype(np.int64)))]

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, print long")


def _mask(blocks) -> int:
    """The bits of some blocks, as a signed number."""
    bits = sum((1 << end) - (1 << low) for low, end in blocks)
    return bits - (1 << 64) if bits >> 63 else bits


COARSE = [_mask(kept) for kept in combinations(BLOCKS, len(BLOCKS) - DISTANCE)]


def _finer(mask: int) -> list[int]:
    """Masks that keep the bits of ``mask`` and all but three blocks of the other bits."""
    free = [(bit, bit + 1) for bit in range(64) if not mask >> bit & 1]
    blocks = [free[at : at + FINE_BITS] for at in range(0, len(free), FINE_BITS)]
    return [mask | _mask(sum(kept, [])) for kept in combinations(blocks, len(blocks) - DISTANCE)]


def _keys(masks: list[int]) -> Column:
    """One key for each mask: its number and the bits of the fingerprint that it keeps."""
    return F.explode(F.array(*(F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks))))


def linked(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that hold together what is linked in one group of fingerprints, at most one for each of them."""
    left = prints
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(left ^ reached[0]) <= DISTANCE
            yield from ((int(reached[0]), int(other)) for other in left[near])
            reached, left = np.concatenate([reached[1:], left[near]]), left[~near]


def _links(groups: DataFrame) -> DataFrame:
    """Links within each row's list of fingerprints, ``prints``."""

    def run(batches):
        for batch in batches:
            pairs = [pair for group in batch.column("prints") for pair in linked(group.values.to_numpy())]
            yield pa.RecordBatch.from_pydict({"low": [a for a, _ in pairs], "high": [b for _, b in pairs]}, pa.schema(LINK))

    return groups.select("prints").mapInArrow(run, "low long, high long")


def print_links(prints: DataFrame) -> DataFrame:
    """Links (low, high) among distinct fingerprints, enough to connect all that differ in at most three bits."""
    filed = prints.select("print", _keys(COARSE).alias("key"))
    sizes = filed.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("low"), F.max("print").alias("high"))
    sizes = stored(sizes.where("n > 1"), "fingerprint-keys")
    pairs = sizes.where("n = 2").where(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= DISTANCE)

    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salted = filed.withColumn("salt", F.pmod(F.hash("print"), F.lit(SALTS)))
    shared = stored(salted.join(sizes.where("n > 2").select("key", "n", salts), ["key", "salt"]), "fingerprint-groups")
    lists = F.collect_list("print").alias("prints")
    found = [pairs.select("low", "high"), _links(shared.where(F.col("n") <= GROUP).groupBy("key").agg(lists))]
    crowded = shared.where(F.col("n") > GROUP).select("print", "key.mask")
    for mask in [row.mask for row in crowded.select("mask").distinct().collect()]:
        finer = crowded.where(F.col("mask") == mask).select("print", _keys(_finer(COARSE[mask])).alias("key"))
        found.append(_links(finer.groupBy("key").agg(lists).where(F.size("prints") > 1)))
    return reduce(DataFrame.union, found)


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits, directly or through others.

    Per row of ``docs``: ``doc_id``, ``fingerprint`` (a signed number) and ``component_id``, the smallest id in its
    group. Texts without words, also null ones, have fingerprint 0 and are linked like any other. Rows without an id
    belong to no group. Rows that repeat an id are each judged by their own text.
    """
    prints = stored(_fingerprints(docs, words), "fingerprints")
    first = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first"))
    first = stored(first, "distinct-fingerprints")
    joined = components(print_links(first.select("print"))).toDF("print", "root")
    rooted = first.join(joined, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    groups = stored(groups.select("print", "component_id"), "fingerprint-components")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(groups, "print", "left").select("doc_id", F.col("print").alias("fingerprint"), component)
