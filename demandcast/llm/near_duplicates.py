"""Near-duplicate documents by MinHash over word shingles.

Texts with equal shingle sets form a class, and only the smallest id of a class goes on. Those are put into buckets
by bands of their signatures. In each bucket one document is the centre that the others are compared with, first by
signature, then on the full sets. A second round takes as centre the document that was like most of those it met, which
in a group of edited copies is the original. Components are made of the links found.

Documents in buckets that then still hold several components are searched in full: similar sets share one of their
rarest shingles, so all documents of different components that do are compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import components
from demandcast.llm.storage import stored
from demandcast.llm.tasks import map_rows

SHINGLE_WORDS = 5

#: Least similarity in percent.
SIMILARITY = 80

#: Two sets with similarity 0.8 share none of 32 bands of 4 minima with a probability of 5e-8.
BANDS, ROWS = 32, 4

#: Least share of equal minima; sets with similarity 0.8 fall below it with a probability of about 1e-8.
SIGNATURE_SHARE = 0.6

#: Comparisons with one centre per bucket before the full search.
ROUNDS = 2

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**64, (BANDS * ROWS, 1), np.uint64) | np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**64, (BANDS * ROWS, 1), np.uint64)
_PLACES = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, without regard to the case of A-Z.

    A text with fewer words has one run, the whole; a text without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), 1)][: len(found)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    n = len(hashes) - words + 1
    runs = sum(hashes[k : k + n] * _PLACES[k] for k in range(words))
    return np.unique(runs ^ runs >> np.uint64(32))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set that isn't empty."""
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint64)
    for at in range(0, len(hashes), 1024):
        values = (hashes[at : at + 1024] * _FACTORS + _TERMS) >> np.uint64(32)
        np.minimum(least, values.min(1), out=least)
    return least


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size of each row's shingle set, a digest that only equal sets share, a hash of each band and the last byte of
    each minimum."""

    def make():
        def sketch(row):
            found = shingles(row["text"], words)
            if not len(found):
                return [(row["doc_id"], 0, None, None, None)]
            minima = signature(found)
            keys = [xxhash.xxh64_intdigest(b, k) - 2**63 for k, b in enumerate(minima.astype("<u4").reshape(BANDS, ROWS))]
            return [(row["doc_id"], len(found), xxhash.xxh3_128_digest(found), keys, minima.astype(np.int8).tolist())]

        return sketch

    return map_rows(docs, make, "doc_id long, n_shingles long, class binary, bands array<long>, minima array<tinyint>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def make():
        return lambda row: [(row["doc_id"], shingles(row["text"], words).view(np.int64).tolist())]

    return map_rows(docs, make, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``pairs`` of node and centre that are similar: by signature first, and those that pass by their full sets."""
    one, other = classes.select("node", "minima"), classes.select(F.col("node").alias("centre"), F.col("minima").alias("other_minima"))
    equal = F.size(F.filter(F.zip_with("minima", "other_minima", lambda a, b: a == b), lambda x: x))
    likely = pairs.join(one, "node").join(other, "centre").where(equal >= SIGNATURE_SHARE * BANDS * ROWS)
    likely = stored(likely.select(pairs.columns), "likely-pairs")

    common = F.size(F.array_intersect("shingles", "other_shingles"))
    joined = likely.join(sets, "node").join(sets.toDF("centre", "other_shingles"), "centre")
    whole = F.size("shingles") + F.size("other_shingles") - F.col("common")
    return joined.withColumn("common", common).where(100 * F.col("common") >= similarity * whole).select(pairs.columns)


def _candidates(nodes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """All pairs of ``nodes`` (node, n, root) with different roots whose sets can be similar.

    Let all shingles be ordered from rare to common. If two sets are similar, one of the first shingles of the smaller
    set is among the first of the other; how many count as first follows from the least number of common ones. Within
    the largest component that has a shingle nothing is compared, so a large group costs no more than its size.
    """
    each = nodes.join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    often = stored(each.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1"), "shared-shingles")
    # shingles of one set only come first in the order, and can't be shared
    rows = each.join(often, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    rows = rows.join(nodes, "node").withColumn("own", F.col("n") - F.size("shared"))
    first = F.floor((100 - similarity) * F.col("n") / 100).cast("int") + 1
    rows = rows.select("node", "root", "n", "own", F.posexplode(F.slice("shared", 1, F.greatest(first - F.col("own"), F.lit(0)))).alias("at", "x"))
    early = F.col("own") + F.col("at") <= F.floor((100 - similarity) * F.col("n") / (100 + similarity))
    rows = stored(rows.select(F.col("x.shingle").alias("shingle"), "node", "root", "n", early.alias("early")), "rare-shingles")

    groups = rows.groupBy("shingle", "root").agg(F.count("*").alias("members"), F.max("early").alias("early"))
    groups = groups.groupBy("shingle").agg(F.max(F.struct("members", "root"))["root"].alias("main"), F.count("*").alias("roots"), F.max("early").alias("any_early"))
    rows = rows.join(groups.where("roots > 1 and any_early").select("shingle", "main"), "shingle")
    other = rows.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "n", "early")))
    pairs = rows.where("root <> main").join(other, "shingle").where("root <> other_root and (other_root = main or node < other_node)")
    pairs = pairs.where(F.when(F.col("n") <= F.col("other_n"), F.col("early")).otherwise(F.col("other_early")))
    pairs = pairs.where(100 * F.least("n", "other_n") >= similarity * F.greatest("n", "other_n"))
    return pairs.select("node", F.col("other_node").alias("centre")).distinct()


def _several_roots():
    return (F.min("root") < F.max("root")).alias("several")


def _ends(pairs: DataFrame) -> DataFrame:
    """Each document of each pair."""
    return pairs.select("node").union(pairs.select("centre"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity`` percent.

    Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is its own). Documents without words are linked with nothing. Rows without an id are kept
    and have no component. Rows that repeat an id count as one document.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(_sketches(docs, words), "sketches")
    named = sketches.where("doc_id is not null and class is not null")
    of_first = F.min_by(F.struct("bands", "minima"), "doc_id").alias("first")
    classes = named.groupBy("class").agg(F.min("doc_id").alias("node"), of_first, F.first("n_shingles").alias("n"))
    classes = stored(classes.select("class", "node", "n", "first.*"), "classes")
    bands = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    members = stored(bands.join(shared, "bucket").withColumn("root", F.col("node")), "buckets")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(_sets(docs.join(wanted, "doc_id"), words).dropDuplicates(["node", "shingles"]), "shingles")

    # at first each bucket's centre is a random member, by one of four orders of all documents
    links, ranked = [], members.withColumn("rank", F.xxhash64("node", F.pmod("bucket", F.lit(4))).cast("double"))
    for _ in range(ROUNDS):
        centre = F.max(F.struct("rank", "node", "n", "root")).alias("c")
        centres = ranked.groupBy("bucket").agg(centre, _several_roots()).where("several").select("bucket", "c")
        met = members.join(centres, "bucket").where("root <> c.root")
        # sets whose sizes differ too much can't be similar
        met = met.where(100 * F.least("n", "c.n") >= similarity * F.greatest("n", "c.n"))
        pairs = stored(met.select("node", F.col("c.node").alias("centre"), "root", F.col("c.root").alias("centre_root")).distinct(), "pairs")
        found = stored(_confirmed(pairs, classes, sets, similarity), "confirmed")
        links.append(found.select("node", "centre"))
        merged = components(found.select("root", "centre_root")).toDF("root", "new_root")
        members = members.join(merged, "root", "left").withColumn("root", F.coalesce("new_root", "root")).drop("new_root")
        members = stored(members, "members")
        alike = _ends(found).select("node", F.lit(1).alias("alike")).union(_ends(pairs).select("node", F.lit(0)))
        share = alike.groupBy("node").agg((F.sum("alike") / F.count("*")).alias("rank"))
        ranked = members.join(share, "node", "left").fillna(0, ["rank"])

    unsettled = members.groupBy("bucket").agg(_several_roots()).where("several").select("bucket")
    unsettled = stored(members.join(unsettled, "bucket").select("node", "n", "root").distinct(), "unsettled")
    links.append(stored(_confirmed(_candidates(unsettled, sets, similarity), classes, sets, similarity), "confirmed"))
    joined = components(reduce(DataFrame.union, links))
    classes = classes.join(joined, "node", "left").select("class", F.coalesce("root", "node").alias("node"))
    rows = sketches.join(classes, "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id"))
    rows = rows.select("doc_id", "n_shingles", component.alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
