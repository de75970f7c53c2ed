import os
import random
from itertools import combinations

from demandcast.llm.components import components
from demandcast.llm.near_duplicates import near_duplicates

SCHEMA = "kept string, doc_id long, text string, node long"


def word_sets(texts, k):
    found = {}
    for key, text in texts.items():
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        runs = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}
        found[key] = runs or ({tuple(words)} if words else set())
    return found


def expected(texts, k):
    """Components over all pairs that are similar."""
    sets = word_sets(texts, k)
    root = {key: key for key in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) >= 0.8 * max(len(sets[a]), len(sets[b])):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in texts}


def result(spark, texts, k):
    docs = spark.createDataFrame([("x", i, t, 1) for i, t in texts.items()], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=k).collect()}


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100 + i, 100) for i in range(1, 30)] + [(5, 7), (7, 5), (3, 3), (None, 1)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = dict.fromkeys(range(10, 41), 10) | dict.fromkeys(range(100, 130), 100) | {5: 5, 7: 5}
    assert found == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (60, 200, 400)]
    texts = {1000: None, 1001: "", 1002: "Two words", 1003: "two  WORDS", 1004: " \t\n", 1005: "three words here"}
    for i in range(150):  # copies with more and more words changed, so that some links lie just above the threshold
        words = list(base[i % 3])
        for _ in range(rng.randrange(len(words) // 12)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        texts[(i * 37) % 150] = " ".join(words)
    assert result(spark, texts, 4) == expected(texts, 4)


def test_pairs_among_many_documents_with_long_boilerplate_are_linked(spark):
    """Any two texts have a similarity of 0.77, which is too little, and only those of a pair have more than 0.8."""
    rng = random.Random(6)
    boilerplate = [f"b{k}" for k in range(203)]

    def own(n):
        return [f"n{rng.randrange(10**9)}" for _ in range(n)]

    texts = {}
    for i in range(0, 600, 2):
        common = own(5) if i < 80 else None
        for k in (i, i + 1):
            texts[k] = " ".join(boilerplate + (common + own(25) if common else own(30)))
    want = expected(texts, 4)
    assert sum(k != root for k, (_, root) in want.items()) == 40
    assert result(spark, texts, 4) == want


def test_given_documents_equal_a_comparison_of_all_pairs(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=5).collect()}
    assert found == expected(texts, 5)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([("x", k, "the same few words", 1) for k in (2, 2, None, 3)], SCHEMA)
    found = sorted(tuple(r)[::2] + (r.kept,) for r in near_duplicates(docs).fillna(-1).collect())
    assert found == [(-1, -1, True), (2, 2, True), (2, 2, True), (3, 2, False)]
    assert near_duplicates(docs.limit(0)).count() == 0
