import random
from itertools import combinations

import numpy as np
import xxhash
from demandcast.llm import simhash

SCHEMA = "component_id string, doc_id long, text string, print long"


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(values):
    """Smallest key reachable from each key over values that differ in at most three bits."""
    root = {key: key for key in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(values, 2):
        if (values[a] ^ values[b]).bit_count() <= 3:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {key: find(key) for key in values}


def result(spark, texts):
    docs = spark.createDataFrame([("x", i, t, 1) for i, t in texts.items()], SCHEMA)
    return {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    # texts made up for the test: chains of small edits, repeats, blanks and other scripts
    rng, texts = random.Random(5), {}
    for base in range(12):
        words = [rng.choice(["Ärger", "rice", "Wheat", "sugar", "ଚାଉଳ", "shop", "CARD", "day"]) + str(rng.randrange(40)) for _ in range(150)]
        for _ in range(12):
            texts[len(texts) * 3 + 1] = rng.choice([" ", "\t", "\n\v", "  "]).join(words)
            words[rng.randrange(150)] = "edit"
    texts |= {900: None, 901: "", 902: " \t", 903: "one", 904: "ONE", 905: "one two", 906: "one two three", 907: "a " * 70_000}
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    groups = roots(prints)
    assert 12 < len(set(groups.values())) < len(texts) - 30
    assert result(spark, texts) == {key: (prints[key], groups[key]) for key in texts}


def test_crowded_keys_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 5)
    rng = np.random.default_rng(3)
    near = [sum(1 << int(b) for b in rng.choice(40, rng.integers(1, 7), replace=False)) for _ in range(250)]
    values = {int(v): int(v) for v in {*near, *rng.integers(0, 2**63, 50).tolist(), 2**64 - 1, 2**64 - 2}}
    rows = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = [(r.low % 2**64, r.high % 2**64) for r in simhash.print_links(spark.createDataFrame(rows, "print long")).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    group = {v: {v} for v in values}
    for a, b in links:
        group[a] |= group[b]
        for v in group[a]:
            group[v] = group[a]
    assert {v: min(group[v]) for v in values} == roots(values)


def test_keys_keep_whole_blocks():
    assert len(simhash.COARSE) == 20
    for mask in simhash.COARSE:
        finer = simhash._finer(mask)
        assert all(f & mask == mask and 64 - (f % 2**64).bit_count() <= 12 for f in finer)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "q r s t u v"), (9, "a b c d")], "doc_id long, text string")
    rows = sorted(((r.doc_id, r.component_id) for r in simhash.simhash_groups(docs).collect()), key=str)
    assert rows == [(4, 4), (4, 4), (9, 4), (None, None)]
    assert simhash.simhash_groups(docs.limit(0)).collect() == []
