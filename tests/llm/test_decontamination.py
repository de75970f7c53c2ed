import random

import numpy as np

from demandcast.llm import decontamination as dc

DOCS = "item_id string, doc_id long, text string"
ITEMS = "item_id long, text string, doc_id int"


def words(rng, n):
    """Made-up text: common short words among rare long ones."""
    return [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else f"term{rng.randrange(3000)}" for _ in range(n)]


def test_search_equals_scoring_every_item():
    rng = random.Random(1)
    items = [(i, " ".join(words(rng, rng.randrange(5, 60)))) for i in range(150)]
    index = dc.Index(items)
    for i in range(0, 150, 7):
        query = dc.words_of(items[i][1])[:40] + words(rng, 30)
        terms = np.unique([index.terms[w] for w in query if w in index.terms])
        scores = np.zeros(len(items))
        for t in terms:
            scores[index.items[t]] += index.weights[t]
        want = {int(k) for k in np.flatnonzero(scores >= dc.RETRIEVED)}
        assert {k for k, _ in index.search(terms)} == want and i in want


def test_items_with_one_word_changed_are_found():
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([12, 20, 39, 60])]
    index = dc.Index(items)
    for i, text in items:
        for k in range(len(text.split())):
            edited = text.split()
            edited[k] = "changed"
            assert index.leaks(" ".join(words(rng, 50) + edited + words(rng, 50))).keys() == {i}, (i, k)


def test_leaked_items_are_found_and_others_are_not(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([3, 8, 20, 35, 60, 60])]
    rows = [("x", 100 + i, " ".join(words(rng, 400))) for i in range(20)]
    rows += [("x", i, " ".join(words(rng, 37 * i)) + "\n" + text.upper() + ". " + " ".join(words(rng, 300))) for i, text in items]
    half = items[4][1].split()[:30]
    rows += [("x", 200, " ".join(words(rng, 50) + half + words(rng, 50))), ("x", 201, None), ("x", 202, ""), ("x", None, items[3][1])]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in [*items, (9, None), (10, " ?"), items[0]]], ITEMS)
    docs = spark.createDataFrame(rows, DOCS)
    for size in (5000, 2):
        found = [(r.doc_id, r.item_id) for r in dc.leaked_items(docs, benchmark, size).collect()]
        assert sorted(found, key=str) == sorted([*((i, i) for i in range(6)), (None, 3)], key=str)
    kept = dc.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 6
    assert dc.leaked_items(docs, benchmark.limit(0)).count() == dc.leaked_items(docs.limit(0), benchmark).count() == 0
