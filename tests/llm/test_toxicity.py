import os

import numpy as np

from demandcast.llm import toxicity
from demandcast.llm.queries import toxicity_of_documents

DOCS = "score string, doc_id long, text string"
LABELS = "doc_id long, toxic int, text string"


def examples(spark):
    """Made-up texts; the insults stand for any words that mark toxic documents."""
    rng = np.random.default_rng(3)
    plain, bad = [f"word{i}" for i in range(200)], ["grobian", "nastily", "blockhead"]
    texts = [" ".join(rng.choice(plain, 30)) for _ in range(80)]
    texts = [t + (f" {rng.choice(bad)}, {rng.choice(bad)}." if i % 4 == 0 else "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([("x", i, t) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "x") for i in range(60)], LABELS)
    return docs, labels


def test_unlabelled_documents_are_told_apart(spark):
    docs, labels = examples(spark)
    more = spark.createDataFrame([("x", 100, None), ("x", 101, ""), ("x", None, "GROBIANS and word1"), ("x", 101, "")], DOCS)
    found = toxicity.score(docs.union(more), toxicity.learn(docs, labels)).collect()
    assert len(found) == 84
    for r in found:
        assert 0 <= r.score <= 1
        assert (r.score >= 0.5) == (r.doc_id is None or r.doc_id < 100 and r.doc_id % 4 == 0)


def test_nearest_examples_equal_a_full_comparison(spark):
    docs, labels = examples(spark)
    learned = toxicity.learn(docs, labels)
    index = toxicity.Index(learned)
    for _, _, terms in learned.vectors[::3]:
        query = np.zeros(len(index.idf), np.float32)
        for term, weight in index.vector(terms):
            query[term] = weight
        want = np.sort(query @ index.weights)[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(index.nearest(terms)[1], want[want > 0], atol=1e-6)


def test_labels_of_one_kind_missing_labels_and_no_rows(spark):
    docs, labels = examples(spark)
    assert {r.score for r in toxicity.score(docs, toxicity.learn(docs, labels.where("toxic = 0"))).collect()} == {0.0}
    learned = toxicity.learn(docs.limit(0), labels.limit(0))
    assert toxicity.score(docs.limit(0), learned).count() == 0


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_of_documents(spark, folder).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    right = sum(r.toxic == r.predicted for r in rows)
    caught = sum(r.toxic and r.predicted for r in rows) / sum(r.toxic for r in rows)
    # some texts labelled toxic hold no telling word at all
    assert right / len(rows) > 0.97 and caught > 0.85
