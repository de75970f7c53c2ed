import random

import numpy as np
from pyspark.sql import functions as F

from demandcast.llm import edit_fingerprints as ef


def text(seed, n):
    return "".join(random.Random(seed).choices("abcdefgh ijk lmnop éß", k=n))


def alike(a, b):
    a, b = ef.fingerprints([a, b])
    return np.mean(np.frombuffer(a, "u1") == np.frombuffer(b, "u1"))


def walked(one):
    """The fingerprint by one plain walk."""
    bits, steps, codes = ef._shared_bits(), ef._sampled_steps(), [ord(c) % 255 + 1 for c in one] + [0]
    at, line = 0, []
    for step in range(2 * len(one)):
        line.append(codes[at])
        at += bits[step % ef.PERIOD][codes[at]]
    return bytes(line[max(s for s in row if s < len(line))] for row in steps) if line else bytes(ef.SAMPLES)


def test_walking_together_equals_single_walks():
    texts = [text(1, 700), "", "x", text(2, 31), text(3, 2500), None, text(1, 700)]
    assert ef.fingerprints(texts) == [walked(t or "") for t in texts]


def test_likeness_follows_the_edit_distance():
    base = text(4, 4000)
    assert alike(base, base) == 1
    few = base[:500] + "zz" + base[500:2000] + base[2003:]
    assert alike(base, few) > 0.8
    assert 0.6 < alike(base, base[:3000] + text(5, 1000)) < 0.92
    assert alike(base, text(6, 4000)) < 0.25


def test_similar_documents_are_linked(spark):
    base = text(7, 2000)
    texts = {1: base, 2: base[:900] + "!" + base[900:], 3: base, 4: text(8, 2000), 5: "", 6: None}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, band string")
    prints = ef.with_fingerprints(docs, {"text": "fingerprint"})
    assert prints.columns == ["doc_id", "band", "fingerprint"]
    found = ef.similar(prints.union(prints.limit(1)).withColumn("value", F.lit(1)))
    assert {(r.doc_id, r.like_id) for r in found.collect()} == {(2, 1), (3, 1), (6, 5)}
    assert ef.with_fingerprints(docs.limit(0), {"text": "fingerprint"}).count() == 0


def test_an_unlike_document_in_the_band_hides_no_link(spark):
    def made(start, rest):
        return bytes(start) * 6 + bytes(rest) * (ef.SAMPLES - 6)

    # all share the first band; 1 is unlike the others, and so are 2 and 3 to 4 and 5
    prints = {1: made([9], [1]), 2: made([9], [2]), 3: made([9], [2]), 4: made([9], [4]), 5: made([9], [4]), 6: made([8], [7])}
    rows = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint binary")
    assert {tuple(r) for r in ef.similar(rows).collect()} == {(3, 2, 1.0), (5, 4, 1.0)}
