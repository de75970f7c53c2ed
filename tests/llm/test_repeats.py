import random
from collections import defaultdict

import pytest

from demandcast.llm.repeats import anchors, intervals, without_repeats

SCHEMA = "kept string, doc_id long, text string, spans int"


def expected(texts, length):
    """Kept bytes by looking at every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, d in enumerate(data):
        for k in range(len(d) - length + 1):
            places[d[k : k + length]].append((i, k))
    gone = [bytearray(len(d)) for d in data]
    for found in places.values():
        if len(found) > 1:
            for i, k in found:
                gone[i][k : k + length] = b"\1" * length
    return [(len(d), sum(g), len([1 for x in bytes(g).split(b"\0") if x]), bytes(b for b, x in zip(d, g) if not x)) for d, g in zip(data, gone)]


def corpus(seed):
    """Made-up texts that share passages of many lengths, some of them within one text."""
    rng = random.Random(seed)

    def some(n):
        return "".join(rng.choices("abcdé ", k=n))

    passages = [some(n) for n in (35, 39, 40, 41, 60, 90, 300)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else some(rng.randrange(60)) for _ in range(8)) for _ in range(60)]
    return [*texts, None, "", "short", texts[3], "a" * 200, "ab" * 100, some(300) * 2]


@pytest.mark.parametrize("together", [2000, 3])
def test_removed_bytes_equal_a_search_of_all_strings(spark, together):
    texts = corpus(together)
    docs = spark.createDataFrame([("x", i, t, 1) for i, t in enumerate(texts)], SCHEMA)
    found = sorted(without_repeats(docs, 40, together).collect())
    for row, want in zip(found, expected(texts, 40), strict=True):
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == want, texts[row.doc_id]


def test_every_window_has_an_anchor():
    data = "".join(random.Random(1).choices("abc", k=5000)).encode()
    _, starts, windows, at = anchors(data)
    assert starts[0] == 0 and (starts[1:] == (starts + windows)[:-1]).all() and starts[-1] + windows[-1] == 5000 - 199
    assert (at >= windows - 1).all() and (at <= 200 - 32).all()


def test_intervals_of_common_prefixes():
    assert sorted(intervals([2, 5, 1, 0, 3])) == [(1, 0, 3), (2, 0, 2), (3, 4, 5), (5, 1, 2)]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "".join(random.Random(2).choices("abcdef", k=300))
    docs = spark.createDataFrame([("x", 1, text, 1), ("x", 1, text, 1), ("x", None, "other", 1), ("x", None, None, 1)], SCHEMA)
    assert sorted(bytes(r.kept) for r in without_repeats(docs).collect()) == [b"", b"", b"", b"other"]
    assert without_repeats(docs.limit(0)).count() == 0
