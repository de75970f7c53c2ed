import random

from demandcast.llm.line_runs import repeated_runs, without_repeated_runs

SCHEMA = "line string, doc_id long, text string, n_chars int"


def frame(spark, texts):
    return spark.createDataFrame([("x", i, t, 0) for i, t in texts.items()], SCHEMA)


def lines(name, n, words=6):
    return [" ".join(f"{name}{k}w{j}" for j in range(words)) for k in range(n)]


def test_later_copies_go_and_the_first_stays(spark):
    shared, short = lines("s", 7), ["all rights reserved"]
    texts = {
        1: lines("a", 3) + shared + lines("b", 2) + short,
        2: lines("c", 2) + ["", *shared[:3], " ", *shared[3:], ""] + lines("d", 1) + short,
        3: shared,
        4: lines("e", 4) + short,
        5: shared[:2] + lines("f", 1),
    }
    found = {r.doc_id: r for r in without_repeated_runs(frame(spark, {k: "\n".join(v) for k, v in texts.items()})).collect()}
    assert found.keys() == {1, 2, 4, 5}
    assert found[1].text.split("\n") == texts[1]
    assert found[2].text.split("\n") == [*lines("c", 2), "", "", *lines("d", 1), *short]
    assert found[4].text.split("\n") == texts[4]
    assert found[5].text.split("\n") == texts[5]  # twelve words may repeat
    assert found[2].n_chars == len(found[2].text)


def test_runs_equal_a_search_for_every_stretch(spark):
    rng = random.Random(4)
    pool = lines("p", 3, words=5)
    texts = {i: [rng.choice(pool) if rng.random() < 0.7 else f"own {i} {k}" for k in range(rng.randrange(1, 30))] for i in range(12)}
    covered = set()
    for r in repeated_runs(frame(spark, {k: "\n".join(v) for k, v in texts.items()}), run_words=20).collect():
        covered |= {(r.doc_id, k) for k in range(r.first_line, r.last_line + 1)}
    want, seen = set(), set()
    for i, text in texts.items():  # four lines are the least that has twenty words
        for k in range(len(text) - 3):
            run = tuple(text[k : k + 4])
            if run in seen and not any(x.startswith("own") for x in run):
                want |= {(i, j) for j in range(k, k + 4)}
            seen.add(run)
    assert want and want <= covered


def test_runs_whose_parts_occur_earlier_are_found(spark):
    a, b, c = lines("s", 3, words=9)
    for earlier in ([a], [b], [c]), ([a, b], [b, c]):
        texts = dict(enumerate(earlier, 1)) | {5: [a, b, c], 9: ["own", a, b, c]}
        found = repeated_runs(frame(spark, {k: "\n".join(v) for k, v in texts.items()})).collect()
        assert {(r.doc_id, r.first_line, r.last_line, r.words, r.source_id) for r in found} == {(9, 1, 3, 27, 5)}


def test_nulls_blank_texts_repeated_rows_and_no_rows(spark):
    text = "\n".join(lines("s", 5))
    docs = spark.createDataFrame([("x", 1, text, 0), ("x", 1, text, 0), ("x", None, text, 0), ("x", 2, None, 0), ("x", 3, " \n", 0), ("x", 4, text, None)], SCHEMA)
    found = without_repeated_runs(docs).collect()
    assert sorted(str((r.doc_id, r.text)) for r in found) == sorted(map(str, [(1, text), (1, text), (None, text), (2, None), (3, " \n")]))
    assert without_repeated_runs(docs.limit(0)).count() == 0
