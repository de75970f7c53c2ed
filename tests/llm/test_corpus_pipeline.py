import random

from demandcast.llm.storage import shared_path

import corpus_pipeline


def test_each_stage_drops_what_it_is_for(spark):
    """Made-up documents; the insults stand for any words that mark toxic documents."""
    rng = random.Random(6)

    def text(lines=4):
        return "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(25)) for _ in range(lines))

    texts = {i: text() for i in range(60)}
    for i in range(0, 20):
        texts[i] += "\nyou grobian, nastily blockhead grobian"
    item = " ".join(f"q{k}" for k in range(30))
    texts[40] += f"\n{item}"
    texts[41] = texts[42].replace("\n", " ").replace("w1", "v1", 1)  # a near copy in one line
    texts[50] = texts[51] = texts[52]
    folder = shared_path(spark, "tables")
    docs = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(None, "no id", None, None, None), (60, None, "en", "s", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 20)) for i in range(0, 60, 2)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {*range(20, 61), None} - {40, 42, 51, 52}
