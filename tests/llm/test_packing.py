import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm.encoding import ByteEncoder
from demandcast.llm.packing import fullest, pack, packing_plan

SCHEMA = "offset string, doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fullest_combination_equals_trying_all():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 40, 8).tolist()
        sums = {sum(x for k, x in enumerate(lengths) if mask >> k & 1) for mask in range(256)}
        found = fullest({x: lengths.count(x) for x in lengths}, 60)
        assert sum(found) == max(s for s in sums if s <= 60)
        assert all(found.count(x) <= lengths.count(x) for x in found)


def test_plan_places_every_piece_and_wastes_little():
    rng = np.random.default_rng(2)
    counts = {n: int(rng.integers(1, 50)) for n in range(1, 101)}
    plan = packing_plan(counts, 100)
    sequences = max(row[1] for rows in plan.values() for row in rows) + 1
    assert sequences <= 1.03 * sum(n * k for n, k in counts.items()) / 100


def test_byte_encoder_equals_the_library(tokenizer):
    fast, plain = ByteEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    texts = ["", "a  b \n c\t d", " it's 'a'  ", "é ß\x1f漢字", "<|endoftext|> a", "x" * 5000, " " * 5000 + "a", "12 3a"]
    for text in texts:
        assert fast.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_sequences_have_no_gaps_and_hold_all_tokens(spark, tokenizer):
    texts = ["word " * n for n in (1, 5, 40, 63, 64, 65, 130, 200)] + [None, "", "same", "same"]
    docs = spark.createDataFrame([("x", None if i == 3 else i, t) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = pack(docs, tokenizer, size=64).collect()
    plain, ids = Tokenizer.from_file(tokenizer), {}
    for i, text in enumerate(texts):
        ids[None if i == 3 else i] = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
    for key, want in ids.items():
        mine = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece)
        assert [r.start for r in mine] == [sum(m.length for m in mine[:k]) for k in range(len(mine))]
        assert sum(r.length for r in mine) == len(want) and all(r.length == 64 for r in mine[1:])
        assert all(zlib.crc32(want[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in mine)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_no_rows(spark, tokenizer):
    assert pack(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
