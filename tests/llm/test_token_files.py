import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm import simple8b
from demandcast.llm.encoding import WordEncoder
from demandcast.llm.token_files import frame, frames, token_file_digest

SCHEMA = "start string, doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 59, 1024, 5000])
@pytest.mark.parametrize("below", [1, 2, 300, 50_000, 2**32, 2**63])
def test_packed_integers_come_back(n, below):
    rng = np.random.default_rng(n)
    values = rng.integers(0, below, n, dtype=np.uint64)
    values[rng.random(n) < 0.3] = 0
    words, firsts, escapes = simple8b.encode(values)
    assert (simple8b.decode(words, firsts, escapes, n) == values).all()
    for block, first in enumerate(firsts.astype(int)):
        assert (simple8b.decode(words, firsts, escapes, n, block) == values[first:]).all()


def test_frames_come_back():
    documents = [(3, b"\1\0\0\0" * 5), (None, b""), (-7, np.arange(70_000, dtype="<u4").tobytes())]
    content = frame(documents) + b"\n" + frame(documents[:1]) + b"\n"
    assert list(frames(content)) == [documents, documents[:1]]


def test_word_encoder_equals_the_library(tokenizer):
    fast, plain = WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    texts = ["", "The the, THE. it's ... 12 a1", "É é H̱ ΑΣ, straße", "a\x1fb \x85 c", "<|endoftext|> a.", ". ,", "x" * 3000]
    for text in texts:
        assert fast.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_files_hold_every_document_in_order(spark, tokenizer):
    texts = {5: "Some words here", 2: None, 9: "", 1: "long text " * 4000, 7: "ünder, the Sea"}
    docs = spark.createDataFrame([("x", k, t) for k, t in texts.items()], SCHEMA).repartition(3)
    plain, start = Tokenizer.from_file(tokenizer), 0
    found = {r.doc_id: r for r in token_file_digest(docs, tokenizer).collect()}
    assert found.keys() == texts.keys()
    for key in sorted(texts):
        ids = np.array(plain.encode(texts[key] or "", add_special_tokens=False).ids + [1], "<u4")
        assert found[key][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_and_missing_ids_and_no_rows(spark, tokenizer):
    docs = spark.createDataFrame([("x", None, "a"), ("x", 1, "b"), ("x", 1, "b")], SCHEMA)
    found = token_file_digest(docs, tokenizer).collect()
    assert sorted((r.start, r.doc_id) for r in found) == [(0, None), (2, 1), (4, 1)]
    assert token_file_digest(docs.limit(0), tokenizer).count() == 0
