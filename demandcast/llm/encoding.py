"""Token ids of whole texts, equal to those of the ``tokenizers`` library but cheaper to get.

``ByteEncoder`` serves byte-level vocabularies, ``WordEncoder`` those that drop white space and case. Both return
little-endian unsigned 32-bit ids, four bytes each.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts than this with a long run of white space go to the slower library, whose matcher has no stack to fill.
_LONG_BLANK = " " * 1000

#: Words a worker remembers before it starts afresh; about 150 MB.
REMEMBERED_WORDS = 800_000


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes with a byte-level vocabulary whose ids are in merge order, so that they serve as ranks."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        back = {c: b for b, c in _byte_characters().items()}
        ranks = {bytes(back[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding(path, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._plain = Tokenizer.from_file(path)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        if not text:
            return b""
        if _LONG_BLANK in text or "\n" * 1000 in text:
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


class _Known(dict):
    """Ids of words, filled by encoding a word when it is first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._table = _byte_characters()

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        # a run of small letters is one word of the model, so the steps before it can be left out
        if word.isalpha() and word.islower():
            found = self._model.tokenize(word.decode("ascii"))
        else:
            text = word.decode()
            plain = text.isalpha() and text == text.lower() and is_normalized("NFC", text)
            found = self._model.tokenize(word.decode("latin-1").translate(self._table)) if plain else None
        ids = [t.id for t in found] if found is not None else self._tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = struct.pack(f"<{len(ids)}I", *ids)
        return ids


class WordEncoder:
    """Encodes with a vocabulary that drops white space and case, so no token crosses white space.

    Each distinct word is encoded once per worker. A-Z are lowered here so that more words are known already; that is
    left to the vocabulary where accents follow their letters as characters of their own (bytes 0xCC and 0xCD begin
    them), since some accents join only a small letter.
    """

    def __init__(self, path: str):
        self._known = _Known(path)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        data = (text or "").encode("utf-8", "replace")
        words = (data if b"\xcc" in data or b"\xcd" in data else data.lower()).split()
        return b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_word_encoder(path: str) -> WordEncoder:
    """The worker's encoder, which tasks use one after the other and so keep the words that are known."""
    return WordEncoder(path)
