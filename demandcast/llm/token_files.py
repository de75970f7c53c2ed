"""Token ids of a corpus as compact binary files, in the order of the documents.

A file is a series of frames, each followed by a line feed. A frame holds whole documents: the header ``FRAME``, then
document ids, a byte per document that is 0 where it has no id, ids per document, and the packed ids (``simple8b``)
with the number of ids before each block of words and the escaped values. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm import simple8b
from demandcast.llm.encoding import shared_word_encoder
from demandcast.llm.storage import shared_path, stored
from demandcast.llm.tasks import map_rows

#: Mark, documents, ids, words, blocks, escaped values.
FRAME = struct.Struct("<4s5Q")
MARK = b"IDS1"

#: Ids after which a frame is closed.
FRAME_IDS = 1_000_000

#: Most frames in a file, as a reader takes in a whole file at once.
FILE_FRAMES = 32

END_ID = 1


def frame(documents: list[tuple[int | None, bytes]]) -> bytes:
    """One frame of (document id, ids as little-endian unsigned 32-bit integers)."""
    ids = np.frombuffer(b"".join(d for _, d in documents), "<u4")
    words, firsts, escapes = simple8b.encode(ids)
    head = FRAME.pack(MARK, len(documents), len(ids), len(words), len(firsts), len(escapes))
    keys = np.array([k or 0 for k, _ in documents], "<i8").tobytes()
    known = bytes(k is not None for k, _ in documents)
    lengths = np.array([len(d) // 4 for _, d in documents], "<u8").tobytes()
    return b"".join([head, keys, known, lengths, *(x.astype("<u8").tobytes() for x in (firsts, escapes, words))])


def frames(content: bytes) -> Iterator[list[tuple[int | None, bytes]]]:
    """The documents of each frame of a file."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, n, at)
        at += found.nbytes
        return found

    while at < len(content):
        mark, n_docs, n_ids, n_words, n_blocks, n_escapes = FRAME.unpack_from(content, at)
        if mark != MARK:
            raise ValueError(f"no frame at byte {at}")
        at += FRAME.size
        keys, known, lengths = take("<i8", n_docs), take("u1", n_docs), take("<u8", n_docs)
        firsts, escapes, words = take("<u8", n_blocks), take("<u8", n_escapes), take("<u8", n_words)
        ids = simple8b.decode(words, firsts, escapes, n_ids).astype("<u4")
        ends = np.cumsum(lengths).astype(np.int64)
        parts = np.split(ids, ends[:-1]) if n_docs else []
        yield [(int(k) if has else None, p.tobytes()) for k, has, p in zip(keys, known, parts)]
        at += 1


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of every document, each ended by ``end_id``, in ascending order of ``doc_id``.

    A null text has only the end id. Documents without an id come first; rows that repeat an id follow one another.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches):
        import pyarrow as pa

        encoder = shared_word_encoder(tokenizer)
        held, n = [], 0
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((key, encoder.encode(text) + end))
                n += len(held[-1][1]) // 4
                if n >= FRAME_IDS:
                    yield pa.RecordBatch.from_pydict({"frame": [frame(held)]})
                    held, n = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"frame": [frame(held)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # the text writer copies the bytes of each row and adds the line feed, on any file system that Spark reaches
    frames = ordered.mapInArrow(write, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("maxRecordsPerFile", FILE_FRAMES).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""

    def read():
        def documents(row):
            before = 0
            for found in frames(row["content"]):
                for key, ids in found:
                    yield row["path"], key, before, len(ids) // 4, zlib.crc32(ids)
                    before += len(ids) // 4

        return documents

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = map_rows(files, read, "path string, doc_id long, before long, n_tokens long, ids_crc32 long")
    rows = stored(rows, "token-documents")
    # one row per file: their order is that of their ids, which don't overlap
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("n"), F.max("doc_id").alias("last"))
    earlier = Window.orderBy(F.col("last").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    start = (F.col("first") + F.col("before")).alias("start")
    return rows.join(F.broadcast(firsts), "path").select("doc_id", start, "n_tokens", "ids_crc32")


def token_file_digest(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and describe what can be read back from them."""
    path = shared_path(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, path)
    return read_token_files(docs.sparkSession, path)
