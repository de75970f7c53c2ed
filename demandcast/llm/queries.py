"""The operators applied to whole tables of a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import (
    decontamination,
    licenses,
    line_runs,
    near_duplicates,
    packing,
    repeats,
    simhash,
    token_files,
    toxicity,
    whitening,
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in 1024-token training sequences."""
    return packing.pack(table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files written for all documents, and what each document is when read back from them."""
    return token_files.token_file_digest(table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, as comma-joined text."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return found.withColumns(joined).select(*columns)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the other fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = toxicity.learn(docs, labels.where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, examples).select("doc_id", held_out.alias("held_out"), "score", predicted, "evidence")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after later copies of repeated line runs have been cut."""
    return line_runs.without_repeated_runs(table(spark, data_dir, "documents")).select("doc_id", "text", "n_chars")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat which benchmark items."""
    return decontamination.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), words=4)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that repeat are cut, as a hash."""
    found = repeats.without_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group that it links into."""
    found = simhash.simhash_groups(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest independent coordinates of every embedding."""
    return whitening.whitened(table(spark, data_dir, "embeddings"))
