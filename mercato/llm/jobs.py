"""Corpus jobs with production settings: each takes (spark, path of a folder of tables) and returns a DataFrame.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    decontamination,
    fingerprints,
    neighbours,
    packing,
    quality,
    repeats,
    resharding,
    secrets,
    similarity,
    tokens,
    warc,
    whitening,
)
from mercato.session import scratch_path


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048."""
    return tokens.count_tokens(_table(spark, path, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def accepted_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents that read like trusted text, with their perplexity."""
    kept = quality.accept(_table(spark, path, "documents"), _table(spark, path, "labels"))
    return kept.select("doc_id", "lang", "perplexity")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, path, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def web_captures(spark: SparkSession, path: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and describe each capture."""
    archive = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, path, "pages"), archive)
    found = warc.captures(warc.without_payloads(warc.read_records(spark, archive)))
    response = F.col("response")
    page = F.regexp_extract(F.col("metadata.content").cast("string"), r"page-id: (-?\d+)", 1).cast("long")
    refers_to = F.regexp_extract(response["refers_to"], r"urn:capture:(-?\d+)", 1).cast("long")
    return found.select(page.alias("page_id"), response["payload_bytes"].alias("payload_bytes"), response["payload_digest"].alias("payload_digest"),
                        response["type"].alias("record_type"), refers_to.alias("refers_to"))


def texts_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    return repeats.remove_repeats(_table(spark, path, "documents"), length=200)


def balanced_shards(spark: SparkSession, path: str) -> DataFrame:
    """Spread the documents, stored by source so far, over 16 shards of near equal size and write these."""
    docs = _table(spark, path, "documents").withColumn("old_shard", F.pmod(F.xxhash64("source"), F.lit(16)).cast("int"))
    placed = resharding.plan(docs, "old_shard", 16)
    shards = scratch_path(spark, "shards")
    resharding.rewrite(docs, placed, shards)
    text = F.coalesce("text", F.lit(""))
    return resharding.read_shards(docs, placed, 16, shards).select("doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                                             "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Documents that give away a benchmark item, with the item and the share of its words."""
    return decontamination.find_leaks(_table(spark, path, "documents"), _table(spark, path, "benchmark"))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.search(_table(spark, path, "embeddings"), F.col("vec_id") % 100 == 0)


def credential_scan(spark: SparkSession, path: str) -> DataFrame:
    """The credentials in every document, live ones counted apart from copied examples."""
    return secrets.scan(_table(spark, path, "documents"))


def near_duplicate_classes(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate class of every document: four-word shingles, similarity of 85 % or more."""
    return similarity.near_duplicates(_table(spark, path, "documents"), words=4, percent=85)


def fingerprint_classes(spark: SparkSession, path: str) -> DataFrame:
    """The fingerprint of every document and its class of documents whose fingerprints differ in at most two bits."""
    return fingerprints.near_duplicates(_table(spark, path, "documents"), words=3, radius=2)


def whitened_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, one row each."""
    return whitening.by_component(whitening.whiten(_table(spark, path, "embeddings"), most=32))
