"""Turn raw documents into packed training sequences.

Each stage takes the documents that the previous one kept. Run all of them with
``run(spark, path)``, where the folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, packing, quality, secrets, similarity
from mercato.llm.jobs import tokenizer_file
from mercato.session import scratch_path


def keep_good_prose(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that don't read like trusted text of their language."""
    labels = spark.read.parquet(f"{path.rstrip('/')}/labels.parquet")
    return quality.accept(docs, labels).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Of every group of near duplicates keep exactly one row: that with the smallest doc_id.

    Rows are told apart by a stored number, as a doc_id can be missing or repeat. A row
    without one is kept when no row with a doc_id is in its group.
    """
    stored = scratch_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = similarity.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that give away a benchmark item; they are known by their text, as a doc_id can be missing or repeat."""
    benchmark = spark.read.parquet(f"{path.rstrip('/')}/benchmark.parquet")
    text = F.xxhash64("text")
    leaks = decontamination.find_leaks(docs.select(text.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_text")).distinct()
    return docs.withColumn("_text", text).join(leaks, "_text", "left_anti").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Mask credentials that look live; documents stay."""
    return secrets.mask_live(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality", keep_good_prose),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the table documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stored = scratch_path(spark, name)
        stage(spark, docs, path).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
