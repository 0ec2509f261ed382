"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHAPE = "doc_id long, text string, lang string, source string"
#: Columns that operators use inside; a table may have its own columns of these names.
CLASHING = ("key", "n", "digest", "live", "live_id", "start", "size", "hash", "component_id", "shard", "spans", "rank", "words")
WORDS = [a + b for a in ("ba", "lo", "mi", "ter", "sun", "ka", "ve") for b in ("ra", "ne", "ti", "go", "lum", "s", "dor", "an")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def corpus(spark: SparkSession, texts: list[str | None], first: int = 1, source: str | None = "web") -> DataFrame:
    rows = [(first + i, text, "en" if i % 3 else None, source) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SHAPE).withColumns({c: F.lit("own") for c in CLASHING})
