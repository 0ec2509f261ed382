"""Find benchmark items inside documents, also when their passages are reordered.

Items and documents are matched by greedy string tiling over words: the longest
run of words that both share is marked as a tile, then the longest among what is
left, until no run of ``seed`` words remains. Tiles never overlap, so the share of an
item's words under tiles does not depend on the order in which a document quotes it.

Runs are found by Karp-Rabin fingerprints of ``seed`` words. A tile of n words is a
diagonal of n - seed + 1 shared fingerprints, so the texts themselves need not be
joined: only the positions of fingerprints that occur in both.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import blocks, rolling, word_hashes
from mercato.session import pin

#: Slots of the table that spares documents' fingerprints the shuffle when no item can hold them.
SLOTS = 1 << 20


def _fingerprints(texts: DataFrame, key: str, seed: int, table: object = None) -> DataFrame:
    """(key, words, at, seed): the fingerprint of every run of ``seed`` words, those outside ``table`` dropped."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(key).to_numpy(zero_copy_only=False)
            for first, end, data, bounds in blocks(batch, "text"):
                words, cuts = word_hashes(data, bounds, letters_only=True)
                found = rolling(words, seed)
                row = np.repeat(np.arange(end - first), np.diff(cuts))[:len(found)]
                keep = np.arange(len(found)) + seed <= cuts[row + 1]
                if table is not None:
                    keep &= table.value[found % np.uint64(SLOTS)]
                at = np.flatnonzero(keep)
                row = row[at]
                yield pa.record_batch([pa.array(ids[first + row]), pa.array(np.diff(cuts)[row]), pa.array(at - cuts[row]),
                                       pa.array(found[at].view(np.int64))], [key, "words", "at", "seed"])

    return texts.where(F.col(key).isNotNull()).select(key, "text").mapInArrow(scan, f"{key} long, words long, at long, seed long")


def tile(doc_at: np.ndarray, item_at: np.ndarray, seed: int) -> tuple[int, int]:
    """Greedy string tiling from the positions of shared fingerprints: (words under tiles, number of tiles).

    Ties go to the earliest place in the item, then in the document.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    a, b = doc_at[order], item_at[order]
    splits = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1
    starts = np.concatenate(([0], splits))
    lengths = np.diff(np.concatenate((starts, [len(a)]))) + seed - 1
    runs = [(-int(n), int(b[s]), int(a[s])) for s, n in zip(starts, lengths, strict=True)]
    marked_item, marked_doc, tiles = set(), set(), 0
    heapq.heapify(runs)
    while runs:
        n, i, d = heapq.heappop(runs)
        n = -n
        free = [i + k not in marked_item and d + k not in marked_doc for k in range(n)]
        if all(free):
            marked_item.update(range(i, i + n))
            marked_doc.update(range(d, d + n))
            tiles += 1
            continue
        k = 0
        while k < n:
            start = k
            while k < n and free[k]:
                k += 1
            if k - start >= seed:
                heapq.heappush(runs, (start - k, i + start, d + start))
            k += 1
    return len(marked_item), tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it gives away.

    One row per pair with at least ``coverage`` of the item's words under tiles: doc_id,
    item_id, n_words (of the item), n_covered, n_tiles. Words are runs of letters and
    digits, A-Z as a-z. Items of fewer than ``seed`` words are too short to tell and
    never match; null texts and null ids take no part. Rows that repeat an id with
    the same text count once.
    """
    items = pin(_fingerprints(benchmark, "item_id", seed).distinct())
    used = items.select(F.expr(f"pmod(seed, {SLOTS})").alias("slot")).distinct().toPandas()["slot"].to_numpy()
    table = np.zeros(SLOTS, bool)
    table[used.astype(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(table)

    found = _fingerprints(docs, "doc_id", seed, shared).select("doc_id", "seed", F.col("at").alias("doc_at"))
    hits = found.join(items.withColumnRenamed("at", "item_at"), "seed").groupBy("doc_id", "item_id", "words").agg(
        F.collect_set(F.struct("doc_at", "item_at")).alias("hits"), F.count_distinct("item_at").alias("n_at"))
    likely = hits.where(F.col("n_at") * seed >= F.ceil(F.col("words") * coverage))

    @F.pandas_udf("covered long, tiles long")
    def cover(rows: pd.Series) -> pd.DataFrame:
        tiled = [tile(np.array([h["doc_at"] for h in r]), np.array([h["item_at"] for h in r]), seed) for r in rows]
        return pd.DataFrame(tiled, columns=["covered", "tiles"])

    return likely.withColumn("t", cover("hits")).where(F.col("t.covered") >= F.col("words") * coverage).select(
        "doc_id", "item_id", F.col("words").alias("n_words"), F.col("t.covered").alias("n_covered"), F.col("t.tiles").alias("n_tiles"))
