"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A tree splits its vectors at the median distance from a vantage point. The triangle
inequality then tells which side can hold anything nearer than the best found so
far. In many dimensions it rules out little, so the search radius is multiplied by
a factor of at most one: one is exact, less skips branches that rarely matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import pin

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 1024, 128


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of a from all rows of b, each from the differences, so equal vectors tie exactly."""
    out = np.empty((len(a), len(b)))
    for i, row in enumerate(a):
        gap = b - row
        out[i] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


class Tree:
    """A balanced vantage-point tree over vectors (rows) with ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.splits: dict[tuple[int, int], tuple[np.ndarray, float, float]] = {}
        self._split(vectors, 0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _split(self, vectors: np.ndarray, low: int, high: int) -> None:
        """Order a slice by distance from its last row and halve it; keep the distances on both sides of the cut."""
        if high - low <= LEAF_ROWS:
            return
        vantage = vectors[self.order[high - 1]]
        away = distances(vantage[None], vectors[self.order[low:high]])[0]
        ranked = np.argsort(away, kind="stable")
        self.order[low:high] = self.order[low:high][ranked]
        half = (high - low) // 2
        self.splits[low, high] = vantage, away[ranked[half - 1]], away[ranked[half]]
        self._split(vectors, low, low + half)
        self._split(vectors, low + half, high)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest ids and distances of every query but itself; unused places are at infinity."""
        best = np.full((len(queries), k), np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(low: int, high: int, active: np.ndarray) -> None:
            if not len(active):
                return
            if (low, high) not in self.splits:
                away = distances(queries[active], self.vectors[low:high])
                away[self.ids[low:high] == query_ids[active][:, None]] = np.inf
                both = np.concatenate((best[active], away), axis=1)
                ids = np.concatenate((best_ids[active], np.broadcast_to(self.ids[low:high], away.shape)), axis=1)
                first = np.lexsort((ids, both))[:, :k]
                best[active], best_ids[active] = np.take_along_axis(both, first, 1), np.take_along_axis(ids, first, 1)
                return
            vantage, near, far = self.splits[low, high]
            half = low + (high - low) // 2
            away = np.zeros(len(queries))
            away[active] = distances(vantage[None], queries[active])[0]
            inner = away[active] <= (near + far) / 2

            def reach(rows: np.ndarray) -> np.ndarray:
                return best[rows, -1] * factor * (1 + 1e-12)

            closer, farther = active[inner], active[~inner]
            visit(low, half, closer)
            visit(half, high, closer[away[closer] + reach(closer) >= far])
            visit(half, high, farther)
            visit(low, half, farther[away[farther] - reach(farther) <= near])

        visit(0, len(self.ids), np.arange(len(queries)))
        return best_ids, best


def _packed(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Blocks of about ``rows`` vectors of one length, as a row of bytes each: (length, block, ids, vectors)."""
    count = vectors.groupBy("length").agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / rows)).alias("blocks"))
    dealt = vectors.join(count, "length").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(prefix)), "blocks"))

    def pack(table: pa.Table) -> pa.Table:
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<f8")
        return pa.table({"length": table["length"][:1], "block": table["block"][:1],
                         "ids": pa.array([table["vec_id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                         "vectors": pa.array([values.tobytes()], pa.binary())})

    packed = dealt.select("length", "block", "vec_id", "embedding").groupBy("length", "block").applyInArrow(
        pack, "length int, block long, ids binary, vectors binary")
    return packed.select("length", *[F.col(c).alias(f"{prefix}_{c}") for c in ("block", "ids", "vectors")])


def search(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 0.9) -> DataFrame:
    """The k nearest neighbours of the rows where ``is_query`` holds, among all other rows.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. ``factor`` relaxes the pruning; one is
    exact. Reads ``vec_id`` and ``embedding``. Vectors that are null, empty, zero or hold
    a null or non-finite component take no part, nor do rows without an id; vectors
    are only compared with those of their length. With fewer than k candidates all are returned.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    valid = valid.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("length"), is_query.alias("asks"))
    shards = pin(_packed(valid, SHARD_ROWS, "shard"))
    queries = _packed(valid.where("asks"), QUERY_ROWS, "query")
    numbers = shards.select("length", "shard_block")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                def side(name: str, row: dict = row) -> tuple[np.ndarray, np.ndarray]:
                    return np.frombuffer(row[f"{name}_ids"], "<i8"), np.frombuffer(row[f"{name}_vectors"], "<f8").reshape(-1, row["length"])

                asking, points = side("query")
                ids, scores = Tree(*side("shard")).nearest(asking, points, k, factor)
                found = np.isfinite(scores)
                yield pa.record_batch([pa.array(np.repeat(asking, k)[found.ravel()]), pa.array(ids[found]), pa.array(scores[found])],
                                      ["query_id", "vec_id", "score"])

    tasks = queries.join(numbers, "length").join(shards, ["length", "shard_block"]).repartition("shard_block", "query_block")
    found = tasks.mapInArrow(look, "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
