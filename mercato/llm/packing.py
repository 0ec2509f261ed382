"""Pack tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths decides the packing. Patterns of up to three
lengths that fill a sequence exactly are fitted to it by non-negative least
squares; the rounded repeat counts cover most pieces, and the rest is packed
best fit first. The plan is a small table of (length, range of ranks) runs, so
its size depends on the sequence length alone, and every piece finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.tokens import encode_bytes
from mercato.session import pin

FIT_STEPS = 3_000
LONG_WEIGHT = 2
#: Documents whose pieces are handed back to Spark at once.
SLICE_ROWS = 500


def patterns(capacity: int) -> np.ndarray:
    """Every way to fill ``capacity`` with two or three lengths, as rows of three (0: no third), longest first."""
    first, second = np.meshgrid(np.arange(1, capacity), np.arange(1, capacity), indexing="ij")
    third = capacity - first - second
    keep = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first[keep], second[keep], third[keep]], axis=1)


def fit_repeats(counts: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts x of the patterns that bring A x close to ``counts`` in weighted least squares.

    Long pieces weigh more: a short one left over finds room elsewhere, a long one
    opens a sequence. Each step moves the repeat count with the largest gain to its
    optimum, not below zero, which keeps few patterns in use; it ends when no step
    would move a count by half a sequence.
    """
    weight = (np.arange(len(counts)) / (len(counts) - 1)) ** LONG_WEIGHT
    rest = counts * weight
    repeats = np.zeros(len(ways))
    a, b, c = ways.T
    norm = weight[a] * (1 + 2 * (a == b)) + weight[b] * (1 + 2 * (b == c)) + weight[c]
    for _ in range(FIT_STEPS if len(ways) else 0):
        move = np.maximum((rest[a] + rest[b] + rest[c]) / norm, -repeats)
        best = int((np.abs(move) * norm).argmax())
        if abs(move[best]) < 0.5:
            break
        repeats[best] += move[best]
        for length in ways[best]:
            rest[length] -= move[best] * weight[length]
    return repeats


def plan_runs(counts: np.ndarray) -> np.ndarray:
    """Where every piece goes, given how many there are of each length (index) up to the capacity.

    Rows: length, first rank, ranks, pieces of this length in a sequence, first
    sequence, offset. The run's piece of rank first + q lies in sequence
    first sequence + q // pieces, at offset + (q % pieces) x length.
    """
    capacity = len(counts) - 1
    left, used, runs, sequences = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64), [], 0

    def place(lengths: list[int], repeat: int) -> None:
        nonlocal sequences
        offset = 0
        for length, times in Counter(lengths).items():
            runs.append((length, used[length], repeat * times, times, sequences, offset))
            used[length] += repeat * times
            left[length] -= repeat * times
            offset += length * times
        sequences += repeat

    if left[capacity]:
        place([capacity], int(left[capacity]))
    ways = patterns(capacity)
    repeats = fit_repeats(left, ways)
    for k in np.argsort(-repeats, kind="stable")[:int((repeats >= 0.5).sum())]:
        lengths = [int(x) for x in ways[k] if x]
        if repeat := min(int(repeats[k] + 0.5), *(int(left[x]) // n for x, n in Counter(lengths).items())):
            place(lengths, repeat)
    while left.any():
        room, lengths, free = capacity, [], left.copy()
        while room and (fits := np.flatnonzero(free[:room + 1])).size:
            length = int(fits[-1])
            times = min(int(free[length]), room // length)
            lengths += [length] * times
            free[length] -= times
            room -= length * times
        place(lengths, min(int(left[x]) // n for x, n in Counter(lengths).items()))
    return np.array(runs, dtype=np.int64).reshape(-1, 6)


def _pieces(docs: DataFrame, path: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Cut documents into pieces; ``part`` and ``nth`` number the pieces of each length within a task."""
    tail = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode_bytes(path, text.as_py() or "") + tail
                total = len(ids) // 4
                start, end = 0, (total - 1) % capacity + 1
                piece = 0
                while start < total:
                    own = ids[4 * start:4 * end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(own), part, int(seen[end - start]), own if keep_ids else None))
                    seen[end - start] += 1
                    piece, start, end = piece + 1, end, end + capacity
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long, ids binary")


def pack(docs: DataFrame, path: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    A document is its ids under the byte-level vocabulary in ``path`` (readable on
    every executor) and ``end_id``. Documents over ``capacity`` are cut into full
    pieces; the first may be shorter. One row per piece: doc_id, piece (from 0),
    start (the document's tokens before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), sequence_id and offset (gapless from
    0), and with ``keep_ids`` the ids in that form. A null or empty text is one
    piece holding ``end_id``; repeated rows are packed each; other columns are not read.
    """
    pieces = pin(_pieces(docs, path, capacity, end_id, keep_ids))
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # no more rows than the capacity
        counts[length] = n
    runs = plan_runs(counts)
    runs = docs.sparkSession.sparkContext.broadcast(runs[np.lexsort((runs[:, 1], runs[:, 0]))])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = runs.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield pa.record_batch([*batch.drop_columns(["rank"]).columns, pa.array(run[:, 4] + nth // run[:, 3]),
                                   pa.array(run[:, 5] + nth % run[:, 3] * length)],
                                  [n for n in batch.schema.names if n != "rank"] + ["sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = pieces.join(before, ["length", "part"]).select(*columns, (F.col("nth") + F.col("before")).alias("rank"))
    shape = "doc_id long, piece int, start long, length long, ids_crc32 long, " + "ids binary, " * keep_ids
    return ranked.mapInArrow(assign, shape + "sequence_id long, offset long")
