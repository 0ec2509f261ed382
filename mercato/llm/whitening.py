"""Whiten embedding vectors: centred, uncorrelated components of unit variance.

Entries are rounded down to a grid first, so equal vectors are recognised exactly. Each distinct
vector is fitted and whitened once: its number of rows is its weight in the covariance (or one,
to fit on distinct vectors), and its result is joined back to its rows. Only sums per task
reach the driver: one vector and one matrix of the vectors' dimension, added up in two steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import pin

#: A vector with at least one row in this many is common; there can't be more common vectors than this.
COMMON = 1000
PARTS = 32
ROWS = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a binary column of equally long vectors of longs, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def grid_vectors(rows: DataFrame, id_column: str, column: str, scale: int, shift: int) -> DataFrame:
    """Per usable row: its id, floor(scale x entry) + shift for every entry as packed longs, and that key's digest.

    Vectors that are null or empty, or hold a null, a non-finite entry or one whose grid value
    doesn't fit 53 bits are left out, and so are those that don't have the commonest length.
    """
    vector = F.col(column).cast("array<double>")
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c * scale) < 2.0**53 - abs(shift), F.lit(False)) & ~F.isnan(c))
    usable = rows.select(F.col(id_column).alias("row_id"), vector.alias("vector")).where(F.col("vector").isNotNull() & (F.size(vector) > 0) & fits)
    lengths = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & fits).groupBy(F.size(column).alias("d")).count()
    top = lengths.orderBy(F.desc("count"), F.desc("d")).first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            packed = [row.tobytes() for row in np.floor(entries * scale).astype(np.int64) + shift]
            keys = [blake2b(row, digest_size=16).digest() for row in packed]
            yield pa.record_batch([batch.column("row_id"), pa.array(packed, pa.binary()), pa.array(keys, pa.binary())], ["row_id", "x", "key"])

    return usable.where(F.size("vector") == (top.d if top else 0)).mapInArrow(pack, "row_id long, x binary, key binary")


def _total(distinct: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Sum ``part`` of all batches, per task and then in ``PARTS`` tasks, before the driver adds those up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                found = part(batch.slice(low, ROWS))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["sums", "kind"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums, kind in zip(batch.column("sums").to_pylist(), batch.column("kind").to_pylist(), strict=True):
                total = np.frombuffer(sums, kind) + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["sums", "kind"])

    shape = "sums binary, kind string"
    found = distinct.mapInArrow(add, shape).repartition(PARTS).mapInArrow(merge, shape).collect()
    return sum(np.frombuffer(r.sums, r.kind) for r in found) if found else None


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n. The integer parts are subtracted exactly before anything is rounded."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n x - sums)^2 over the dimensions, exact; null where it exceeds a long."""
    reach = float(np.abs(_centred(x, n, sums)).max(initial=0)) * n + 1
    if reach * reach * x.shape[1] < 2**62 and float(np.abs(x).max(initial=0)) * n < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * a - b) ** 2 for a, b in zip(row, sums.tolist(), strict=True)) for row in x.tolist()]
    return [value if value < 2**63 else None for value in exact]


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues and their unit eigenvectors (as columns); numerically zero ones are left out."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    kept = values > max(values.max(initial=0), 0) * len(covariance) * np.finfo(float).eps
    return values[kept], vectors[:, kept]


def _join_back(rows: DataFrame, distinct: DataFrame, n: int) -> DataFrame:
    """Attach each distinct vector's columns to its rows. Common vectors are few, so they are broadcast and no task gets all their rows."""
    common = F.col("weight") * COMMON >= n
    few, others = distinct.where(common).drop("weight"), distinct.where(~common).drop("weight")
    rest = rows.join(F.broadcast(few.select("key")), "key", "left_anti")
    return rows.join(F.broadcast(few), "key").unionByName(rest.join(others, "key"))


def whiten(rows: DataFrame, id_column: str = "vec_id", column: str = "embedding", most: int = 32, scale: int = 64, shift: int = 1_000_000,
           by_rows: bool = True) -> DataFrame:
    """One row per usable vector: its id, n, deviation, whitened, explained and identity_error.

    ``whitened`` and ``explained`` are arrays over the components, largest variance first:
    the centred grid vector projected on each and divided by the standard deviation, and each
    component's share of the total variance. n is the number of fitted rows, ``deviation`` the exact
    sum over the dimensions of (n x entry - sum of entries) squared, null beyond a long.
    ``identity_error`` is the largest entry by which the covariance of all whitened vectors differs
    from the identity. With ``by_rows`` off every distinct vector counts once in the fit.

    Unusable vectors are left out (see ``grid_vectors``); rows with repeated or missing ids
    are whitened like any other. Components without variance are left out, so equal vectors have none.
    """
    gridded = pin(grid_vectors(rows, id_column, column, scale, shift))
    weight = F.count(F.lit(1)).alias("weight")
    distinct = pin(gridded.groupBy("key").agg(F.first("x").alias("x"), weight))
    named = gridded.select(F.col("row_id").alias(id_column), "key")

    def weights(batch: pa.RecordBatch) -> np.ndarray:
        counts = batch.column("weight").to_numpy()
        return counts if by_rows else np.ones_like(counts)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        w = weights(batch)
        return np.append(w @ _matrix(batch.column("x")), w.sum())

    total = _total(distinct, sums)
    shape = "deviation long, whitened array<double>"
    if total is None:
        return named.select(id_column, F.lit(0).cast("long").alias("n"), *_nothing(shape), F.array().cast("array<double>").alias("explained"),
                            F.lit(None).cast("double").alias("identity_error"))
    s, n = total[:-1], int(total[-1])

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        centred = _centred(_matrix(batch.column("x")), n, s)
        return ((centred * weights(batch)[:, None]).T @ centred).ravel()

    spread = _total(distinct, covariance).reshape(len(s), len(s)) / n
    values, vectors = components(spread, most)
    projection = vectors / np.sqrt(values)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            white = _centred(x, n, s) @ projection
            ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            yield pa.record_batch([batch.column("key"), batch.column("weight"), pa.array(_deviations(x, n, s), pa.int64()),
                                   pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["key", "weight", "deviation", "whitened"])

    white = pin(distinct.mapInArrow(transform, f"key binary, weight long, {shape}"))

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        y, w = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, -1), weights(batch)
        return np.concatenate((w @ y, ((y * w[:, None]).T @ y).ravel()))

    error = None
    if len(values):
        found = _total(white, moments) / n
        mean, square = found[:len(values)], found[len(values):].reshape(len(values), -1)
        error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(spread)]).cast("array<double>")
    return _join_back(named, white, n).select(id_column, F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                                              F.lit(error).cast("double").alias("identity_error"))


def _nothing(shape: str) -> list[Column]:
    return [F.lit(None).cast(kind).alias(name) for name, kind in (field.split() for field in shape.split(", "))]


def by_component(found: DataFrame) -> DataFrame:
    """One row per vector and component (from 1) instead of arrays."""
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select("*", both).drop("whitened", "explained").withColumns(
        {"component": F.col("at") + 1, "whitened": F.col("c.whitened"), "explained": F.col("c.explained")}).drop("at", "c")
