"""Batch business changes: queues of requests applied as if one at a time in seq order.

Each operator takes the shop (whose ``requests`` table holds the queue) and
returns an :class:`Applied`: one outcome row per request, the changed tables,
and the row changes it caused. A rejected request changes nothing.

Sequential effects are computed with set operations rather than a loop:
"the first valid request for a key wins" is a minimum seq per key, "the last
accepted update wins" a maximum, running stock is a distributed running sum,
and new ids are the largest existing id plus the rank among accepted requests.
Requests that move stock, and queues of several kinds, decide each other one by
one; ``interleaved`` settles those in rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.ranking import row_numbers
from mercato.schema import ROW_IMAGE, STORED_NAMES
from mercato.shop import Shop

OUTCOME_COLUMNS = ("seq", "accepted", "reason")


@dataclass
class Applied:
    """The result of applying a queue: per-request outcomes, new tables and emitted row changes."""

    outcome: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    changes: DataFrame | None = None


def requests_of(shop: Shop, kind: str) -> DataFrame:
    return shop.requests.filter(F.col("kind") == kind)


def first_failing(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that fails (condition true), or null."""
    out = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def has_key(df: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None,
            name: str = "_found") -> DataFrame:
    """Add boolean ``name``: the row's ``column`` value occurs in ``parent``, of which only the values asked for are kept."""
    keys = (parent.select(F.col(parent_column or column).alias(column)).join(df.select(column).distinct(), column, "left_semi")
            .distinct().withColumn(name, F.lit(True)))
    return df.join(keys, column, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def first_seq(df: DataFrame, keys: Sequence[str], when: Column, name: str) -> DataFrame:
    """Add ``name`` = the lowest seq among rows of the same key where ``when`` holds (null if none).

    A hot key is combined map-side by the aggregate; only one row per key meets the requests again.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    firsts = (df.filter(F.coalesce(when, F.lit(False)) & present).groupBy(*keys)
              .agg(F.min("seq").alias(name)))
    return df.join(firsts, list(keys), "left")


def number_accepted(outcome: DataFrame, start: Column, name: str, **more: Column) -> DataFrame:
    """Give accepted rows ``name`` = start + rank by seq among accepted rows; null for the others.

    Further ``column=start`` pairs number the same accepted rows into more id
    columns from one ranking (a checkout makes an order, a line, a payment and
    a shipment per accepted request).
    """
    starts = {name: start, **more}
    base = outcome.drop(*[c for c in starts if c in outcome.columns])
    accepted = base.filter(F.col("accepted"))
    numbered = row_numbers(accepted.select("seq"), [F.col("seq").asc()], name="_rank", kind="long")
    ids = numbered.select("seq", *[(s + F.col("_rank")).cast("long").alias(c) for c, s in starts.items()])
    return base.join(ids, "seq", "left")


def max_id(df: DataFrame, column: str) -> Column:
    """The largest id of a table as a scalar, 0 for an empty table."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0)).cast("long")


def image(**values: Column) -> Column:
    """A row image with the given fields set and the other fields null."""
    return F.struct(*[(values[f.name] if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in ROW_IMAGE.fields])


def no_image() -> Column:
    return F.lit(None).cast(ROW_IMAGE)


def change_rows(df: DataFrame, source: str, op: str, before: Column, after: Column, part: int = 0,
                key: Column | None = None) -> DataFrame:
    """Row changes caused by requests: request seq, its order within the request, time, table, op, images."""
    return df.select(F.col("seq").alias("request_seq"), F.lit(part).alias("part"),
                     (key if key is not None else F.lit(0)).cast("long").alias("part_key"),
                     F.col("requested_at").alias("ts"), F.lit(source).alias("source"), F.lit(op).alias("op"),
                     before.alias("before"), after.alias("after"))


def union_all(frames: Sequence[DataFrame | None]) -> DataFrame | None:
    out = None
    for df in frames:
        if df is None:
            continue
        out = df if out is None else out.unionByName(df)
    return out


def number_changes(changes: DataFrame, start: Column | None = None, first: Sequence[str] = ()) -> DataFrame:
    """Give emitted changes consecutive seqs in request order, after ``start``.

    ``first`` names columns that order the changes before the request seq, such
    as the step that applied them when a queue is applied in steps. Changes that were numbered as they were made keep their seqs.
    """
    if "seq" in changes.columns:
        return changes
    order = [F.col(c).asc() for c in first] + [F.col("request_seq").asc(), F.col("part").asc(),
                                               F.col("part_key").asc()]
    numbered = row_numbers(changes, order, name="_n", kind="long")
    base = start if start is not None else F.lit(0)
    return numbered.select((base + F.col("_n")).cast("long").alias("seq"), "ts", "source", "op", "before", "after",
                           "request_seq")


def outcome(df: DataFrame, *extra: str | Column) -> DataFrame:
    return df.select("seq", "accepted", "reason", *extra)


def store(applied: Applied, path: str) -> DataFrame:
    """Write what a queue of requests did under ``path`` and return its outcome, read back.

    The folders are ``outcome``, ``changes`` (numbered in request order; absent when the
    kind emits none) and ``tables/<stored name>`` for each changed table.
    """
    spark = applied.outcome.sparkSession
    applied.outcome.write.parquet(f"{path}/outcome")
    for name, table in applied.tables.items():
        table.write.parquet(f"{path}/tables/{STORED_NAMES.get(name, name)}")
    if applied.changes is not None:
        number_changes(applied.changes).write.parquet(f"{path}/changes")
    return spark.read.parquet(f"{path}/outcome")
