"""Row numbers, ranks and tiles over large inputs.

A window without PARTITION BY, or over a few huge groups, runs in a single
task. These helpers spread the work instead: the rows are range-partitioned on
the sort key and sorted inside each partition, pinned to the checkpoint folder
so that recomputation sees the same partitions, numbered inside each partition,
and shifted by the row counts of the earlier partitions. The only table that
meets in one place is one row per (partition, group), whose size is bounded by
the number of partitions plus the number of groups.

The sort order must be total (end it with a key) for results to be repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import pin

_PART, _POS, _FIRST, _OFFSET, _N = "_rk_part", "_rk_pos", "_rk_first", "_rk_offset", "_rk_n"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null; the right side's key columns are dropped.

    The right side's keys are renamed first, so the join stays correct when both
    sides derive from the same DataFrame.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def row_numbers(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "row_number",
                partitions: int | None = None, with_group_size: str | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, … in ``order`` within each group of ``by`` columns.

    Numbers are of type ``kind``; a group of over two billion rows needs "long". With ``with_group_size`` the group's row count is added under that name too.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pinned = pin(ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id()))

    stats = pinned.groupBy(_PART, *by).agg(F.min(_POS).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    before = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(before), F.lit(0)))
    if with_group_size:
        whole = Window.partitionBy(*by)
        stats = stats.withColumn(with_group_size, F.sum(_N).over(whole))
    stats = stats.drop(_N)

    # Without groups there is one row per partition, so the numbered rows need no second shuffle.
    out = null_safe_join(pinned, stats if by else F.broadcast(stats), [_PART, *by])
    out = out.withColumn(name, (F.col(_OFFSET) + F.col(_POS) - F.col(_FIRST) + 1).cast(kind))
    return out.drop(_PART, _POS, _FIRST, _OFFSET)


def ranks(numbered: DataFrame, value: Sequence[str], by: Sequence[str] = (), row_number: str = "row_number",
          name: str = "rank") -> DataFrame:
    """Rank with gaps from row numbers: the row number of the first row of each tie."""
    keys = [*by, *value]
    first = numbered.groupBy(*keys).agg(F.min(row_number).alias(name))
    return null_safe_join(numbered, first, keys)


def dense_ranks(df: DataFrame, value: Sequence[Column], value_cols: Sequence[str], by: Sequence[str] = (),
                name: str = "dense_rank", partitions: int | None = None) -> DataFrame:
    """Dense rank: number the distinct values in order, then attach the number to every row."""
    distinct = df.select(*by, *value_cols).distinct()
    numbered = row_numbers(distinct, value, by=by, name=name, partitions=partitions)
    return null_safe_join(df, numbered, [*by, *value_cols])


def tile_of(row_number: Column, size: Column, tiles: int) -> Column:
    """NTILE from a row number and its group's size.

    Tiles hold ⌈n/t⌉ or ⌊n/t⌋ rows, the larger tiles first.
    """
    q = F.floor(size / tiles)
    r = size % tiles
    big = r * (q + 1)
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(row_number - big - 1, q)) + 1).cast("int")


def ntiles(df: DataFrame, order: Sequence[Column], tiles: int, by: Sequence[str] = (), name: str = "ntile",
           partitions: int | None = None) -> DataFrame:
    """NTILE(tiles) in ``order`` within ``by`` groups, without a single-task window."""
    numbered = row_numbers(df, order, by=by, name="_rk_row", partitions=partitions, with_group_size="_rk_size")
    return numbered.withColumn(name, tile_of(F.col("_rk_row"), F.col("_rk_size"), tiles)).drop("_rk_row", "_rk_size")


def running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, Column], by: Sequence[str] = (),
                 partitions: int | None = None) -> DataFrame:
    """Add running totals (this row included) in ``order`` within ``by`` groups.

    Each range partition computes its own running totals, per group, with a
    window over the rows of that partition only; the totals of earlier
    partitions of the same group are then added.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    pinned = pin(df.repartitionByRange(n, *keys).withColumn(_PART, F.spark_partition_id()))
    local = Window.partitionBy(_PART, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = pinned
    for name, value in sums.items():
        summed = summed.withColumn(f"_rs_{name}", value).withColumn(name, F.sum(f"_rs_{name}").over(local))
    totals = summed.groupBy(_PART, *by).agg(*[F.sum(f"_rs_{name}").alias(f"_tot_{name}") for name in sums])
    before = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    for name in sums:
        totals = totals.withColumn(f"_off_{name}", F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)))
    totals = totals.drop(*[f"_tot_{name}" for name in sums])
    out = null_safe_join(summed, totals, [_PART, *by])
    for name in sums:
        out = out.withColumn(name, F.col(name) + F.col(f"_off_{name}"))
    return out.drop(_PART, *[f"_rs_{name}" for name in sums], *[f"_off_{name}" for name in sums])
