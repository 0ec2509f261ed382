"""Leaving rows out before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places in the bitmap of hashed keys: 8 MB when broadcast, whatever the number of keys.
PLACES = 1 << 26


def likely(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, told by a bitmap of hashed keys; no other row is dropped."""
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    taken = keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_taken"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_taken", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.join(F.broadcast(taken), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return placed.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, which holds no key twice.

    A join of wide rows so shuffles little more than it keeps. With many more keys than
    ``PLACES`` the bitmap spares less, but the rows stay exact.
    """
    # A semi-join would be moved before the bitmap.
    return likely(rows, keys, key).join(keys.select(key), key).select(*rows.columns)
