"""The distributed ranking helpers against brute force, with a hot group spread over many partitions."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from mercato.operators.ranking import dense_ranks, ntiles, ranks, row_numbers, running_sums


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    # One group holds most rows; a null group and small groups sit beside it; values repeat and some are null.
    for i in range(600):
        out.append((i, "hot", rng.choice([1, 2, 2, 3, 5, 8, None])))
    for i in range(600, 660):
        out.append((i, rng.choice(["a", "b", None]), rng.choice([4, 4, 6, None])))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "id int, grp string, v int")


def _sort_key(r):
    # Ascending value with nulls first, then id: the total order the tests ask for.
    return (r[2] is not None, r[2] if r[2] is not None else 0, r[0])


def _groups(rows):
    key = lambda r: (r[1] is not None, r[1] or "")
    for _, members in itertools.groupby(sorted(rows, key=key), key=key):
        yield sorted(members, key=_sort_key)


def _order():
    return [F.col("v").asc_nulls_first(), F.col("id").asc()]


def test_row_numbers_per_group(df, rows):
    got = {r.id: r.n for r in row_numbers(df, _order(), by=["grp"], name="n", partitions=7).collect()}
    want = {r[0]: i + 1 for members in _groups(rows) for i, r in enumerate(members)}
    assert got == want


def test_global_row_numbers(df, rows):
    got = {r.id: r.n for r in row_numbers(df, _order(), name="n", partitions=5).collect()}
    assert got == {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=_sort_key))}


def test_ranks_and_dense_ranks(df, rows):
    numbered = row_numbers(df, _order(), by=["grp"], name="row_number", partitions=7)
    got_rank = {r.id: r["rank"] for r in ranks(numbered, ["v"], by=["grp"]).collect()}
    got_dense = {r.id: r.dense_rank for r in
                 dense_ranks(df, [F.col("v").asc_nulls_first()], ["v"], by=["grp"], partitions=3).collect()}
    want_rank, want_dense = {}, {}
    for members in _groups(rows):
        values = [m[2] for m in members]
        distinct = sorted(set(values), key=lambda v: (v is not None, v or 0))
        for i, m in enumerate(members):
            want_rank[m[0]] = values.index(m[2]) + 1
            want_dense[m[0]] = distinct.index(m[2]) + 1
    assert got_rank == want_rank
    assert got_dense == want_dense


def test_ntiles_match_sql_ntile(df, rows):
    got = {r.id: r.ntile for r in ntiles(df, _order(), 4, by=["grp"], partitions=7).collect()}
    want = {}
    for members in _groups(rows):
        n = len(members)
        q, r = divmod(n, 4)
        sizes = [q + 1] * r + [q] * (4 - r)
        bounds = list(itertools.accumulate(sizes))
        for i, m in enumerate(members):
            want[m[0]] = next(t + 1 for t, b in enumerate(bounds) if i < b)
    assert got == want


def test_running_sums_per_group(df, rows):
    got = {r.id: r.total for r in
           running_sums(df, _order(), {"total": F.coalesce(F.col("v"), F.lit(0))}, by=["grp"], partitions=7).collect()}
    want = {}
    for members in _groups(rows):
        acc = 0
        for m in members:
            acc += m[2] or 0
            want[m[0]] = acc
    assert got == want
    assert not math.isnan(sum(got.values()))
