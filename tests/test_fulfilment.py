"""Seller fulfilment against DuckDB, and medians from counts against plain medians."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest

from mercato.operators.fulfilment import SELLER_FULFILMENT_SQL, median_of_counts, seller_fulfilment


def test_equals_sql(odd_shop, odd_duck):
    found = {r.seller_id: tuple(r)[1:] for r in seller_fulfilment(odd_shop).collect()}
    wanted = {row[0]: row[1:] for row in odd_duck.execute(SELLER_FULFILMENT_SQL).fetchall()}
    assert found.keys() == wanted.keys()
    assert all(found[seller] == pytest.approx(wanted[seller]) for seller in wanted)


def test_medians_from_counts(spark):
    pick = random.Random(3)
    groups = {g: [pick.randrange(-5, 12) for _ in range(1 + g % 7 + 400 * (g == 0))] for g in range(30)}
    counts = [(g, value, n) for g, values in groups.items() for value, n in Counter(values).items()]
    found = median_of_counts(spark.createDataFrame(counts, "g long, value int, n long"), "g", "value", "n")
    assert {r.g: r.median for r in found.collect()} == {g: statistics.median(values) for g, values in groups.items()}
