"""Catalog, order, grouping, window, set, scalar and search reports against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from mercato.operators import catalog, grouping, search, text, windows


def test_label_replaces_rollup_nulls(odd_shop):
    labelled = grouping.category_status_rollup(odd_shop, label="(all)")
    total = labelled.filter((F.col("category_name") == "(all)") & (F.col("order_status") == "(all)")).count()
    assert total == 1
    assert labelled.filter(F.col("category_name").isNull() | F.col("order_status").isNull()).count() == 0


def test_true_oldest_is_the_earliest_order(odd_shop):
    rows = windows.first_last_order(odd_shop, true_oldest=True)
    earliest = (odd_shop.orders.groupBy("customer_id")
                .agg(F.min_by("order_id", F.struct("order_date", "order_id")).alias("e")))
    bad = rows.join(earliest, "customer_id").filter(F.col("oldest_order") != F.col("e")).count()
    assert bad == 0


def test_same_price_pairs_split_hot_prices_exactly(odd_shop):
    # A bucket size of two rows forces every shared price onto several tasks.
    split = catalog.same_price_pairs(odd_shop, rows_per_task=2)
    whole = catalog.same_price_pairs(odd_shop, rows_per_task=10**9)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_calendar_age_borrows_from_the_earlier_month(spark):
    import datetime as dt

    from mercato.functions import calendar_age
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2025, 7, 31),), (dt.date(2025, 7, 1),)],
                               "d date")
    y, m, d = calendar_age("d", dt.date(2024, 3, 1))
    got = [tuple(r) for r in df.select(y, m, d).collect()]
    assert got == [(0, 1, 1), (-1, -4, -30), (-1, -4, 0)]


def test_fulltext_scores_repeats_and_needs_every_term(spark):
    from mercato.shop import Shop
    rows = [(1, "Gear gear box", 1.0), (2, "gear", 2.0), (3, "box", 3.0), (4, "", 4.0), (5, None, 5.0)]
    products = spark.createDataFrame(rows, "product_id long, product_name string, price double")
    shop = Shop({"products": products})
    got = {r.product_id: r.relevance for r in search.fulltext_search(shop, "gear", k=None).collect()}
    assert set(got) == {1, 2}
    assert abs(got[2] - 0.0608) < 1e-4 and got[1] > got[2]
    both = search.fulltext_search(shop, "Box GEAR", k=None).collect()
    assert [r.product_id for r in both] == [1]
