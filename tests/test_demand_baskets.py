"""Restock plans against the demand that followed, and basket pairs against DuckDB and brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mercato.operators.baskets import BASKET_PAIRS_SQL, basket_pairs, pairs_within
from mercato.operators.demand import restock_plan
from mercato.shop import Shop
from table_checks import data_dir


def demand(shop: Shop, first: dt.date, last: dt.date) -> dict[int, int]:
    rows = shop.order_items.join(shop.orders.where(F.col("order_date").between(first, last)).select("order_id"), "order_id")
    return {r.product_id: r.n for r in rows.groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_last_month(spark, name):
    shop = Shop.read(spark, data_dir(name))
    plan = restock_plan(shop).collect()
    june = demand(shop, dt.date(2025, 6, 1), dt.date(2025, 6, 30))
    may = demand(shop, dt.date(2025, 5, 2), dt.date(2025, 5, 31))
    error = sum(abs(r.backtest_units - june.get(r.product_id, 0)) for r in plan)
    assert error < sum(abs(may.get(r.product_id, 0) - june.get(r.product_id, 0)) for r in plan)
    assert len(plan) == shop.products.count()
    stock = Counter()
    for r in shop.inventory.collect():
        stock[r.product_id] += r.stock
    assert all(r.stock == stock[r.product_id] and r.to_order == max(0, math.ceil(r.forecast_units - r.stock)) for r in plan)
    assert all(r.forecast_units >= 0 and r.backtest_units >= 0 for r in plan)


def test_later_orders_do_not_change_the_backtest(small_shop):
    early = small_shop.replace(orders=small_shop.orders.where("order_date < '2025-06-01'"))
    before, after = ({r.product_id: r.backtest_units for r in restock_plan(shop).collect()} for shop in (early, small_shop))
    assert before == after


def test_basket_pairs_equal_sql(odd_shop, odd_duck):
    found = {tuple(r)[:5]: r.lift for r in basket_pairs(odd_shop).collect()}
    wanted = {row[:5]: row[5] for row in odd_duck.execute(BASKET_PAIRS_SQL).fetchall()}
    assert found.keys() == wanted.keys()
    assert all(found[k] == pytest.approx(wanted[k]) for k in wanted)


def test_large_baskets_are_cut_without_losing_pairs(spark):
    baskets = {1: range(1_500), 2: range(0, 90, 3), 3: [5], 4: [7, 8]}
    rows = spark.createDataFrame([(order, product) for order, products in baskets.items() for product in products], "order_id long, product_id long")
    wanted = Counter(pair for products in baskets.values() for pair in combinations(products, 2))
    found = pairs_within(rows, piece=100)
    assert found.count() == len(wanted)
    assert {(r.product_a, r.product_b): r.baskets for r in found.where("baskets > 1").collect()} == {pair: n for pair, n in wanted.items() if n > 1}
