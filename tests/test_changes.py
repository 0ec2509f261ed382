"""Batch changes against a plain sequential model that applies the requests one at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators.changes import catalog, checkout, parties
from mercato.operators.changes import orders as order_changes
from mercato.operators.changes.keys import insert_missing
from mercato.shop import Shop
from sequential_model import Model


@pytest.fixture(scope="module")
def model(odd_shop):
    return Model(odd_shop)


def _outcomes(applied, *extra):
    return {r.seq: (r.accepted, r.reason, *[r[c] for c in extra])
            for r in applied.outcome.select("seq", "accepted", "reason", *extra).collect()}


CASES = [
    ("add_customers", parties.add_customers, ("customer_id",)),
    ("remove_customers", parties.remove_customers, ()),
    ("add_sellers", parties.add_sellers, ("seller_id",)),
    ("remove_sellers", parties.remove_sellers, ()),
    ("add_products", catalog.add_products, ("product_id",)),
    ("update_products", catalog.update_products, ()),
    ("remove_products", catalog.remove_products, ()),
    ("add_inventory", catalog.add_inventory, ("inventory_id",)),
    ("remove_inventory", catalog.remove_inventory, ()),
    ("set_stock", checkout.set_stock, ("product_id", "rows_set")),
    ("restock_products", checkout.restock_products, ("product_id", "stock_after")),
    ("mark_cancelled", order_changes.mark_cancelled, ("old_status",)),
    ("cancel_orders", order_changes.cancel_orders, ("product_id", "restored_units")),
    ("record_payments", order_changes.record_payments, ("order_status",)),
    ("add_shippings", order_changes.add_shippings, ("shipping_date",)),
    ("record_returns", order_changes.record_returns, ("shipments_updated",)),
    ("add_orders", order_changes.add_orders, ("order_id",)),
    ("add_order_items", order_changes.add_order_items, ("total_price",)),
    ("place_orders", checkout.place_orders, ("order_id", "total_price")),
]


@pytest.mark.parametrize("name,fn,extra", CASES, ids=[c[0] for c in CASES])
def test_outcomes_match_sequential_model(name, fn, extra, odd_shop, model):
    got = _outcomes(fn(odd_shop), *extra)
    want = getattr(model, name)()
    assert set(got) == set(want)
    wrong = [(seq, got[seq], want[seq]) for seq in sorted(want) if got[seq] != want[seq]]
    assert not wrong, f"{len(wrong)} requests differ, first: {wrong[:3]}"


def test_assign_ids_are_contiguous_after_the_largest_id(odd_shop, model):
    got = {r.seq: r.new_id for r in parties.assign_customer_ids(odd_shop).collect()}
    assert got == model.assign_ids()


def _tiny_shop(spark, stock_rows, requests):
    inventory = spark.createDataFrame(
        [(i, pid, s, 1, dt.date(2025, 1, 1)) for i, (pid, s) in enumerate(stock_rows, 1)],
        "inventory_id long, product_id long, stock int, warehouse_id int, last_stock_date date")
    products = spark.createDataFrame([(1, "Gear", Decimal("2.50"), Decimal("1.00"), 1)],
                                     "product_id long, product_name string, price decimal(10,2), "
                                     "cogs decimal(10,2), category_id long")
    customers = spark.createDataFrame([(1, "Ann", "Lee", "Chile", None)],
                                      "customer_id long, first_name string, last_name string, state string, "
                                      "address string")
    sellers = spark.createDataFrame([(1, "S")], "seller_id long, seller_name string")
    orders = spark.createDataFrame([(10, dt.date(2025, 1, 1), 1, "Pending", 1, 1)],
                                   "order_id long, order_date date, customer_id long, order_status string, "
                                   "product_id long, seller_id long")
    empty_lines = spark.createDataFrame([], "order_item_id long, order_id long, product_id long, quantity int, "
                                            "price_per_unit decimal(10,2), total_price decimal(12,2)")
    payments = spark.createDataFrame([], "payment_id long, payment_date date, payment_mode string, "
                                         "payment_status string, order_id long")
    shippings = spark.createDataFrame([], "shipping_id long, order_id long, delivery_status string, "
                                          "shipping_date date, return_date date")
    from mercato.schema import REQUESTS
    reqs = spark.createDataFrame(
        [{**{f.name: None for f in REQUESTS.fields}, **r, "kind": "place_order",
          "requested_at": dt.datetime(2025, 7, 1, 12, 0)} for r in requests], REQUESTS)
    categories = spark.createDataFrame([(1, "Tools")], "category_id long, category_name string")
    return Shop({"categories": categories, "inventory": inventory, "products": products, "customers": customers, "sellers": sellers,
                 "orders": orders, "order_items": empty_lines, "payments": payments, "shippings": shippings,
                 "requests": reqs})


def test_checkout_skips_refused_requests_when_using_stock(spark):
    # Stock 5: requests for 4, 3 and 1 accept the first and the third; an unknown customer uses no stock.
    shop = _tiny_shop(spark, [(1, 5), (1, 9)], [
        {"seq": 1, "product_id": 1, "quantity": 4, "customer_id": 1, "seller_id": 1},
        {"seq": 2, "product_id": 1, "quantity": 3, "customer_id": 1, "seller_id": 1},
        {"seq": 3, "product_id": 1, "quantity": 1, "customer_id": 99, "seller_id": 1},
        {"seq": 4, "product_id": 1, "quantity": 1, "customer_id": 1, "seller_id": 1},
        {"seq": 5, "product_id": 1, "quantity": 0, "customer_id": 1, "seller_id": 1},
    ])
    applied = checkout.place_orders(shop)
    got = {r.seq: (r.accepted, r.reason, r.order_id) for r in applied.outcome.collect()}
    assert got == {1: (True, None, 11), 2: (False, "insufficient_stock", None),
                   3: (False, "unknown_customer", None), 4: (True, None, 12), 5: (False, "bad_quantity", None)}
    stock = sorted(r.stock for r in applied.tables["inventory"].collect())
    assert stock == [0, 4]
    new_orders = applied.tables["orders"].filter(F.col("order_id") > 10).collect()
    assert {r.order_status for r in new_orders} == {"Shipped"}
    feed = applied.changes.groupBy("source", "op").count().collect()
    # Each accepted request changes both stock rows.
    assert {(r.source, r.op): r["count"] for r in feed} == {
        ("orders", "INSERT"): 2, ("orders", "UPDATE"): 2, ("order_items", "INSERT"): 2,
        ("payments", "INSERT"): 2, ("inventory", "UPDATE"): 4}


def test_checkout_fold_carries_stock_across_arrow_batches(spark, odd_shop, model):
    # Batches of three rows split most products' requests over several batches.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        got = _outcomes(checkout.place_orders(odd_shop), "order_id", "total_price")
    finally:
        spark.conf.set(key, previous)
    want = model.place_orders()
    wrong = [(seq, got[seq], want[seq]) for seq in sorted(want) if got[seq] != want[seq]]
    assert set(got) == set(want) and not wrong, f"{len(wrong)} requests differ, first: {wrong[:3]}"


def test_insert_missing_keeps_targets_and_takes_the_first_new_row(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    rows = spark.createDataFrame([(3, 2, "x"), (1, 3, "y"), (2, 3, "z"), (5, 3, "w")], "seq long, id long, v string")
    got = sorted(tuple(r) for r in insert_missing(target, rows, "id").collect())
    assert got == [(1, "a"), (2, "b"), (3, "y")]
