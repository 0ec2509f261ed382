"""Consistent loads, renumbered and cascading keys, and order versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato import schema
from mercato.operators import history
from mercato.operators.changes import keys
from mercato.shop import Shop
from table_checks import assert_same_rows


def test_renumbered_keys_equal_sql_and_stay(spark, odd_shop, odd_duck, tmp_path):
    assert_same_rows(keys.renumber_keys(odd_shop, f"{tmp_path}/once"), odd_duck, keys.RENUMBER_KEYS_SQL)
    again = keys.renumber_keys(Shop.read(spark, f"{tmp_path}/once/tables"), f"{tmp_path}/twice")
    assert again.where("old_id <> new_id").count() == 0
    stored = spark.read.parquet(f"{tmp_path}/once/tables/shop_orders.parquet").join(
        spark.read.parquet(f"{tmp_path}/once/maps/orders").withColumnRenamed("new_id", "order_id"), ["old_id", "order_id"])
    assert stored.count() == odd_shop.orders.where("order_id IS NOT NULL").count(), "each stored row names its old key"
    for name in schema.TABLES:
        before, after = (Shop.read(spark, f"{tmp_path}/{run}/tables").table(name) for run in ("once", "twice"))
        assert before.exceptAll(after).count() == 0 and before.count() == after.count() == odd_shop.table(name).count()


def test_product_keys_cascade_to_all_children(spark, odd_shop):
    mapping = odd_shop.products.select(F.col("product_id").alias("old_id"), (F.col("product_id") + 1_000_000).alias("new_id"))
    moved = keys.cascade_key_updates(odd_shop, mapping, parent="products")
    assert set(moved) == {"products", "orders", "order_items", "inventory"}
    for name, table in moved.items():
        known = odd_shop.table(name).join(odd_shop.products.select("product_id"), "product_id", "left_semi").count()
        assert table.where("product_id > 1000000").count() == known and table.count() == odd_shop.table(name).count()


def test_order_versions_equal_sql_and_replays_add_nothing(spark, odd_shop, odd_duck, tmp_path):
    versions = history.order_versions(odd_shop, f"{tmp_path}/all")
    assert_same_rows(versions, odd_duck, history.ORDER_VERSIONS_SQL)
    again = history.order_versions(odd_shop, f"{tmp_path}/again", earlier=f"{tmp_path}/all")
    assert again.exceptAll(versions).count() == 0 and again.count() == versions.count()


def test_late_changes_and_any_past_state(spark, odd_shop, tmp_path):
    odd = odd_shop.replace(changes=odd_shop.changes.where("seq % 2 = 1"))
    history.order_versions(odd, f"{tmp_path}/odd")
    late = history.order_versions(odd_shop, f"{tmp_path}/late", earlier=f"{tmp_path}/odd")
    whole = history.order_versions(odd_shop, f"{tmp_path}/whole")
    assert late.exceptAll(whole).count() == 0 and late.count() == whole.count()

    orders = {r.order_id: tuple(r) for r in odd_shop.orders.collect()}
    feed = {r.seq: r for r in odd_shop.changes.where("source = 'orders'").collect()}
    middle = sorted(feed)[len(feed) // 2]
    for seq in sorted(feed):
        change = feed[seq]
        order = next((image.order_id for image in (change.after, change.before) if image and image.order_id is not None), None)
        if seq > middle or order is None:
            continue
        if change.op == "DELETE":
            orders.pop(order, None)
        else:
            orders[order] = (order, *[change.after[c] if change.after else None for c in schema.ORDERS.names[1:]])
    assert {r.order_id: tuple(r) for r in history.orders_after(whole, middle).collect()} == orders
