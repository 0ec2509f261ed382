"""Catalog and stock changes: products, inventory rows, stock counts and restocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.changes import (Applied, change_rows, first_failing, first_seq, has_key, image, max_id,
                                       no_image, number_accepted, outcome, requests_of)
from mercato.operators.changes.stock import stock_image
from mercato.schema import DEFAULT_AS_OF
from mercato.session import pin
from mercato.shop import Shop


def add_products(shop: Shop) -> Applied:
    """Add catalog products; negative money, selling below cost, missing values, taken names and
    unknown categories are refused. The first valid request for a free name takes it."""
    reqs = has_key(requests_of(shop, "add_product"), shop.categories, "category_id", name="_cat")
    reqs = has_key(reqs, shop.products, "product_name", name="_taken")
    missing = (F.col("product_name").isNull() | F.col("price").isNull() | F.col("cogs").isNull()
               | F.col("category_id").isNull())
    negative = (F.col("price") < 0) | (F.col("cogs") < 0)
    below = F.col("price") < F.col("cogs")
    valid_but_name = (~F.coalesce(negative, F.lit(False)) & ~F.coalesce(below, F.lit(False)) & ~missing
                      & ~F.col("_taken") & F.col("_cat"))
    reqs = first_seq(reqs, ["product_name"], valid_but_name, "_first")
    reason = first_failing((negative, "negative_money"), (below, "below_cost"), (missing, "missing_value"),
                           (F.col("_taken") | (F.col("seq") > F.col("_first")), "name_taken"),
                           (~F.col("_cat"), "unknown_category"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    numbered = number_accepted(decided, max_id(shop.products, "product_id"), "product_id")
    new_rows = numbered.filter("accepted").select("product_id", "product_name", "price", "cogs", "category_id")
    return Applied(outcome(numbered, "product_id"), {"products": shop.products.unionByName(new_rows)})


def _name_holders(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Intervals during which a product holds a name: product_id, name, start seq, end seq (null: open)."""
    original = products.select("product_id", F.col("product_name").alias("name"), F.lit(-1).cast("long")
                               .alias("start"))
    renamed = accepted.select("product_id", F.col("product_name").alias("name"), F.col("seq").alias("start"))
    events = original.unionByName(renamed)
    nxt = Window.partitionBy("product_id").orderBy("start")
    return events.withColumn("end", F.lead("start").over(nxt))


def update_products(shop: Shop) -> Applied:
    """Overwrite products' name, price, cost and category; the last accepted request per product wins.

    A name is taken when another product holds it at the moment of the request,
    which depends on the renames accepted before it. The accepted set is found
    by iterating: each round decides every request from the previous round's
    decisions for earlier requests, so after k rounds the first k links of every
    chain are final; iteration stops when nothing changes.
    """
    reqs = has_key(requests_of(shop, "update_product"), shop.products, "product_id", name="_exists")
    reqs = has_key(reqs, shop.categories, "category_id", name="_cat")
    missing = (F.col("product_name").isNull() | F.col("price").isNull() | F.col("cogs").isNull()
               | F.col("category_id").isNull())
    negative = (F.col("price") < 0) | (F.col("cogs") < 0)
    static = reqs.withColumn("_missing", missing).withColumn("_negative", F.coalesce(negative, F.lit(False)))
    static = pin(static.withColumn("_candidate", F.col("_exists") & ~F.col("_missing") & ~F.col("_negative")))
    candidates = static.filter("_candidate").select("seq", "product_id", "product_name")

    def taken_given(accepted: DataFrame) -> DataFrame:
        holders = _name_holders(shop.products.select("product_id", "product_name"), accepted)
        r = candidates.alias("r")
        h = holders.alias("h")
        cond = ((F.col("h.name") == F.col("r.product_name")) & (F.col("h.product_id") != F.col("r.product_id"))
                & (F.col("h.start") < F.col("r.seq")) & (F.col("h.end").isNull() | (F.col("h.end") > F.col("r.seq"))))
        return r.join(h, cond, "left_semi").select("seq")

    decided_ok = static.filter(F.col("_candidate") & F.col("_cat")).select("seq", "product_id", "product_name")
    accepted = pin(decided_ok)
    while True:
        nxt = pin(decided_ok.join(taken_given(accepted), "seq", "left_anti"))
        moved = nxt.join(accepted, "seq", "left_anti").union(accepted.join(nxt, "seq", "left_anti"))
        accepted = nxt
        if moved.isEmpty():
            break
    taken = taken_given(accepted).withColumn("_taken", F.lit(True))
    with_taken = static.join(taken, "seq", "left").withColumn("_taken", F.coalesce("_taken", F.lit(False)))
    reason = first_failing((~F.col("_exists"), "unknown_product"), (F.col("_missing"), "missing_value"),
                           (F.col("_negative"), "negative_money"), (F.col("_taken"), "name_taken"),
                           (~F.col("_cat"), "unknown_category"))
    decided = with_taken.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    last = (decided.filter("accepted").groupBy("product_id")
            .agg(F.max_by(F.struct("product_name", "price", "cogs", "category_id"), F.col("seq")).alias("_new")))
    products = (shop.products.join(last, "product_id", "left")
                .select("product_id",
                        F.coalesce("_new.product_name", "product_name").alias("product_name"),
                        F.when(F.col("_new").isNotNull(), F.col("_new.price")).otherwise(F.col("price")).alias("price"),
                        F.when(F.col("_new").isNotNull(), F.col("_new.cogs")).otherwise(F.col("cogs")).alias("cogs"),
                        F.when(F.col("_new").isNotNull(), F.col("_new.category_id")).otherwise(F.col("category_id"))
                        .alias("category_id")))
    return Applied(outcome(decided), {"products": products})


def remove_products(shop: Shop) -> Applied:
    """Delete products not referenced by order lines, order headers or stock rows."""
    reqs = has_key(requests_of(shop, "remove_product"), shop.order_items, "product_id", name="_lines")
    reqs = has_key(reqs, shop.products, "product_id", name="_exists")
    referenced = shop.orders.select("product_id").unionByName(shop.inventory.select("product_id"))
    reqs = has_key(reqs, referenced, "product_id", name="_referenced")
    reqs = first_seq(reqs, ["product_id"], F.col("_exists") & ~F.col("_lines") & ~F.col("_referenced"), "_first")
    reason = first_failing((F.col("_lines"), "has_lines"),
                           (~F.col("_exists") | (F.col("seq") > F.col("_first")), "unknown_product"),
                           (F.col("_referenced"), "referenced"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    removed = decided.filter("accepted").select("product_id")
    return Applied(outcome(decided), {"products": shop.products.join(removed, "product_id", "left_anti")})


def add_inventory(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Add stock rows; negative or missing stock and unknown products are refused."""
    reqs = has_key(requests_of(shop, "add_inventory"), shop.products, "product_id", name="_product")
    reason = first_failing((F.col("new_stock").isNull() | (F.col("new_stock") < 0), "bad_stock"),
                           (~F.col("_product"), "unknown_product"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    numbered = number_accepted(decided, max_id(shop.inventory, "inventory_id"), "inventory_id")
    added = numbered.filter("accepted").select(
        "inventory_id", "product_id", F.col("new_stock").alias("stock"),
        F.coalesce("warehouse_id", F.lit(1)).cast("int").alias("warehouse_id"),
        F.coalesce("event_date", F.lit(as_of)).alias("last_stock_date"),
        "seq", "requested_at")
    changes = change_rows(added, "inventory", "INSERT", F.lit(None), image(
        inventory_id=F.col("inventory_id"), product_id=F.col("product_id"), stock=F.col("stock"),
        warehouse_id=F.col("warehouse_id"), last_stock_date=F.col("last_stock_date")))
    changes = changes.withColumn("before", F.col("before").cast(changes.schema["after"].dataType))
    inventory = shop.inventory.unionByName(added.drop("seq", "requested_at"))
    return Applied(outcome(numbered, "inventory_id"), {"inventory": inventory}, changes)


def remove_inventory(shop: Shop) -> Applied:
    """Delete stock rows by id; the first request per existing id wins."""
    reqs = has_key(requests_of(shop, "remove_inventory"), shop.inventory, "inventory_id", name="_exists")
    reqs = first_seq(reqs, ["inventory_id"], F.col("_exists"), "_first")
    reason = first_failing((~F.col("_exists") | (F.col("seq") > F.col("_first")), "unknown_inventory"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    removed = decided.filter("accepted").select("seq", "requested_at", "inventory_id")
    gone = removed.join(shop.inventory, "inventory_id")
    changes = change_rows(gone, "inventory", "DELETE", stock_image(""), no_image(), key=F.col("inventory_id"))
    return Applied(outcome(decided), {"inventory": shop.inventory.join(removed.select("inventory_id"), "inventory_id",
                                                                       "left_anti")}, changes)
