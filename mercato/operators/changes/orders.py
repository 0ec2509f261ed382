"""Order-side changes: orders, lines, payments, shipments, returns and cancellations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.changes import (Applied, change_rows, first_failing, first_seq, has_key, image, no_image,
                                       outcome, requests_of)
from mercato.operators.changes.stock import stock_row_changes
from mercato.schema import DEFAULT_AS_OF, LINE_MONEY
from mercato.session import pin
from mercato.shop import Shop


def _order_image(prefix: str = "", status: str | None = None):
    return image(order_id=F.col(f"{prefix}order_id"), order_date=F.col(f"{prefix}order_date"),
                 customer_id=F.col(f"{prefix}customer_id"), seller_id=F.col(f"{prefix}seller_id"),
                 product_id=F.col(f"{prefix}product_id"),
                 order_status=F.lit(status) if status is not None else F.col(f"{prefix}order_status"))


def add_orders(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Insert orders with caller-given ids, checking the date, the key and the references."""
    reqs = (requests_of(shop, "add_order")
            .withColumn("order_date", F.coalesce("event_date", F.lit(as_of)))
            .withColumn("order_status", F.coalesce("order_status", F.lit("Pending"))))
    reqs = has_key(reqs, shop.orders, "order_id", name="_taken")
    reqs = has_key(reqs, shop.customers, "customer_id", name="_customer")
    reqs = has_key(reqs, shop.products, "product_id", name="_product")
    reqs = has_key(reqs, shop.sellers, "seller_id", name="_seller")
    future = F.col("order_date") > F.lit(as_of)
    valid_but_key = ~future & F.col("_customer") & F.col("_product") & F.col("_seller") & ~F.col("_taken")
    reqs = first_seq(reqs, ["order_id"], valid_but_key, "_first")
    reason = first_failing((future, "future_date"),
                           (F.col("order_id").isNull() | F.col("_taken") | (F.col("seq") > F.col("_first")),
                            "duplicate_id"),
                           (~F.col("_customer"), "unknown_customer"), (~F.col("_product"), "unknown_product"),
                           (~F.col("_seller"), "unknown_seller"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    added = decided.filter("accepted")
    columns = ["order_id", "order_date", "customer_id", "order_status", "product_id", "seller_id"]
    changes = change_rows(added, "orders", "INSERT", no_image(), _order_image())
    return Applied(outcome(decided, "order_id"),
                   {"orders": shop.orders.unionByName(added.select(*columns))}, changes)


def _line_image(prefix: str = ""):
    return image(order_item_id=F.col(f"{prefix}order_item_id"), order_id=F.col(f"{prefix}order_id"),
                 product_id=F.col(f"{prefix}product_id"), quantity=F.col(f"{prefix}quantity"),
                 price_per_unit=F.col(f"{prefix}price_per_unit"), total_price=F.col(f"{prefix}total_price"))


def _greedy_two_keys(candidates: DataFrame, key_a: list[str], key_b: list[str]) -> DataFrame:
    """Requests accepted when applied in seq order, each refused if an earlier accepted one shares either key.

    Decided rows are fixed round by round: a row is refused as soon as an
    earlier accepted row shares a key, and accepted once no earlier undecided
    row shares one. Each round settles at least the earliest undecided row.
    """
    undecided = pin(candidates.select("seq", *key_a, *key_b))
    accepted = None
    while not undecided.isEmpty():
        rows = undecided
        if accepted is not None:
            for key in (key_a, key_b):
                earliest = accepted.groupBy(*key).agg(F.min("seq").alias("_acc"))
                rows = rows.join(earliest, key, "left")
                rows = rows.filter(F.col("_acc").isNull() | (F.col("_acc") > F.col("seq"))).drop("_acc")
        for i, key in enumerate((key_a, key_b)):
            rows = rows.join(rows.groupBy(*key).agg(F.min("seq").alias(f"_min{i}")), key)
        now = rows.filter((F.col("seq") == F.col("_min0")) & (F.col("seq") == F.col("_min1"))).select(
            "seq", *key_a, *key_b)
        accepted = pin(now if accepted is None else accepted.unionByName(now))
        remaining = undecided.join(accepted.select("seq"), "seq", "left_anti")
        for key in (key_a, key_b):
            earliest = accepted.groupBy(*key).agg(F.min("seq").alias("_acc"))
            remaining = remaining.join(earliest, key, "left").filter(
                F.col("_acc").isNull() | (F.col("_acc") > F.col("seq"))).drop("_acc")
        undecided = pin(remaining.select("seq", *key_a, *key_b))
    if accepted is None:
        return candidates.select("seq").limit(0)
    return accepted.select("seq")


def add_order_items(shop: Shop) -> Applied:
    """Insert order lines with caller-given ids; total = quantity × the request's unit price.

    Both the line id and the (order, product) pair must be free, counting lines
    accepted earlier in the queue.
    """
    reqs = requests_of(shop, "add_order_item").withColumnRenamed("price", "price_per_unit")
    reqs = has_key(reqs, shop.order_items, "order_item_id", name="_id_taken")
    pairs = shop.order_items.select("order_id", "product_id").distinct().withColumn("_pair_taken", F.lit(True))
    reqs = reqs.join(pairs, ["order_id", "product_id"], "left").withColumn(
        "_pair_taken", F.coalesce("_pair_taken", F.lit(False)))
    reqs = has_key(reqs, shop.orders, "order_id", name="_order")
    reqs = has_key(reqs, shop.products, "product_id", name="_product")
    bad_quantity = F.col("quantity").isNull() | (F.col("quantity") <= 0)
    bad_price = F.col("price_per_unit").isNull() | (F.col("price_per_unit") < 0)
    reqs = pin(reqs.withColumn("_static", ~bad_quantity & ~bad_price & ~F.col("_id_taken") & ~F.col("_pair_taken")
                               & F.col("_order") & F.col("_product") & F.col("order_item_id").isNotNull()))
    accepted = _greedy_two_keys(reqs.filter("_static"), ["order_item_id"], ["order_id", "product_id"])
    acc = accepted.withColumn("_acc", F.lit(True))
    flagged = reqs.join(acc, "seq", "left").withColumn("_acc", F.coalesce("_acc", F.lit(False)))
    taken_ids = flagged.filter("_acc").groupBy("order_item_id").agg(F.min("seq").alias("_id_first"))
    taken_pairs = flagged.filter("_acc").groupBy("order_id", "product_id").agg(F.min("seq").alias("_pair_first"))
    flagged = flagged.join(taken_ids, "order_item_id", "left").join(taken_pairs, ["order_id", "product_id"], "left")
    reason = first_failing((bad_quantity, "bad_quantity"), (bad_price, "bad_price"),
                           (F.col("order_item_id").isNull() | F.col("_id_taken") | (F.col("_id_first") < F.col("seq")),
                            "duplicate_id"),
                           (F.col("_pair_taken") | (F.col("_pair_first") < F.col("seq")), "duplicate_product"),
                           (~F.col("_order"), "unknown_order"), (~F.col("_product"), "unknown_product"))
    decided = flagged.withColumn("reason", F.when(F.col("_acc"), F.lit(None)).otherwise(
        F.coalesce(reason, F.lit("duplicate_id")))).withColumn("accepted", F.col("_acc"))
    total = (F.col("quantity") * F.col("price_per_unit")).cast(LINE_MONEY)
    decided = decided.withColumn("total_price", F.when(F.col("accepted"), total))
    added = decided.filter("accepted")
    columns = ["order_item_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price"]
    changes = change_rows(added, "order_items", "INSERT", no_image(), _line_image())
    return Applied(outcome(decided, "total_price"),
                   {"order_items": shop.order_items.unionByName(added.select(*columns))}, changes)


def mark_cancelled(shop: Shop) -> Applied:
    """Set an order's status to Cancelled from any status, stock untouched."""
    reqs = requests_of(shop, "mark_cancelled").drop("order_status")
    reqs = reqs.join(shop.orders.select("order_id", F.col("order_status").alias("_status"),
                                        "order_date", "customer_id", "seller_id", "product_id")
                     .withColumnRenamed("product_id", "_product_id")
                     .withColumnRenamed("customer_id", "_customer_id")
                     .withColumnRenamed("seller_id", "_seller_id"), "order_id", "left")
    reqs = first_seq(reqs, ["order_id"], F.col("_status").isNotNull(), "_first")
    reason = first_failing((F.col("_status").isNull(), "unknown_order"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = decided.withColumn("old_status", F.when(F.col("accepted"), F.when(
        F.col("seq") == F.col("_first"), F.col("_status")).otherwise(F.lit("Cancelled"))))
    accepted = decided.filter("accepted")
    cancelled = accepted.select("order_id").distinct().withColumn("_cancel", F.lit(True))
    orders = (shop.orders.join(cancelled, "order_id", "left")
              .withColumn("order_status", F.when(F.col("_cancel"), F.lit("Cancelled")).otherwise(F.col("order_status")))
              .drop("_cancel"))
    img = dict(order_id=F.col("order_id"), order_date=F.col("order_date"), customer_id=F.col("_customer_id"),
               seller_id=F.col("_seller_id"), product_id=F.col("_product_id"))
    changes = change_rows(accepted, "orders", "UPDATE", image(**img, order_status=F.col("old_status")),
                          image(**img, order_status=F.lit("Cancelled")))
    return Applied(outcome(decided, "old_status"), {"orders": orders}, changes)


def _first_free_id(reqs: DataFrame, id_col: str, existing: DataFrame, ok: str) -> DataFrame:
    """Requests with ``_dup``: the id is taken already or by an earlier request that passes ``ok``."""
    reqs = has_key(reqs, existing, id_col, name="_taken")
    reqs = first_seq(reqs, [id_col], F.col(ok) & ~F.col("_taken"), "_first")
    return reqs.withColumn("_dup", F.col(id_col).isNull() | F.col("_taken")
                           | F.coalesce(F.col("seq") > F.col("_first"), F.lit(False)))


def payment_rows(requests: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Payment requests as payments rows, defaults applied: date as_of, Credit Card, Completed."""
    return requests.select(
        "seq", "requested_at", "payment_id", F.coalesce("event_date", F.lit(as_of)).alias("payment_date"),
        F.coalesce("payment_mode", F.lit("Credit Card")).alias("payment_mode"),
        F.coalesce("payment_status", F.lit("Completed")).alias("payment_status"), "order_id")


def _payment_image(prefix: str = ""):
    return image(payment_id=F.col(f"{prefix}payment_id"), payment_date=F.col(f"{prefix}payment_date"),
                 payment_mode=F.col(f"{prefix}payment_mode"), payment_status=F.col(f"{prefix}payment_status"),
                 order_id=F.col(f"{prefix}order_id"))


def record_payments(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Insert payments; a Completed payment moves a Pending order to Shipped."""
    reqs = payment_rows(requests_of(shop, "record_payment"), as_of)
    reqs = has_key(reqs, shop.orders, "order_id", name="_order")
    reqs = _first_free_id(reqs, "payment_id", shop.payments, "_order")
    reason = first_failing((F.col("_dup"), "duplicate_id"), (~F.col("_order"), "unknown_order"))
    decided = pin(reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    accepted = decided.filter("accepted")
    first_paid = (accepted.filter(F.col("payment_status") == "Completed").groupBy("order_id")
                  .agg(F.min("seq").alias("_paid_seq"), F.min_by("requested_at", "seq").alias("_paid_at")))
    orders = shop.orders.select("order_id", F.col("order_status").alias("_status"))
    status_after = F.when(F.col("accepted"), F.when(
        (F.col("_status") == "Pending") & (F.col("_paid_seq") <= F.col("seq")), F.lit("Shipped"))
        .otherwise(F.col("_status")))
    out = (decided.join(orders, "order_id", "left").join(first_paid, "order_id", "left")
           .withColumn("order_status", status_after))
    shipped = (shop.orders.filter(F.col("order_status") == "Pending")
               .join(first_paid, "order_id"))
    new_orders = (shop.orders.join(first_paid.select("order_id", F.lit(True).alias("_paid")), "order_id", "left")
                  .withColumn("order_status", F.when(F.col("_paid") & (F.col("order_status") == "Pending"),
                                                     F.lit("Shipped")).otherwise(F.col("order_status")))
                  .drop("_paid"))
    columns = ["payment_id", "payment_date", "payment_mode", "payment_status", "order_id"]
    pay_changes = change_rows(accepted, "payments", "INSERT", no_image(), _payment_image())
    order_changes = change_rows(shipped.withColumnRenamed("_paid_seq", "seq").withColumnRenamed("_paid_at",
                                                                                                "requested_at"),
                                "orders", "UPDATE", _order_image(), _order_image(status="Shipped"), part=1)
    return Applied(outcome(out, "order_status"),
                   {"payments": shop.payments.unionByName(accepted.select(*columns)), "orders": new_orders},
                   pay_changes.unionByName(order_changes))


def add_shippings(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Insert Pending shipments for existing orders with caller-given ids."""
    reqs = (requests_of(shop, "add_shipping")
            .withColumn("shipping_date", F.coalesce("event_date", F.lit(as_of))))
    reqs = has_key(reqs, shop.orders, "order_id", name="_order")
    reqs = _first_free_id(reqs, "shipping_id", shop.shippings, "_order")
    reason = first_failing((F.col("_dup"), "duplicate_id"), (~F.col("_order"), "unknown_order"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = decided.withColumn("shipping_date", F.when(F.col("accepted"), F.col("shipping_date")))
    added = decided.filter("accepted").select(
        "shipping_id", "order_id", F.lit("Pending").alias("delivery_status"), "shipping_date",
        F.lit(None).cast(T.DateType()).alias("return_date"))
    return Applied(outcome(decided, "shipping_date"), {"shippings": shop.shippings.unionByName(added)})


def record_returns(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Stamp a return date and Delivered on all of an order's shipments; a later return overwrites the date."""
    per_order = shop.shippings.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"),
                                                       F.max("shipping_date").alias("_last_shipped"))
    reqs = (requests_of(shop, "record_return").withColumn("return_date", F.coalesce("event_date", F.lit(as_of)))
            .join(per_order, "order_id", "left"))
    reason = first_failing((F.col("_n").isNull(), "no_shipping"),
                           (F.col("_last_shipped") > F.col("return_date"), "return_before_shipping"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = decided.withColumn("shipments_updated", F.when(F.col("accepted"), F.col("_n")).cast("int"))
    last = (decided.filter("accepted").groupBy("order_id")
            .agg(F.max_by("return_date", "seq").alias("_returned")))
    shippings = (shop.shippings.join(last, "order_id", "left")
                 .select("shipping_id", "order_id",
                         F.when(F.col("_returned").isNotNull(), F.lit("Delivered")).otherwise(F.col("delivery_status"))
                         .alias("delivery_status"),
                         "shipping_date", F.coalesce("_returned", "return_date").alias("return_date")))
    return Applied(outcome(decided, "shipments_updated"), {"shippings": shippings})


def cancel_orders(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Cancel orders and return their units to stock.

    Unknown and delivered orders are refused; an order already cancelled is
    accepted without change. The units are the quantity of the order's line
    with the lowest id, returned to every stock row of the order's header
    product. An order without lines whose product has stock rows is refused.
    """
    first_line = shop.order_items.groupBy("order_id").agg(
        F.min_by("quantity", "order_item_id").alias("_units"))
    stocked = shop.inventory.select("product_id").distinct().withColumn("_stocked", F.lit(True))
    orders = (shop.orders.select("order_id", F.col("order_status").alias("_status"),
                                 F.col("product_id").alias("_product"), "order_date", "customer_id", "seller_id")
              .join(first_line, "order_id", "left")
              .join(stocked.withColumnRenamed("product_id", "_product"), "_product", "left")
              .withColumn("_stocked", F.coalesce("_stocked", F.lit(False))))
    reqs = requests_of(shop, "cancel_order").select("seq", "requested_at", "order_id").join(orders, "order_id", "left")
    cancellable = (F.col("_status").isNotNull() & (F.col("_status") != "Delivered")
                   & (F.col("_status") != "Cancelled") & ~(F.col("_units").isNull() & F.col("_stocked")))
    reqs = first_seq(reqs, ["order_id"], cancellable, "_first")
    real = cancellable & (F.col("seq") == F.col("_first"))
    already = (F.col("_status") == "Cancelled") | (cancellable & (F.col("seq") > F.col("_first")))
    reason = first_failing((F.col("_status").isNull(), "unknown_order"), (F.col("_status") == "Delivered", "delivered"),
                           (already, "already_cancelled"),
                           (F.col("_units").isNull() & F.col("_stocked"), "no_lines"))
    decided = pin(reqs.withColumn("_real", F.coalesce(real, F.lit(False))).withColumn("reason", reason)
                  .withColumn("accepted", F.col("_real") | F.coalesce(already, F.lit(False))))
    out = decided.withColumn("product_id", F.when(F.col("accepted"), F.col("_product"))).withColumn(
        "restored_units", F.when(F.col("_real") & F.col("_stocked"), F.col("_units")).cast("int"))
    real_rows = decided.filter("_real")
    restored = (real_rows.filter(F.col("_units").isNotNull()).groupBy(F.col("_product").alias("product_id"))
                .agg(F.sum("_units").cast("long").alias("_added"),
                     F.max_by(F.struct("seq", "requested_at"), F.col("seq")).alias("_last")))
    inventory = (shop.inventory.join(restored, "product_id", "left")
                 .select("inventory_id", "product_id",
                         (F.col("stock") + F.coalesce("_added", F.lit(0))).cast("int").alias("stock"), "warehouse_id",
                         F.when(F.col("_added").isNotNull(), F.lit(as_of)).otherwise(F.col("last_stock_date"))
                         .alias("last_stock_date")))
    cancelled = real_rows.select("order_id").withColumn("_cancel", F.lit(True))
    new_orders = (shop.orders.join(cancelled, "order_id", "left")
                  .withColumn("order_status", F.when(F.col("_cancel"), F.lit("Cancelled"))
                              .otherwise(F.col("order_status"))).drop("_cancel"))
    img = dict(order_id=F.col("order_id"), order_date=F.col("order_date"), customer_id=F.col("customer_id"),
               seller_id=F.col("seller_id"), product_id=F.col("_product"))
    changes = change_rows(real_rows, "orders", "UPDATE", image(**img, order_status=F.col("_status")),
                          image(**img, order_status=F.lit("Cancelled")))
    # Each raised stock row changes once, under the last cancellation of its product.
    touched = restored.select("product_id", F.col("_last.seq").alias("seq"),
                              F.col("_last.requested_at").alias("requested_at"))
    stock_changes = stock_row_changes(shop.inventory, inventory, touched, part=1)
    return Applied(outcome(out, "product_id", "restored_units"), {"orders": new_orders, "inventory": inventory},
                   changes.unionByName(stock_changes))
