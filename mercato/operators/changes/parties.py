"""Customers and sellers: registration, removal and id assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.changes import (Applied, first_failing, first_seq, has_key, max_id, number_accepted, outcome,
                                       requests_of)
from mercato.operators.ranking import row_numbers
from mercato.shop import Shop


def assign_ids(existing: DataFrame, id_column: str, requests: DataFrame, name: str = "new_id") -> DataFrame:
    """seq, new id: the table's largest id (0 if empty) plus each request's position in seq order."""
    numbered = row_numbers(requests.select("seq"), [F.col("seq").asc()], name="_pos")
    return numbered.select("seq", (max_id(existing, id_column) + F.col("_pos")).cast("long").alias(name))


def assign_customer_ids(shop: Shop) -> DataFrame:
    """New customer ids for every add_customer request, all taken as accepted."""
    return assign_ids(shop.customers, "customer_id", requests_of(shop, "add_customer"))


def _empty(c: str):
    return F.col(c).isNull() | (F.length(c) == 0)


def add_customers(shop: Shop) -> Applied:
    """Register customers; empty names and missing states are refused; ids continue the largest id."""
    reqs = requests_of(shop, "add_customer")
    reason = first_failing((_empty("first_name") | _empty("last_name"), "empty_name"),
                           (F.col("state").isNull(), "missing_state"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    numbered = number_accepted(decided, max_id(shop.customers, "customer_id"), "customer_id")
    new_rows = numbered.filter("accepted").select(
        "customer_id", "first_name", "last_name", "state", F.coalesce("address", F.lit("Unknown")).alias("address"))
    return Applied(outcome(numbered, "customer_id"),
                   {"customers": shop.customers.unionByName(new_rows)})


def remove_customers(shop: Shop, counters: DataFrame | None = None) -> Applied:
    """Delete customers without orders; the first valid request per customer wins, later ones find none."""
    reqs = has_key(requests_of(shop, "remove_customer"), shop.orders, "customer_id", name="_has_orders")
    reqs = has_key(reqs, shop.customers, "customer_id", name="_exists")
    reqs = first_seq(reqs, ["customer_id"], F.col("_exists") & ~F.col("_has_orders"), "_first")
    reason = first_failing((F.col("_has_orders"), "has_orders"),
                           (~F.col("_exists") | (F.col("seq") != F.col("_first")), "unknown_customer"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    removed = decided.filter("accepted").select("customer_id")
    tables = {"customers": shop.customers.join(removed, "customer_id", "left_anti")}
    if counters is not None:
        tables["customer_order_logs"] = counters.join(removed, "customer_id", "left_anti")
    return Applied(outcome(decided), tables)


def add_sellers(shop: Shop) -> Applied:
    """Register sellers; only a missing name is refused, repeats are allowed."""
    reqs = requests_of(shop, "add_seller")
    decided = (reqs.withColumn("reason", first_failing((F.col("seller_name").isNull(), "missing_name")))
               .withColumn("accepted", F.col("reason").isNull()))
    numbered = number_accepted(decided, max_id(shop.sellers, "seller_id"), "seller_id")
    new_rows = numbered.filter("accepted").select("seller_id", "seller_name")
    return Applied(outcome(numbered, "seller_id"), {"sellers": shop.sellers.unionByName(new_rows)})


def remove_sellers(shop: Shop) -> Applied:
    """Delete sellers without orders (every row of the id); the first valid request per seller wins."""
    reqs = has_key(requests_of(shop, "remove_seller"), shop.orders, "seller_id", name="_has_orders")
    reqs = has_key(reqs, shop.sellers, "seller_id", name="_exists")
    reqs = first_seq(reqs, ["seller_id"], F.col("_exists") & ~F.col("_has_orders"), "_first")
    reason = first_failing((F.col("_has_orders"), "has_orders"),
                           (~F.col("_exists") | (F.col("seq") != F.col("_first")), "unknown_seller"))
    decided = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    removed = decided.filter("accepted").select("seller_id")
    return Applied(outcome(decided), {"sellers": shop.sellers.join(removed, "seller_id", "left_anti")})
