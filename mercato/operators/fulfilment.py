"""How sellers ship, and what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.shop import Shop

SELLER_FULFILMENT_SQL = """
WITH s AS (SELECT order_id, min(shipping_date) AS shipped, bool_or(return_date IS NOT NULL) AS returned FROM shippings GROUP BY order_id)
SELECT seller_id, count(*) AS orders, count(shipped) AS shipped_orders, count(*) FILTER (returned) AS returned_orders,
       CASE WHEN count(shipped) > 0 THEN count(*) FILTER (returned)::DOUBLE / count(shipped) END AS return_rate,
       median(shipped - order_date)::DOUBLE AS median_days_to_ship
FROM shop_orders LEFT JOIN s USING (order_id) GROUP BY seller_id
"""


def median_of_counts(counts: DataFrame, by: str, value: str, n: str) -> DataFrame:
    """(by, median): the exact median per group from how often each value occurs.

    Only the distinct values of a group meet, however many rows it has. An even number of rows gives the mean of the middle two.
    """
    group = Window.partitionBy(by)
    upto = F.sum(n).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumns({"_upto": upto, "_all": F.sum(n).over(group)})
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = [F.min(F.when(F.col("_upto") >= place, F.col(value))) for place in (low, high)]
    return placed.groupBy(by).agg(((middle[0] + middle[1]) / 2).cast("double").alias("median"))


def seller_fulfilment(shop: Shop) -> DataFrame:
    """Per seller with orders: orders, shipped and returned ones, the return rate, and the median days to the first shipment."""
    sent = shop.shippings.groupBy("order_id").agg(F.min("shipping_date").alias("shipped"), F.max(F.col("return_date").isNotNull()).alias("returned"))
    orders = shop.orders.select("order_id", "order_date", "seller_id").join(sent, "order_id", "left")
    # One row per seller and number of days: a seller with most of the orders is as small as any other from here on.
    per_day = orders.groupBy("seller_id", F.datediff("shipped", "order_date").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("shipped").alias("n_shipped"), F.count_if("returned").alias("n_returned"))
    medians = median_of_counts(per_day.where("days IS NOT NULL"), "seller_id", "days", "n_shipped")
    totals = per_day.groupBy("seller_id").agg(F.sum("n").alias("orders"), F.sum("n_shipped").alias("shipped_orders"), F.sum("n_returned").alias("returned_orders"))
    return totals.join(medians, "seller_id", "left").select("seller_id", "orders", "shipped_orders", "returned_orders",
                                                            F.try_divide("returned_orders", "shipped_orders").alias("return_rate"),
                                                            F.col("median").alias("median_days_to_ship"))
