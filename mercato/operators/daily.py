"""The daily sales snapshot for a range of days, computed for all days in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import half_up_ratio
from mercato.operators.sales import order_lines
from mercato.shop import Shop

SNAPSHOT_MONEY = T.DecimalType(14, 2)

FIRST_DAY = dt.date(2024, 1, 1)
LAST_DAY = dt.date(2025, 6, 30)


def date_spine(spark, start: dt.date, end: dt.date, name: str = "snapshot_date") -> DataFrame:
    """One row per day from start to end, inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def daily_sales_rollup(shop: Shop, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Per day: orders with lines, line revenue and units, revenue per order, first-time customers, top category.

    Lines count whatever the payment state. The top category is the one with
    the highest line revenue that day (ties to the smaller name). Days without
    lines give zeros and a null category.
    """
    spark = shop.orders.sparkSession
    in_range = F.col("order_date").between(F.lit(start), F.lit(end))
    lines = order_lines(shop).filter(in_range)
    per_order = lines.groupBy("order_id", "order_date").agg(F.sum("total_price").alias("_rev"),
                                                            F.sum("quantity").alias("_units"))
    per_day = per_order.groupBy("order_date").agg(F.count(F.lit(1)).alias("_orders"),
                                                  F.sum("_rev").alias("_rev"), F.sum("_units").alias("_units"))
    first_orders = (shop.orders.join(shop.customers.select("customer_id"), "customer_id", "left_semi")
                    .groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
                    .filter(in_range).groupBy("order_date").agg(F.count(F.lit(1)).alias("_new")))
    per_category = (lines.join(shop.products.select("product_id", "category_id"), "product_id")
                    .join(shop.categories, "category_id")
                    .groupBy("order_date", "category_name").agg(F.sum("total_price").alias("_cat_rev")))
    best = Window.partitionBy("order_date").orderBy(F.col("_cat_rev").desc(), F.col("category_name").asc())
    top = (per_category.withColumn("_rn", F.row_number().over(best)).filter(F.col("_rn") == 1)
           .select("order_date", F.col("category_name").alias("top_category")))
    days = date_spine(spark, start, end)
    joined = (days.join(per_day.withColumnRenamed("order_date", "snapshot_date"), "snapshot_date", "left")
              .join(first_orders.withColumnRenamed("order_date", "snapshot_date"), "snapshot_date", "left")
              .join(top.withColumnRenamed("order_date", "snapshot_date"), "snapshot_date", "left"))
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast(SNAPSHOT_MONEY)
    orders = F.coalesce(F.col("_orders"), F.lit(0))
    return joined.select(
        "snapshot_date",
        orders.cast("int").alias("total_orders"),
        revenue.alias("total_revenue"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("int").alias("units_sold"),
        F.coalesce(half_up_ratio(revenue, orders, kind=SNAPSHOT_MONEY), F.lit(0).cast(SNAPSHOT_MONEY))
        .alias("avg_order_value"),
        F.coalesce(F.col("_new"), F.lit(0)).cast("int").alias("new_customers"),
        "top_category")


DAILY_SALES_ROLLUP_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_date
              FROM generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d)),
l AS (SELECT o.order_date, li.order_id, li.product_id, li.quantity, li.total_price
      FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id),
pd AS (SELECT order_date, count(DISTINCT order_id) AS n, sum(total_price) AS rev,
              CAST(sum(CAST(total_price * 100 AS HUGEINT)) AS HUGEINT) AS cents, sum(quantity) AS units
       FROM l GROUP BY order_date),
fo AS (SELECT d, count(*) AS new FROM (SELECT o.customer_id, min(o.order_date) AS d FROM shop_orders o
       WHERE o.customer_id IN (SELECT customer_id FROM customers) GROUP BY o.customer_id) GROUP BY d),
pc AS (SELECT l.order_date, c.category_name, sum(l.total_price) AS r FROM l
       JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
       GROUP BY l.order_date, c.category_name),
tc AS (SELECT order_date, category_name FROM (
         SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY r DESC, category_name) AS rn FROM pc)
       WHERE rn = 1)
SELECT days.snapshot_date, CAST(coalesce(pd.n, 0) AS INTEGER) AS total_orders,
       CAST(coalesce(pd.rev, 0) AS DECIMAL(14,2)) AS total_revenue,
       CAST(coalesce(pd.units, 0) AS INTEGER) AS units_sold,
       CASE WHEN pd.n IS NULL OR pd.n = 0 THEN CAST(0 AS DECIMAL(14,2))
            ELSE CAST(sign(pd.cents) * ((2 * abs(pd.cents) + pd.n) // (2 * pd.n)) AS DECIMAL(18,0)) * 0.01
       END AS avg_order_value,
       CAST(coalesce(fo.new, 0) AS INTEGER) AS new_customers, tc.category_name AS top_category
FROM days LEFT JOIN pd ON pd.order_date = days.snapshot_date
LEFT JOIN fo ON fo.d = days.snapshot_date
LEFT JOIN tc ON tc.order_date = days.snapshot_date
"""
