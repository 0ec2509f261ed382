"""Aggregations, grouping sets and pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import PRICE_BANDS, half_up_ratio, money_sum, month_key, price_band
from mercato.operators.sales import order_lines
from mercato.shop import Shop


def order_line_stats(shop: Shop) -> DataFrame:
    """Line count, distinct buyers, mean, smallest, largest and total line value over lines of known orders."""
    return order_lines(shop).agg(
        F.count(F.lit(1)).alias("total_order_lines"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.try_divide(F.sum("total_price").cast("double"), F.count("total_price")).alias("avg_line_value"),
        F.min("total_price").alias("smallest_line"),
        F.max("total_price").alias("largest_line"),
        money_sum("total_price").alias("grand_total"),
    )


ORDER_LINE_STATS_SQL = """
SELECT count(*) AS total_order_lines, count(DISTINCT o.customer_id) AS unique_customers,
       avg(CAST(li.total_price AS DOUBLE)) AS avg_line_value, min(li.total_price) AS smallest_line,
       max(li.total_price) AS largest_line, CAST(sum(li.total_price) AS DECIMAL(22,2)) AS grand_total
FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
"""


def categories_above_average(shop: Shop, threshold: float | None = None) -> DataFrame:
    """Categories whose line revenue beats the mean category revenue, or a fixed threshold.

    The mean is compared exactly: revenue × categories > total revenue.
    """
    per_category = (shop.order_items.join(shop.products.select("product_id", "category_id"), "product_id")
                    .groupBy("category_id").agg(money_sum("total_price").alias("revenue")))
    if threshold is None:
        # One row per category, so windows over all of them stay small.
        everything = Window.partitionBy()
        above = F.col("revenue") * F.count(F.lit(1)).over(everything) > F.sum("revenue").over(everything)
    else:
        above = F.col("revenue") > F.lit(threshold)
    return (per_category.withColumn("_above", above).filter("_above").join(shop.categories, "category_id")
            .select("category_name", "revenue"))


CATEGORIES_ABOVE_AVERAGE_SQL = """
WITH r AS (SELECT p.category_id, sum(li.total_price) AS revenue
           FROM order_items li JOIN products p ON p.product_id = li.product_id GROUP BY p.category_id)
SELECT c.category_name, CAST(r.revenue AS DECIMAL(22,2)) AS revenue
FROM r JOIN categories c ON c.category_id = r.category_id
WHERE r.revenue * (SELECT count(*) FROM r) > (SELECT sum(revenue) FROM r)
"""


def order_status_counts(shop: Shop) -> DataFrame:
    """Orders per exact status, with the number delivered."""
    return shop.orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum((F.col("order_status") == "Delivered").cast("long")).alias("delivered_count"))


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS orders, CAST(sum(CASE WHEN order_status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT)
       AS delivered_count
FROM shop_orders GROUP BY order_status
"""


def price_bands(shop: Shop) -> DataFrame:
    """The catalog in four price bands with product counts and mean price, cheapest band first."""
    return (shop.products.groupBy(price_band().alias("price_band"))
            .agg(F.count(F.lit(1)).alias("products"),
                 half_up_ratio(F.sum("price"), F.count("price")).alias("avg_price"),
                 F.min("price").alias("_low"))
            .orderBy("_low").drop("_low"))


PRICE_BANDS_SQL = """
WITH b AS (SELECT CASE WHEN price < 50 THEN '{0}' WHEN price < 150 THEN '{1}' WHEN price < 300 THEN '{2}'
                       ELSE '{3}' END AS price_band, CAST(price * 100 AS HUGEINT) AS cents FROM products),
g AS (SELECT price_band, count(*) AS products, CAST(sum(cents) AS HUGEINT) AS s, count(cents) AS n FROM b
      GROUP BY price_band)
SELECT price_band, products,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS avg_price
FROM g
""".format(*[band[0] for band in PRICE_BANDS])


def monthly_orders_rollup(shop: Shop) -> DataFrame:
    """Distinct orders per month ('yyyy-MM') plus a grand total row with a null month."""
    return (shop.orders.rollup(month_key("order_date").alias("month"))
            .agg(F.countDistinct("order_id").alias("orders")))


MONTHLY_ORDERS_ROLLUP_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY ROLLUP (strftime(order_date, '%Y-%m'))
"""


def category_status_rollup(shop: Shop, label: str | None = None) -> DataFrame:
    """Distinct orders by header product category and status, with category subtotals and a grand total.

    With ``label`` the subtotal and total rows show it in place of nulls.
    """
    rows = (shop.orders.join(shop.products.select("product_id", "category_id"), "product_id")
            .join(shop.categories, "category_id")
            .rollup("category_name", "order_status")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.grouping("category_name").alias("_gc"), F.grouping("order_status").alias("_gs")))
    if label is not None:
        rows = rows.select(F.when(F.col("_gc") == 1, F.lit(label)).otherwise(F.col("category_name"))
                           .alias("category_name"),
                           F.when(F.col("_gs") == 1, F.lit(label)).otherwise(F.col("order_status"))
                           .alias("order_status"), "orders")
    return rows.select("category_name", "order_status", "orders")


CATEGORY_STATUS_ROLLUP_SQL = """
SELECT c.category_name, o.order_status, count(DISTINCT o.order_id) AS orders
FROM shop_orders o JOIN products p ON p.product_id = o.product_id JOIN categories c ON c.category_id = p.category_id
GROUP BY ROLLUP (c.category_name, o.order_status)
"""


def state_status_cube(shop: Shop) -> DataFrame:
    """Orders for every combination of customer state and status, with all-state and all-status totals."""
    return (shop.orders.join(shop.customers.select("customer_id", "state"), "customer_id")
            .cube("state", "order_status").agg(F.count(F.lit(1)).alias("orders"))
            .select(F.coalesce("state", F.lit("(all states)")).alias("state"),
                    F.coalesce("order_status", F.lit("(all statuses)")).alias("status"), "orders"))


STATE_STATUS_CUBE_SQL = """
SELECT coalesce(c.state, '(all states)') AS state, coalesce(o.order_status, '(all statuses)') AS status,
       count(*) AS orders
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY CUBE (c.state, o.order_status)
"""


def _count_when(cond) -> F.Column:
    return F.sum(cond.cast("long"))


def payment_status_pivot(shop: Shop) -> DataFrame:
    """Payment counts by status, one column per status, one row per payment mode."""
    status = F.col("payment_status")
    return shop.payments.groupBy("payment_mode").agg(
        F.coalesce(_count_when(status == "Completed"), F.lit(0)).alias("completed"),
        F.coalesce(_count_when(status == "Pending"), F.lit(0)).alias("pending"),
        F.coalesce(_count_when(status == "Failed"), F.lit(0)).alias("failed"))


PAYMENT_STATUS_PIVOT_SQL = """
SELECT payment_mode, count(*) FILTER (WHERE payment_status = 'Completed') AS completed,
       count(*) FILTER (WHERE payment_status = 'Pending') AS pending,
       count(*) FILTER (WHERE payment_status = 'Failed') AS failed
FROM payments GROUP BY payment_mode
"""


def monthly_status_pivot(shop: Shop) -> DataFrame:
    """Order counts by status, one column per status, one row per month."""
    status = F.col("order_status")
    return shop.orders.groupBy(month_key("order_date").alias("month")).agg(
        F.coalesce(_count_when(status == "Pending"), F.lit(0)).alias("pending"),
        F.coalesce(_count_when(status == "Shipped"), F.lit(0)).alias("shipped"),
        F.coalesce(_count_when(status == "Delivered"), F.lit(0)).alias("delivered"),
        F.coalesce(_count_when(status == "Cancelled"), F.lit(0)).alias("cancelled"))


MONTHLY_STATUS_PIVOT_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) FILTER (WHERE order_status = 'Pending') AS pending,
       count(*) FILTER (WHERE order_status = 'Shipped') AS shipped,
       count(*) FILTER (WHERE order_status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled
FROM shop_orders GROUP BY 1
"""


def payment_status_counts(shop: Shop) -> DataFrame:
    """Payments per exact status."""
    return shop.payments.groupBy("payment_status").agg(F.count(F.lit(1)).alias("count"))


PAYMENT_STATUS_COUNTS_SQL = "SELECT payment_status, count(*) AS count FROM payments GROUP BY payment_status"


def duplicate_customers(shop: Shop) -> DataFrame:
    """Groups of customers sharing first name, last name and state exactly (nulls group together)."""
    return (shop.customers.groupBy("first_name", "last_name", "state").agg(F.count(F.lit(1)).alias("dupes"))
            .filter(F.col("dupes") > 1))


DUPLICATE_CUSTOMERS_SQL = """
SELECT first_name, last_name, state, count(*) AS dupes FROM customers
GROUP BY first_name, last_name, state HAVING count(*) > 1
"""


def duplicate_seller_names(shop: Shop) -> DataFrame:
    """Seller names held by more than one sellers row."""
    return (shop.sellers.groupBy("seller_name").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


DUPLICATE_SELLER_NAMES_SQL = """
SELECT seller_name, count(*) AS occurrences FROM sellers GROUP BY seller_name HAVING count(*) > 1
"""
