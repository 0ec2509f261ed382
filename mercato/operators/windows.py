"""Window reports: ranks within categories, running and moving revenue, first and last orders, shares.

Windows over the daily revenue table run in one ordered pass; that table has
one row per sales day, so its size is bounded by the calendar, not by the data.
Ranks over products use the distributed ranking helpers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import money_sum, pct_half_up
from mercato.operators.ranking import dense_ranks, ranks, row_numbers
from mercato.operators.sales import daily_paid_revenue
from mercato.shop import Shop


def price_ranks(shop: Shop) -> DataFrame:
    """Products ranked by price within each category: row number, rank with gaps and dense rank."""
    products = (shop.products.join(shop.categories, "category_id")
                .select("category_id", "category_name", "product_id", "product_name", "price"))
    numbered = row_numbers(products, [F.col("price").desc(), F.col("product_id").asc()], by=["category_id"],
                           name="row_num")
    ranked = ranks(numbered, ["price"], by=["category_id"], row_number="row_num", name="price_rank")
    dense = dense_ranks(ranked, [F.col("price").desc()], ["price"], by=["category_id"], name="dense_rank")
    return dense.select("category_name", "product_id", "product_name", "price", "row_num", "price_rank",
                        "dense_rank")


PRICE_RANKS_SQL = """
SELECT c.category_name, p.product_id, p.product_name, p.price,
       CAST(row_number() OVER (PARTITION BY p.category_id ORDER BY p.price DESC, p.product_id) AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY p.category_id ORDER BY p.price DESC) AS INTEGER) AS price_rank,
       CAST(dense_rank() OVER (PARTITION BY p.category_id ORDER BY p.price DESC) AS INTEGER) AS dense_rank
FROM products p JOIN categories c ON c.category_id = p.category_id
"""

_DAILY_CTE = """WITH d AS (
  SELECT o.order_date, sum(li.total_price) AS revenue
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  JOIN payments p ON p.order_id = li.order_id AND p.payment_status = 'Completed'
  GROUP BY o.order_date)"""


def running_revenue(shop: Shop) -> DataFrame:
    """Daily paid revenue with its running total."""
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily_paid_revenue(shop)
            .withColumn("running_total", F.sum("revenue").over(w).cast(T.DecimalType(32, 2))))


RUNNING_REVENUE_SQL = _DAILY_CTE + """
SELECT order_date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY order_date) AS DECIMAL(32,2)) AS running_total
FROM d
"""


def moving_avg_revenue(shop: Shop, n: int = 7) -> DataFrame:
    """Daily paid revenue smoothed by the mean of this row and the n − 1 rows before it."""
    w = Window.orderBy("order_date").rowsBetween(-(n - 1), Window.currentRow)
    mean = F.try_divide(F.sum("revenue").over(w).cast(T.DecimalType(28, 2)),
                        F.count("revenue").over(w).cast(T.DecimalType(18, 0)))
    return (daily_paid_revenue(shop)
            .withColumn("moving_avg_7d", F.round(mean, 2).cast(T.DecimalType(26, 2))))


MOVING_AVG_REVENUE_SQL = _DAILY_CTE + """,
m AS (SELECT order_date, revenue,
             CAST(sum(CAST(revenue * 100 AS HUGEINT)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                  AS HUGEINT) AS s,
             count(*) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n
      FROM d)
SELECT order_date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS moving_avg_7d
FROM m
"""


def revenue_day_over_day(shop: Shop) -> DataFrame:
    """Each sales day's paid revenue against the previous and next sales day."""
    w = Window.orderBy("order_date")
    return (daily_paid_revenue(shop)
            .withColumn("prev_day", F.lag("revenue").over(w))
            .withColumn("day_delta", (F.col("revenue") - F.col("prev_day")).cast(T.DecimalType(23, 2)))
            .withColumn("next_day", F.lead("revenue").over(w)))


REVENUE_DAY_OVER_DAY_SQL = _DAILY_CTE + """
SELECT order_date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(lag(revenue) OVER (ORDER BY order_date) AS DECIMAL(22,2)) AS prev_day,
       CAST(revenue - lag(revenue) OVER (ORDER BY order_date) AS DECIMAL(23,2)) AS day_delta,
       CAST(lead(revenue) OVER (ORDER BY order_date) AS DECIMAL(22,2)) AS next_day
FROM d
"""


def first_last_order(shop: Shop, true_oldest: bool = False) -> DataFrame:
    """Each order with its customer's newest order and the order labelled oldest.

    As the dashboard has always computed it, "oldest" is the last order in
    ascending date order, which is again the newest; ``true_oldest`` gives the
    earliest order instead. Per-customer extremes are aggregates, so the house
    account's many orders are combined map-side rather than sorted in one task.
    """
    key = F.struct("order_date", "order_id")
    newest = F.max_by("order_id", key)
    oldest = F.min_by("order_id", key) if true_oldest else F.max_by("order_id", key)
    per_customer = shop.orders.groupBy("customer_id").agg(newest.alias("newest_order"),
                                                          oldest.alias("oldest_order"))
    return (shop.orders.select("customer_id", "order_id", "order_date")
            .join(per_customer, "customer_id")
            .select("customer_id", "order_id", "order_date", "newest_order", "oldest_order"))


FIRST_LAST_ORDER_SQL = """
SELECT customer_id, order_id, order_date,
       first_value(order_id) OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS newest_order,
       last_value(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS oldest_order
FROM shop_orders
"""


def product_category_share(shop: Shop) -> DataFrame:
    """Each product name's line revenue within its category and its percentage of the category total."""
    per_name = (shop.order_items.join(shop.products.select("product_id", "product_name", "category_id"), "product_id")
                .join(shop.categories, "category_id")
                .groupBy("category_id", "category_name", "product_name")
                .agg(money_sum("total_price").alias("product_revenue")))
    per_category = per_name.groupBy("category_id").agg(
        F.sum("product_revenue").cast(T.DecimalType(32, 2)).alias("category_revenue"))
    return (per_name.join(per_category, "category_id")
            .withColumn("pct_of_category", pct_half_up(F.col("product_revenue"), F.col("category_revenue")))
            .select("category_id", "category_name", "product_name", "product_revenue", "category_revenue",
                    "pct_of_category"))


PRODUCT_CATEGORY_SHARE_SQL = """
WITH g AS (SELECT c.category_id, c.category_name, p.product_name, sum(li.total_price) AS product_revenue
           FROM order_items li JOIN products p ON p.product_id = li.product_id
           JOIN categories c ON c.category_id = p.category_id
           GROUP BY c.category_id, c.category_name, p.product_name),
t AS (SELECT *, sum(product_revenue) OVER (PARTITION BY category_id) AS category_revenue FROM g)
SELECT category_id, category_name, product_name, CAST(product_revenue AS DECIMAL(22,2)) AS product_revenue,
       CAST(category_revenue AS DECIMAL(32,2)) AS category_revenue,
       CASE WHEN category_revenue = 0 THEN NULL ELSE
         CAST(sign(CAST(product_revenue * 100 AS HUGEINT)) * sign(CAST(category_revenue * 100 AS HUGEINT)) *
              ((20000 * abs(CAST(product_revenue * 100 AS HUGEINT)) + abs(CAST(category_revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(category_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS pct_of_category
FROM t
"""
