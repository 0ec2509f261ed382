"""Revenue and dashboard reports.

Paid revenue counts an order line once per completed payment of its order.
Rather than joining every line to every payment, the completed payments are
counted per order once, and that count weights sums and means; distinct counts
ignore it. Lines, orders and payment counts all shuffle on order_id, so the
joins that build the base share one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import full_name, half_up_ratio, money_sum, month_key, pct_half_up, stock_level
from mercato.operators.ranking import dense_ranks, ntiles, ranks, row_numbers
from mercato.schema import MEAN_MONEY, SUM_MONEY
from mercato.shop import Shop

ORDER_COLS = ("order_id", "order_date", "customer_id", "seller_id")


def completed_payment_counts(payments: DataFrame) -> DataFrame:
    """order_id, paid_count: the number of payments with status exactly 'Completed'."""
    return (payments.filter(F.col("payment_status") == "Completed")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("paid_count")))


def order_lines(shop: Shop) -> DataFrame:
    """Every line on a known order, with the order's date, customer and seller."""
    return shop.order_items.join(shop.orders.select(*ORDER_COLS), "order_id")


def weighted_paid_lines(shop: Shop) -> DataFrame:
    """Lines of orders with a completed payment, with ``weight`` = completed payments of the order."""
    return shop.derived("weighted_paid_lines", lambda: (
        order_lines(shop).join(completed_payment_counts(shop.payments), "order_id")
        .withColumnRenamed("paid_count", "weight")))


def weighted_lines_any_payment(shop: Shop) -> DataFrame:
    """Lines of known orders weighted once per completed payment, or once when the order has none."""
    return (order_lines(shop).join(completed_payment_counts(shop.payments), "order_id", "left")
            .withColumn("weight", F.coalesce(F.col("paid_count"), F.lit(1)).cast("long")).drop("paid_count"))


def _wsum(c: str, kind: T.DataType = SUM_MONEY) -> F.Column:
    return F.sum(F.col(c) * F.col("weight")).cast(kind)


def _wcount(c: str) -> F.Column:
    """Weighted number of rows where ``c`` is not null."""
    return F.sum(F.when(F.col(c).isNotNull(), F.col("weight")))


def paid_lines(shop: Shop, count_once: bool = False) -> DataFrame:
    """One row per (line, completed payment) pair, or per line with ``count_once``."""
    cols = ["order_id", "product_id", "quantity", "price_per_unit", "total_price", "order_date", "customer_id",
            "seller_id"]
    if count_once:
        paid = shop.payments.filter(F.col("payment_status") == "Completed").select("order_id")
        return order_lines(shop).join(paid, "order_id", "left_semi").select(*cols)
    lines = weighted_paid_lines(shop)
    return lines.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("weight")))).select(*cols)


PAID_LINES_SQL = """
SELECT li.order_id, li.product_id, li.quantity, li.price_per_unit, li.total_price,
       o.order_date, o.customer_id, o.seller_id
FROM order_items li
JOIN shop_orders o ON o.order_id = li.order_id
JOIN payments p ON p.order_id = li.order_id AND p.payment_status = 'Completed'
"""

# DuckDB computes decimal division in DOUBLE, so the oracle rounds half up on integer cents.
_PAID_CTE = """WITH paid AS (
  SELECT li.order_id, li.product_id, li.quantity, li.price_per_unit, li.total_price,
         o.order_date, o.customer_id, o.seller_id
  FROM order_items li
  JOIN shop_orders o ON o.order_id = li.order_id
  JOIN payments p ON p.order_id = li.order_id AND p.payment_status = 'Completed')"""


def category_sales(shop: Shop) -> DataFrame:
    """Paid sales per category: distinct orders, units, revenue and share of all paid revenue."""
    lines = weighted_paid_lines(shop).join(shop.products.select("product_id", "category_id"), "product_id")
    per_category = (lines.join(shop.categories, "category_id")
                    .groupBy("category_id", "category_name")
                    .agg(F.countDistinct("order_id").alias("orders"),
                         _wsum("quantity", T.LongType()).alias("units_sold"),
                         _wsum("total_price").alias("revenue")))
    # One row per category, so the window over all of them stays small.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_category.withColumn("revenue_share_pct", pct_half_up(F.col("revenue"), total))


CATEGORY_SALES_SQL = _PAID_CTE + """,
g AS (
  SELECT c.category_id, c.category_name, count(DISTINCT paid.order_id) AS orders,
         CAST(sum(paid.quantity) AS BIGINT) AS units_sold, sum(paid.total_price) AS revenue
  FROM paid JOIN products pr ON pr.product_id = paid.product_id
  JOIN categories c ON c.category_id = pr.category_id
  GROUP BY c.category_id, c.category_name)
SELECT category_id, category_name, orders, units_sold, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST((20000 * CAST(revenue * 100 AS HUGEINT) + CAST(sum(revenue) OVER () * 100 AS HUGEINT))
            // (2 * CAST(sum(revenue) OVER () * 100 AS HUGEINT)) AS DOUBLE) / 100 AS revenue_share_pct
FROM g
"""


def revenue_by_state(shop: Shop) -> DataFrame:
    """Paid sales per customer state: distinct orders, distinct customers, revenue and share of the
    revenue of known customers. Customers without a state form one group with a null state."""
    lines = weighted_paid_lines(shop).join(shop.customers.select("customer_id", "state"), "customer_id")
    per_state = (lines.groupBy("state")
                 .agg(F.countDistinct("order_id").alias("orders"), F.countDistinct("customer_id").alias("customers"),
                      _wsum("total_price").alias("revenue")))
    # One row per state, so the window over all of them stays small.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_state.withColumn("revenue_share_pct", pct_half_up(F.col("revenue"), total))


REVENUE_BY_STATE_SQL = _PAID_CTE + """,
g AS (
  SELECT c.state, count(DISTINCT paid.order_id) AS orders, count(DISTINCT paid.customer_id) AS customers,
         sum(paid.total_price) AS revenue
  FROM paid JOIN customers c ON c.customer_id = paid.customer_id
  GROUP BY c.state)
SELECT state, orders, customers, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST((20000 * CAST(revenue * 100 AS HUGEINT) + CAST(sum(revenue) OVER () * 100 AS HUGEINT))
            // (2 * CAST(sum(revenue) OVER () * 100 AS HUGEINT)) AS DOUBLE) / 100 AS revenue_share_pct
FROM g
"""


def repeat_customers(shop: Shop) -> DataFrame:
    """Customers with two or more paid orders: paid order count, first and second paid order (by date,
    then id) and the days between them.

    The first and second orders are two minimum aggregates (the second over the
    orders after the first), which combine map-side, so a customer with a huge
    share of the orders never lands in one window task.
    """
    paid = (weighted_paid_lines(shop).select("customer_id", "order_id", "order_date")
            .filter(F.col("customer_id").isNotNull()).distinct()
            .withColumn("_o", F.struct("order_date", "order_id")))
    firsts = (paid.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("paid_orders"), F.min("_o").alias("_first"))
              .filter(F.col("paid_orders") >= 2))
    seconds = (paid.join(firsts.select("customer_id", "_first"), "customer_id")
               .filter(F.col("_o") > F.col("_first"))
               .groupBy("customer_id").agg(F.min("_o").alias("_second")))
    return (firsts.join(seconds, "customer_id")
            .select("customer_id", F.col("paid_orders").cast("long").alias("paid_orders"),
                    F.col("_first.order_id").alias("first_order_id"),
                    F.col("_first.order_date").alias("first_order_date"),
                    F.col("_second.order_id").alias("second_order_id"),
                    F.col("_second.order_date").alias("second_order_date"),
                    F.datediff("_second.order_date", "_first.order_date").alias("days_between")))


REPEAT_CUSTOMERS_SQL = _PAID_CTE + """,
o AS (SELECT DISTINCT customer_id, order_id, order_date FROM paid WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn,
             count(*) OVER (PARTITION BY customer_id) AS n FROM o)
SELECT f.customer_id, CAST(f.n AS BIGINT) AS paid_orders, f.order_id AS first_order_id,
       f.order_date AS first_order_date, s.order_id AS second_order_id, s.order_date AS second_order_date,
       CAST(s.order_date - f.order_date AS INTEGER) AS days_between
FROM r f JOIN r s ON s.customer_id = f.customer_id AND s.rn = 2
WHERE f.rn = 1
"""


def product_revenue(shop: Shop) -> DataFrame:
    """Per product_id with a paid line: distinct orders, units, revenue and mean unit price."""
    return (weighted_paid_lines(shop).groupBy("product_id")
            .agg(F.countDistinct("order_id").alias("order_count"),
                 _wsum("quantity", T.LongType()).alias("units_sold"),
                 _wsum("total_price").alias("revenue"),
                 _wsum("price_per_unit", T.DecimalType(38, 2)).alias("_ppu_sum"),
                 _wcount("price_per_unit").alias("_ppu_n")))


def top_products(shop: Shop, k: int | None = None) -> DataFrame:
    """Products ranked by paid revenue (ties by product_id), with category, orders, units and mean price."""
    per_product = (product_revenue(shop)
                   .join(shop.products.select("product_id", "product_name", "category_id"), "product_id")
                   .join(shop.categories, "category_id")
                   .withColumn("avg_selling_price", half_up_ratio(F.col("_ppu_sum"), F.col("_ppu_n")))
                   .drop("_ppu_sum", "_ppu_n"))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    if k is not None:
        # A top-k needs no global numbering: keep k rows, then rank those.
        top = per_product.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = row_numbers(per_product, order, name="rank")
    return ranked.select("product_id", "product_name", "category_name", "order_count", "units_sold", "revenue",
                         "avg_selling_price", "rank")


TOP_PRODUCTS_SQL = _PAID_CTE + """,
g AS (
  SELECT pr.product_id, pr.product_name, c.category_name, count(DISTINCT paid.order_id) AS order_count,
         CAST(sum(paid.quantity) AS BIGINT) AS units_sold, sum(paid.total_price) AS revenue,
         CAST(sum(CAST(paid.price_per_unit * 100 AS HUGEINT)) AS HUGEINT) AS ppu_cents,
         count(paid.price_per_unit) AS ppu_n
  FROM paid JOIN products pr ON pr.product_id = paid.product_id
  JOIN categories c ON c.category_id = pr.category_id
  GROUP BY pr.product_id, pr.product_name, c.category_name)
SELECT product_id, product_name, category_name, order_count, units_sold, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CASE WHEN ppu_n = 0 THEN NULL
            ELSE CAST(sign(ppu_cents) * ((2 * abs(ppu_cents) + ppu_n) // (2 * ppu_n)) AS DECIMAL(18,0)) * 0.01
       END AS avg_selling_price,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
FROM g
"""


def top_selling_product(shop: Shop) -> DataFrame:
    """The product name with the highest paid revenue (products sharing a name are one group)."""
    lines = weighted_paid_lines(shop).join(shop.products.select("product_id", "product_name"), "product_id")
    per_name = lines.groupBy("product_name").agg(_wsum("quantity", T.LongType()).alias("units_sold"),
                                                 _wsum("total_price").alias("revenue"))
    return per_name.orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(1)


TOP_SELLING_PRODUCT_SQL = _PAID_CTE + """
SELECT pr.product_name, CAST(sum(paid.quantity) AS BIGINT) AS units_sold,
       CAST(sum(paid.total_price) AS DECIMAL(22,2)) AS revenue
FROM paid JOIN products pr ON pr.product_id = paid.product_id
GROUP BY pr.product_name
ORDER BY revenue DESC, product_name
LIMIT 1
"""


def _paid_per_order(shop: Shop) -> DataFrame:
    """Paid revenue and units per order; lines and payment counts already share the order_id partitioning."""
    return (weighted_paid_lines(shop).groupBy("order_id", "order_date", "customer_id")
            .agg(_wsum("total_price").alias("revenue"), _wsum("quantity", T.LongType()).alias("units")))


def revenue_daily(shop: Shop) -> DataFrame:
    """Paid revenue per order day with distinct orders, distinct customers and units."""
    return (_paid_per_order(shop).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"),
                 F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.sum("units").cast("long").alias("units")))


REVENUE_DAILY_SQL = _PAID_CTE + """
SELECT order_date, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM paid GROUP BY order_date
"""


def daily_paid_revenue(shop: Shop) -> DataFrame:
    """order_date, revenue: paid revenue per day that has paid lines."""
    return (weighted_paid_lines(shop).groupBy("order_date").agg(_wsum("total_price").alias("revenue")))


def revenue_calendar(shop: Shop) -> DataFrame:
    """Paid revenue for every calendar day from the first to the last order day, zero on days without
    paid sales, with the weekday name, so charts and moving averages see the quiet days too.

    The day range comes from one aggregate over the orders; the spine has one
    row per day and meets the per-day revenue in a join on the day.
    """
    bounds = shop.orders.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    days = bounds.select(F.explode(F.sequence("_first", "_last")).alias("order_date"))
    return (days.join(daily_paid_revenue(shop), "order_date", "left")
            .select("order_date", F.date_format("order_date", "EEEE").alias("weekday"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue")))


REVENUE_CALENDAR_SQL = _PAID_CTE + """,
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
                AS order_date FROM shop_orders),
per_day AS (SELECT order_date, sum(total_price) AS revenue FROM paid GROUP BY order_date)
SELECT d.order_date, dayname(d.order_date) AS weekday,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM days d LEFT JOIN per_day r ON r.order_date = d.order_date
"""


def revenue_weekly(shop: Shop) -> DataFrame:
    """Line revenue per Monday-starting week of the order date, paid or not."""
    week = F.date_format(F.date_trunc("week", F.col("order_date")), "yyyy-MM-dd")
    return (order_lines(shop).groupBy(week.alias("week_start"))
            .agg(money_sum("total_price").alias("revenue")))


REVENUE_WEEKLY_SQL = """
SELECT strftime(CAST(date_trunc('week', o.order_date) AS DATE), '%Y-%m-%d') AS week_start,
       CAST(sum(li.total_price) AS DECIMAL(22,2)) AS revenue
FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
GROUP BY 1
"""


def revenue_monthly(shop: Shop) -> DataFrame:
    """Paid revenue per month, the previous month's revenue and the growth in percent.

    The window runs over the monthly aggregate, one row per calendar month.
    """
    month_start = F.trunc(F.col("order_date"), "month")
    monthly = (weighted_paid_lines(shop).groupBy(month_start.alias("month_start"))
               .agg(_wsum("total_price").alias("revenue")))
    w = Window.orderBy("month_start")
    prev = F.lag("revenue").over(w)
    growth = F.try_divide((F.col("revenue") - F.col("prev_month_revenue")).cast(T.DecimalType(30, 2)) * 100,
                          F.when(F.col("prev_month_revenue") != 0, F.col("prev_month_revenue"))
                          .cast(T.DecimalType(24, 2)))
    return (monthly.withColumn("prev_month_revenue", prev)
            .withColumn("growth_pct", F.round(growth, 2).cast("double"))
            .select(month_key("month_start").alias("month_key"), "month_start", "revenue", "prev_month_revenue",
                    "growth_pct"))


REVENUE_MONTHLY_SQL = _PAID_CTE + """,
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(total_price) AS revenue
      FROM paid GROUP BY 1),
l AS (SELECT month_start, revenue, lag(revenue) OVER (ORDER BY month_start) AS prev FROM m)
SELECT strftime(month_start, '%Y-%m') AS month_key, month_start, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(prev AS DECIMAL(22,2)) AS prev_month_revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE
         CAST(sign(CAST((revenue - prev) * 100 AS HUGEINT)) *
              ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST(prev * 100 AS HUGEINT)))
               // (2 * abs(CAST(prev * 100 AS HUGEINT)))) * sign(CAST(prev * 100 AS HUGEINT)) AS DOUBLE) / 100
       END AS growth_pct
FROM l
"""


def customer_values(shop: Shop) -> DataFrame:
    """Per customers row: orders, lifetime value, last order date and mean line value.

    Lines count once per completed payment of their order, or once when it has none.
    """
    per_customer_orders = shop.orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("order_count"), F.max("order_date").alias("last_order_date"))
    per_customer_lines = (weighted_lines_any_payment(shop).groupBy("customer_id")
                          .agg(_wsum("total_price").alias("_value"), F.sum("weight").alias("_n")))
    return (shop.customers.select("customer_id", full_name().alias("customer_name"), "state")
            .join(per_customer_orders, "customer_id", "left")
            .join(per_customer_lines, "customer_id", "left")
            .select("customer_id", "customer_name", "state",
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce("_value", F.lit(0)).cast(SUM_MONEY).alias("lifetime_value"),
                    "last_order_date",
                    half_up_ratio(F.col("_value"), F.col("_n")).alias("avg_order_value")))


def customer_lifetime_value(shop: Shop) -> DataFrame:
    """Every customer's order count, lifetime value, last order, mean line value and value quartile."""
    values = customer_values(shop)
    order = [F.col("lifetime_value").asc(), F.col("customer_id").asc()]
    return ntiles(values, order, 4, name="value_quartile")


_LIFETIME_CTE = """WITH pc AS (
  SELECT order_id, count(*) AS n FROM payments WHERE payment_status = 'Completed' GROUP BY order_id),
wl AS (
  SELECT o.customer_id, li.total_price, coalesce(pc.n, 1) AS w
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  LEFT JOIN pc ON pc.order_id = li.order_id),
lv AS (
  SELECT customer_id, sum(total_price * w) AS value, CAST(sum(CAST(total_price * 100 AS HUGEINT) * w) AS HUGEINT)
         AS cents, sum(w) AS n
  FROM wl GROUP BY customer_id),
oc AS (
  SELECT customer_id, count(DISTINCT order_id) AS order_count, max(order_date) AS last_order_date
  FROM shop_orders GROUP BY customer_id),
cv AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.state,
         coalesce(oc.order_count, 0) AS order_count,
         CAST(coalesce(lv.value, 0) AS DECIMAL(22,2)) AS lifetime_value, oc.last_order_date,
         CASE WHEN lv.n IS NULL OR lv.n = 0 THEN NULL
              ELSE CAST(sign(lv.cents) * ((2 * abs(lv.cents) + lv.n) // (2 * lv.n)) AS DECIMAL(18,0)) * 0.01
         END AS avg_order_value
  FROM customers c LEFT JOIN oc ON oc.customer_id = c.customer_id
  LEFT JOIN lv ON lv.customer_id = c.customer_id)"""

CUSTOMER_LIFETIME_VALUE_SQL = _LIFETIME_CTE + """
SELECT customer_id, customer_name, state, order_count, lifetime_value, last_order_date, avg_order_value,
       CAST(ntile(4) OVER (ORDER BY lifetime_value, customer_id) AS INTEGER) AS value_quartile
FROM cv
"""


def value_quartiles(shop: Shop) -> DataFrame:
    """Customers split into four lifetime-value quartiles, with the count and value of each."""
    tiled = customer_lifetime_value(shop)
    return (tiled.groupBy(F.col("value_quartile").alias("quartile"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("lifetime_value").cast(T.DecimalType(32, 2)).alias("total_value")))


VALUE_QUARTILES_SQL = _LIFETIME_CTE + """,
t AS (SELECT lifetime_value, ntile(4) OVER (ORDER BY lifetime_value, customer_id) AS quartile FROM cv)
SELECT CAST(quartile AS INTEGER) AS quartile, count(*) AS customers,
       CAST(sum(lifetime_value) AS DECIMAL(32,2)) AS total_value
FROM t GROUP BY quartile
"""


def seller_performance(shop: Shop) -> DataFrame:
    """Every (seller_id, seller_name): orders, revenue, mean line value and dense revenue rank."""
    per_seller_orders = shop.orders.groupBy("seller_id").agg(F.countDistinct("order_id").alias("orders"))
    per_seller_lines = (weighted_lines_any_payment(shop).groupBy("seller_id")
                        .agg(_wsum("total_price").alias("_value"), F.sum("weight").alias("_n")))
    sellers = (shop.sellers.select("seller_id", "seller_name").distinct()
               .join(per_seller_orders, "seller_id", "left")
               .join(per_seller_lines, "seller_id", "left")
               .select("seller_id", "seller_name",
                       F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                       F.coalesce("_value", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
                       F.coalesce(half_up_ratio(F.col("_value"), F.col("_n")),
                                  F.lit(0).cast(MEAN_MONEY)).alias("avg_order_value")))
    return dense_ranks(sellers, [F.col("revenue").desc()], ["revenue"], name="revenue_rank")


SELLER_PERFORMANCE_SQL = """WITH pc AS (
  SELECT order_id, count(*) AS n FROM payments WHERE payment_status = 'Completed' GROUP BY order_id),
wl AS (
  SELECT o.seller_id, li.total_price, coalesce(pc.n, 1) AS w
  FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
  LEFT JOIN pc ON pc.order_id = li.order_id),
lv AS (
  SELECT seller_id, sum(total_price * w) AS value, CAST(sum(CAST(total_price * 100 AS HUGEINT) * w) AS HUGEINT)
         AS cents, sum(w) AS n
  FROM wl GROUP BY seller_id),
oc AS (SELECT seller_id, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY seller_id),
s AS (SELECT DISTINCT seller_id, seller_name FROM sellers),
v AS (
  SELECT s.seller_id, s.seller_name, coalesce(oc.orders, 0) AS orders,
         CAST(coalesce(lv.value, 0) AS DECIMAL(22,2)) AS revenue,
         CASE WHEN lv.n IS NULL OR lv.n = 0 THEN CAST(0 AS DECIMAL(16,2))
              ELSE CAST(sign(lv.cents) * ((2 * abs(lv.cents) + lv.n) // (2 * lv.n)) AS DECIMAL(18,0)) * 0.01
         END AS avg_order_value
  FROM s LEFT JOIN oc ON oc.seller_id = s.seller_id LEFT JOIN lv ON lv.seller_id = s.seller_id)
SELECT seller_id, seller_name, orders, revenue, avg_order_value,
       CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM v
"""


def seller_revenue(shop: Shop, seller_id: int | None = None) -> DataFrame:
    """Paid revenue per (seller_id, seller_name) with distinct orders and revenue per order."""
    lines = weighted_paid_lines(shop)
    sellers = shop.sellers.select("seller_id", "seller_name")
    if seller_id is not None:
        lines = lines.filter(F.col("seller_id") == seller_id)
        sellers = sellers.filter(F.col("seller_id") == seller_id)
    per_seller = lines.groupBy("seller_id").agg(F.countDistinct("order_id").alias("total_orders"),
                                                _wsum("total_price").alias("total_revenue"))
    return (sellers.join(per_seller, "seller_id")
            .withColumn("avg_order_value",
                        half_up_ratio(F.col("total_revenue"), F.col("total_orders"), kind=SUM_MONEY)))


SELLER_REVENUE_SQL = _PAID_CTE + """,
g AS (
  SELECT s.seller_id, s.seller_name, count(DISTINCT paid.order_id) AS total_orders,
         sum(paid.total_price) AS total_revenue
  FROM paid JOIN sellers s ON s.seller_id = paid.seller_id
  GROUP BY s.seller_id, s.seller_name)
SELECT seller_id, seller_name, total_orders, CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(sign(CAST(total_revenue * 100 AS HUGEINT)) *
            ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders))
            AS DECIMAL(18,0)) * 0.01 AS avg_order_value
FROM g
"""


def _inventory_labelled(shop: Shop) -> DataFrame:
    return (shop.inventory
            .join(shop.products.select("product_id", "product_name", "category_id"), "product_id")
            .join(shop.categories, "category_id")
            .select("inventory_id", "product_id", "product_name", "category_name", "stock", "warehouse_id",
                    "last_stock_date", stock_level().alias("stock_level")))


def inventory_status(shop: Shop) -> DataFrame:
    """Every stock row with product, category, stock band and rank by stock within its warehouse."""
    labelled = _inventory_labelled(shop)
    numbered = row_numbers(labelled, [F.col("stock").asc(), F.col("inventory_id").asc()], by=["warehouse_id"],
                           name="_row")
    return ranks(numbered, ["stock"], by=["warehouse_id"], row_number="_row",
                 name="warehouse_stock_rank").drop("_row")


_INVENTORY_CTE = """WITH s AS (
  SELECT i.inventory_id, i.product_id, p.product_name, c.category_name, i.stock, i.warehouse_id, i.last_stock_date,
         CASE WHEN i.stock = 0 THEN 'OUT OF STOCK' WHEN i.stock <= 10 THEN 'CRITICAL - reorder now'
              WHEN i.stock <= 30 THEN 'LOW - plan reorder' ELSE 'HEALTHY' END AS stock_level
  FROM inventory i JOIN products p ON p.product_id = i.product_id
  JOIN categories c ON c.category_id = p.category_id)"""

INVENTORY_STATUS_SQL = _INVENTORY_CTE + """
SELECT *, CAST(rank() OVER (PARTITION BY warehouse_id ORDER BY stock) AS INTEGER) AS warehouse_stock_rank FROM s
"""


def lowest_stock(shop: Shop, k: int = 200) -> DataFrame:
    """The k stock rows with the least stock, labelled by level."""
    return _inventory_labelled(shop).orderBy(F.col("stock").asc(), F.col("inventory_id").asc()).limit(k)


LOWEST_STOCK_SQL = _INVENTORY_CTE + """
SELECT * FROM s ORDER BY stock, inventory_id LIMIT 200
"""


def payment_summary(shop: Shop) -> DataFrame:
    """Per payment mode: payments by status and the line volume behind every attempt.

    Line totals are summed per order first, so each payment meets one row.
    """
    order_totals = shop.order_items.groupBy("order_id").agg(F.sum("total_price").alias("_volume"))
    status = F.col("payment_status")
    per_payment = (shop.payments.join(order_totals, "order_id", "left")
                   .groupBy("payment_mode", "payment_id")
                   .agg(F.max((status == "Completed").cast("int")).alias("_c"),
                        F.max((status == "Pending").cast("int")).alias("_p"),
                        F.max((status == "Failed").cast("int")).alias("_f"),
                        F.sum("_volume").alias("_volume")))
    return (per_payment.groupBy("payment_mode")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("completed"),
                 F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("pending"),
                 F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("failed"),
                 F.coalesce(F.sum("_volume"), F.lit(0)).cast(SUM_MONEY).alias("volume")))


_PAYMENT_VOLUME_CTE = """WITH ot AS (SELECT order_id, sum(total_price) AS v FROM order_items GROUP BY order_id),
pv AS (
  SELECT p.payment_mode, count(DISTINCT p.payment_id) AS payments,
         count(DISTINCT CASE WHEN p.payment_status = 'Completed' THEN p.payment_id END) AS completed,
         count(DISTINCT CASE WHEN p.payment_status = 'Pending' THEN p.payment_id END) AS pending,
         count(DISTINCT CASE WHEN p.payment_status = 'Failed' THEN p.payment_id END) AS failed,
         CAST(coalesce(sum(ot.v), 0) AS DECIMAL(22,2)) AS volume
  FROM payments p LEFT JOIN ot ON ot.order_id = p.order_id GROUP BY p.payment_mode)"""

PAYMENT_SUMMARY_SQL = _PAYMENT_VOLUME_CTE + "\nSELECT * FROM pv\n"


def payment_volume_share(shop: Shop) -> DataFrame:
    """Each payment mode's volume and its share of all payment volume (0 when there is none)."""
    volumes = payment_summary(shop).select("payment_mode", "volume")
    total = volumes.agg(F.sum("volume")).scalar()
    share = F.when(total == 0, F.lit(0.0)).otherwise(
        F.col("volume").cast("double") * 100 / total.cast("double"))
    return volumes.withColumn("share", share)


PAYMENT_VOLUME_SHARE_SQL = _PAYMENT_VOLUME_CTE + """
SELECT payment_mode, volume,
       CASE WHEN sum(volume) OVER () = 0 THEN 0.0
            ELSE CAST(volume AS DOUBLE) * 100 / CAST(sum(volume) OVER () AS DOUBLE) END AS share
FROM pv
"""


def _paid_totals(shop: Shop) -> DataFrame:
    """One row: paid revenue ``_revenue`` and units ``_units``, lines joined straight to completed
    payments, orders not consulted. A global aggregate, so exactly one row even when nothing is paid."""
    lines = shop.order_items.join(completed_payment_counts(shop.payments), "order_id")
    return lines.agg(
        F.coalesce(F.sum(F.col("total_price") * F.col("paid_count")), F.lit(0)).cast(SUM_MONEY).alias("_revenue"),
        F.coalesce(F.sum(F.col("quantity") * F.col("paid_count")), F.lit(0)).cast("long").alias("_units"))


def _count(df: DataFrame) -> F.Column:
    return df.agg(F.count(F.lit(1))).scalar()


def kpis(shop: Shop) -> DataFrame:
    """The dashboard's headline figures in one row."""
    revenue, units = F.col("_revenue"), F.col("_units")
    orders = _count(shop.orders)
    failed = _count(shop.payments.filter(F.col("payment_status") == "Failed"))
    return _paid_totals(shop).select(
        _count(shop.products).alias("total_products"),
        _count(shop.customers).alias("total_customers"),
        orders.alias("total_orders"),
        _count(shop.sellers).alias("total_sellers"),
        _count(shop.categories).alias("total_categories"),
        revenue.alias("total_revenue"),
        units.alias("units_sold"),
        failed.alias("failed_payments"),
        F.when(orders == 0, F.lit(0.0)).otherwise(revenue.cast("double") / orders).alias("avg_order_value"),
    )


_PAID_TOTAL_SQL = """(SELECT CAST(coalesce(sum(li.total_price), 0) AS DECIMAL(22,2)) FROM order_items li
   JOIN payments p ON p.order_id = li.order_id AND p.payment_status = 'Completed')"""

KPIS_SQL = f"""
SELECT (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM customers) AS total_customers,
       (SELECT count(*) FROM shop_orders) AS total_orders,
       (SELECT count(*) FROM sellers) AS total_sellers,
       (SELECT count(*) FROM categories) AS total_categories,
       {_PAID_TOTAL_SQL} AS total_revenue,
       (SELECT CAST(coalesce(sum(li.quantity), 0) AS BIGINT) FROM order_items li
          JOIN payments p ON p.order_id = li.order_id AND p.payment_status = 'Completed') AS units_sold,
       (SELECT count(*) FROM payments WHERE payment_status = 'Failed') AS failed_payments,
       CASE WHEN (SELECT count(*) FROM shop_orders) = 0 THEN 0.0
            ELSE CAST({_PAID_TOTAL_SQL} AS DOUBLE) / (SELECT count(*) FROM shop_orders) END AS avg_order_value
"""


def database_snapshot(shop: Shop) -> DataFrame:
    """A one-row census: row counts of eight tables, paid revenue and failed payments."""
    revenue = F.col("_revenue")
    return _paid_totals(shop).select(
        _count(shop.products).alias("products"),
        _count(shop.customers).alias("customers"),
        _count(shop.sellers).alias("sellers"),
        _count(shop.orders).alias("orders"),
        _count(shop.order_items).alias("order_items"),
        _count(shop.payments).alias("payments"),
        _count(shop.shippings).alias("shippings"),
        _count(shop.categories).alias("categories"),
        revenue.alias("revenue"),
        _count(shop.payments.filter(F.col("payment_status") == "Failed")).alias("failed"),
    )


DATABASE_SNAPSHOT_SQL = f"""
SELECT (SELECT count(*) FROM products) AS products, (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM sellers) AS sellers, (SELECT count(*) FROM shop_orders) AS orders,
       (SELECT count(*) FROM order_items) AS order_items, (SELECT count(*) FROM payments) AS payments,
       (SELECT count(*) FROM shippings) AS shippings, (SELECT count(*) FROM categories) AS categories,
       {_PAID_TOTAL_SQL} AS revenue,
       (SELECT count(*) FROM payments WHERE payment_status = 'Failed') AS failed
"""


def product_sales_stats(shop: Shop, product_id: int | None = None) -> DataFrame:
    """Every product's paid units, revenue, distinct orders and mean unit price; zeros when unsold."""
    products = shop.products.select("product_id")
    stats = product_revenue(shop)
    if product_id is not None:
        products = products.filter(F.col("product_id") == product_id)
        stats = stats.filter(F.col("product_id") == product_id)
    avg = F.try_divide(F.col("_ppu_sum").cast("double"), F.col("_ppu_n"))
    sold = F.col("order_count").isNotNull()
    return (products.join(stats, "product_id", "left")
            .select("product_id",
                    F.coalesce("units_sold", F.lit(0)).cast("long").alias("units"),
                    F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("orders"),
                    F.when(sold, avg).otherwise(F.lit(0.0)).alias("avg_price")))


PRODUCT_SALES_STATS_SQL = _PAID_CTE + """,
g AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(total_price) AS revenue,
             count(DISTINCT order_id) AS orders, avg(CAST(price_per_unit AS DOUBLE)) AS avg_price
      FROM paid GROUP BY product_id)
SELECT p.product_id, coalesce(g.units, 0) AS units, CAST(coalesce(g.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       coalesce(g.orders, 0) AS orders, CASE WHEN g.product_id IS NULL THEN 0.0 ELSE g.avg_price END AS avg_price
FROM products p LEFT JOIN g ON g.product_id = p.product_id
"""


def total_stock(inventory: DataFrame) -> DataFrame:
    """product_id, total_stock: stock summed over the product's inventory rows."""
    return inventory.groupBy("product_id").agg(F.sum("stock").cast("long").alias("total_stock"))


def featured_products(shop: Shop, k: int = 8) -> DataFrame:
    """The k products with the highest paid revenue, with category and total stock."""
    revenue = (weighted_paid_lines(shop).groupBy("product_id").agg(_wsum("total_price").alias("revenue"))
               .join(shop.products.select("product_id"), "product_id", "left_semi"))
    top = revenue.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    stock = total_stock(shop.inventory.join(top.select("product_id"), "product_id", "left_semi"))
    return (top.join(shop.products, "product_id")
            .join(shop.categories, "category_id", "left")
            .join(stock, "product_id", "left")
            .select("product_id", "product_name", "price", "cogs", "category_id", "category_name",
                    F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock"), "revenue"))


FEATURED_PRODUCTS_SQL = _PAID_CTE + """,
r AS (SELECT paid.product_id, sum(total_price) AS revenue FROM paid
      JOIN products p ON p.product_id = paid.product_id GROUP BY paid.product_id
      ORDER BY revenue DESC, product_id LIMIT 8),
st AS (SELECT product_id, CAST(sum(stock) AS BIGINT) AS total_stock FROM inventory GROUP BY product_id)
SELECT p.product_id, p.product_name, p.price, p.cogs, p.category_id, c.category_name,
       coalesce(st.total_stock, 0) AS total_stock, CAST(r.revenue AS DECIMAL(22,2)) AS revenue
FROM r JOIN products p ON p.product_id = r.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN st ON st.product_id = p.product_id
"""


def top_sellers(shop: Shop, k: int = 5) -> DataFrame:
    """The k seller ids with the highest paid revenue, once per sellers row of the id."""
    revenue = weighted_paid_lines(shop).groupBy("seller_id").agg(_wsum("total_price").alias("revenue"))
    top = revenue.orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(k)
    return (top.join(shop.sellers.select("seller_id", "seller_name"), "seller_id", "left")
            .select("seller_id", "seller_name", "revenue"))


TOP_SELLERS_SQL = _PAID_CTE + """,
r AS (SELECT seller_id, sum(total_price) AS revenue FROM paid GROUP BY seller_id
      ORDER BY revenue DESC, seller_id LIMIT 5)
SELECT r.seller_id, s.seller_name, CAST(r.revenue AS DECIMAL(22,2)) AS revenue
FROM r LEFT JOIN sellers s ON s.seller_id = r.seller_id
"""


def recent_orders(shop: Shop, k: int = 8) -> DataFrame:
    """The newest k order lines with customer, header product, line total and each payment's status.

    The newest k rows come from at most k orders, so the k newest eligible
    orders are picked first and only they meet the lines and payments.
    """
    order = [F.col("order_date").desc(), F.col("order_id").desc()]
    eligible = (shop.orders
                .join(shop.customers.select("customer_id"), "customer_id", "left_semi")
                .join(shop.products.select("product_id"), "product_id", "left_semi")
                .join(shop.order_items.select("order_id"), "order_id", "left_semi"))
    top = eligible.orderBy(*order).limit(k)
    rows = (top.join(shop.customers.select("customer_id", full_name().alias("customer_name")), "customer_id")
            .join(shop.products.select("product_id", "product_name"), "product_id")
            .join(shop.order_items.select("order_id", "order_item_id", "total_price"), "order_id")
            .join(shop.payments.select("order_id", "payment_id", "payment_status"), "order_id", "left"))
    return (rows.orderBy(*order, F.col("order_item_id").asc(), F.col("payment_id").asc_nulls_first()).limit(k)
            .select("order_id", "order_date", "customer_name", "product_name", "total_price", "order_status",
                    "payment_status"))


RECENT_ORDERS_SQL = """
SELECT o.order_id, o.order_date, c.first_name || ' ' || c.last_name AS customer_name, p.product_name,
       li.total_price, o.order_status, pay.payment_status
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = o.product_id
JOIN order_items li ON li.order_id = o.order_id
LEFT JOIN payments pay ON pay.order_id = o.order_id
ORDER BY o.order_date DESC, o.order_id DESC, li.order_item_id, pay.payment_id NULLS FIRST
LIMIT 8
"""


def orders_page(shop: Shop, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of orders, newest first, with names and the order's line total.

    The page (at most page_size rows) is cut first; only its orders meet the other tables.
    """
    ordered = shop.orders.orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    rows = ordered.offset((page - 1) * page_size).limit(page_size) if page > 1 else ordered.limit(page_size)
    ids = rows.select("order_id")
    totals = (shop.order_items.join(ids, "order_id", "left_semi").groupBy("order_id")
              .agg(F.sum("total_price").cast(SUM_MONEY).alias("total_price")))
    seller_names = (shop.sellers.join(rows.select("seller_id"), "seller_id", "left_semi")
                    .groupBy("seller_id").agg(F.min("seller_name").alias("seller_name")))
    return (rows
            .join(shop.customers.select("customer_id", full_name().alias("customer_name")), "customer_id", "left")
            .join(shop.products.select("product_id", "product_name"), "product_id", "left")
            .join(seller_names, "seller_id", "left")
            .join(totals, "order_id", "left")
            .select("order_id", "order_date", "customer_id", "seller_id", "product_id", "order_status",
                    "customer_name", "product_name", "seller_name",
                    F.coalesce("total_price", F.lit(0).cast(SUM_MONEY)).alias("total_price")))


ORDERS_PAGE_SQL = """
WITH pg AS (SELECT * FROM shop_orders ORDER BY order_date DESC, order_id DESC LIMIT 50),
t AS (SELECT order_id, sum(total_price) AS total_price FROM order_items GROUP BY order_id),
s AS (SELECT seller_id, min(seller_name) AS seller_name FROM sellers GROUP BY seller_id)
SELECT pg.order_id, pg.order_date, pg.customer_id, pg.seller_id, pg.product_id, pg.order_status,
       c.first_name || ' ' || c.last_name AS customer_name, p.product_name, s.seller_name,
       CAST(coalesce(t.total_price, 0) AS DECIMAL(22,2)) AS total_price
FROM pg LEFT JOIN customers c ON c.customer_id = pg.customer_id
LEFT JOIN products p ON p.product_id = pg.product_id
LEFT JOIN s ON s.seller_id = pg.seller_id
LEFT JOIN t ON t.order_id = pg.order_id
"""
