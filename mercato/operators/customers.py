"""Customer records and how customers come back: merged duplicates, cohorts and the paged list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.changes.keys import rewrite_key
from mercato.schema import CUSTOMERS, DEFAULTS
from mercato.shop import Shop


def person_map(customers: DataFrame) -> DataFrame:
    """old_id, new_id: every customer_id and the smallest one of the same person.

    Records are of one person if first name, last name and state agree, whatever their case and the spaces around them.
    A record that lacks one of the three, or whose state is the default, is a person of its own.
    """
    parts = {f"_{c}": F.lower(F.trim(F.col(c))) for c in ("first_name", "last_name", "state")}
    named = customers.select("customer_id", *[part.alias(name) for name, part in parts.items()])
    whole = F.coalesce((F.least(*[F.length(name) for name in parts]) > 0) & F.col("_first_name").isNotNull() & F.col("_last_name").isNotNull()
                       & (F.col("_state") != DEFAULTS["state"].lower()), F.lit(False))
    people = named.where(whole).groupBy(*parts).agg(F.min("customer_id").alias("new_id"))
    matched = named.where(whole).join(people, list(parts)).select(F.col("customer_id").alias("old_id"), "new_id")
    return matched.unionByName(named.where(~whole).select(F.col("customer_id").alias("old_id"), F.col("customer_id").alias("new_id")))


def merge_customers(shop: Shop, path: str) -> DataFrame:
    """Merge the records of each person into the one with the smallest id and move their orders to it.

    Writes ``customers``, ``shop_orders`` and ``map`` (old_id, new_id) under ``path``. The kept record takes the person's first
    real address. Returns the kept records with the number of records and orders that each stands for.
    """
    spark = shop.orders.sparkSession
    person_map(shop.customers).write.parquet(f"{path}/map")
    mapping = spark.read.parquet(f"{path}/map")

    real = (F.trim("address") != "") & (F.col("address") != DEFAULTS["address"])
    records = shop.customers.join(mapping, F.col("customer_id") == F.col("old_id"))
    people = records.groupBy("new_id").agg(F.count(F.lit(1)).alias("records"), F.min(F.when(real, F.struct("customer_id", "address")))["address"].alias("_address"))
    kept = shop.customers.join(people, F.col("customer_id") == F.col("new_id")).withColumn("address", F.coalesce("_address", "address"))
    kept.select(*CUSTOMERS.names, "records").write.parquet(f"{path}/customers")
    rewrite_key(shop.orders, "customer_id", mapping).write.parquet(f"{path}/shop_orders")

    orders = spark.read.parquet(f"{path}/shop_orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return spark.read.parquet(f"{path}/customers").join(orders, "customer_id", "left").select(
        *CUSTOMERS.names, "records", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


MERGE_CUSTOMERS_SQL = """
WITH named AS (SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, lower(trim(state, ' ')) AS s FROM customers),
keyed AS (SELECT *, CASE WHEN f <> '' AND l <> '' AND s <> '' AND s <> 'unknown' THEN min(customer_id) OVER (PARTITION BY f, l, s) ELSE customer_id END AS kept
          FROM named),
people AS (SELECT kept, count(*) AS records, arg_min(address, customer_id) FILTER (trim(address, ' ') <> '' AND address <> 'Unknown') AS real FROM keyed GROUP BY kept),
sold AS (SELECT kept, count(*) AS orders FROM shop_orders JOIN keyed USING (customer_id) GROUP BY kept)
SELECT customer_id, first_name, last_name, state, coalesce(real, address) AS address, records, coalesce(orders, 0) AS orders
FROM customers JOIN people ON people.kept = customer_id LEFT JOIN sold ON sold.kept = customer_id
"""


def customer_cohorts(shop: Shop) -> DataFrame:
    """How many of the customers who first ordered in a month ordered again in each later one."""
    months = (shop.orders.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
              .join(shop.customers.select("customer_id"), "customer_id", "left_semi"))
    firsts = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    active = months.join(firsts, "customer_id").groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("customers"))
    sizes = active.where("order_month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    since = F.months_between("order_month", "cohort_month").cast("int")
    return active.join(sizes, "cohort_month").select("cohort_month", "order_month", since.alias("months_since"), "customers", "cohort_size",
                                                     (F.col("customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM shop_orders SEMI JOIN customers USING (customer_id)),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, order_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM m JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, order_month, cohort_size
"""


def customers_page(shop: Shop, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of the customers by id, each with the number of their orders; only the page's orders are counted."""
    rows = shop.customers.orderBy("customer_id").offset((page - 1) * page_size).limit(page_size)
    counts = shop.orders.join(rows.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return rows.join(counts, "customer_id", "left").select(*CUSTOMERS.names, F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count")).orderBy("customer_id")


CUSTOMERS_PAGE_SQL = """
SELECT c.*, (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS order_count
FROM (SELECT * FROM customers ORDER BY customer_id LIMIT 50) c ORDER BY customer_id
"""
