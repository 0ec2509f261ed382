"""Scalar reports: name pieces, cleaned seller names, date parts and order ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import calendar_age, weekday_name, weekday_number
from mercato.schema import DEFAULT_AS_OF
from mercato.shop import Shop


def product_name_parts(shop: Shop) -> DataFrame:
    """Each product name in pieces: upper case, length, first five and last three characters, underscore split."""
    name = F.col("product_name")
    return shop.products.select(
        "product_id", "product_name",
        F.upper(name).alias("upper_name"),
        F.length(name).alias("name_length"),
        F.substring(name, 1, 5).alias("first_five"),
        F.right(name, F.lit(3)).alias("last_three"),
        F.instr(name, "_").alias("first_underscore_pos"),
        F.split_part(name, F.lit("_"), F.lit(1)).alias("first_segment"),
    )


PRODUCT_NAME_PARTS_SQL = """
SELECT product_id, product_name, upper(product_name) AS upper_name, CAST(length(product_name) AS INTEGER) AS name_length,
       left(product_name, 5) AS first_five, right(product_name, 3) AS last_three,
       CAST(instr(product_name, '_') AS INTEGER) AS first_underscore_pos,
       split_part(product_name, '_', 1) AS first_segment
FROM products
"""


def clean_seller_names(shop: Shop) -> DataFrame:
    """Each seller row with a display name (a fallback for empty names) and a cleaned, cut name."""
    name = F.col("seller_name")
    return shop.sellers.select(
        "seller_id", "seller_name",
        F.coalesce(F.nullif(name, F.lit("")), F.lit("Unnamed seller")).alias("display_name"),
        F.substring(F.replace(name, F.lit("-"), F.lit(" ")), 1, 50).alias("cleaned_name"),
    )


CLEAN_SELLER_NAMES_SQL = """
SELECT seller_id, seller_name, coalesce(nullif(seller_name, ''), 'Unnamed seller') AS display_name,
       substring(replace(seller_name, '-', ' '), 1, 50) AS cleaned_name
FROM sellers
"""


def order_date_parts(shop: Shop) -> DataFrame:
    """Each order date as year, month, weekday number (Sunday 0) and English weekday name."""
    d = F.col("order_date")
    return shop.orders.select("order_id", "order_date", F.year(d).alias("yr"), F.month(d).alias("mth"),
                              weekday_number(d).alias("day_of_week"), weekday_name(d).alias("weekday"))


ORDER_DATE_PARTS_SQL = """
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS yr, CAST(month(order_date) AS INTEGER) AS mth,
       CAST(dayofweek(order_date) AS INTEGER) AS day_of_week, dayname(order_date) AS weekday
FROM shop_orders
"""


def order_age(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each order's calendar age at the as-of date in years, months and days (negated for future orders)."""
    years, months, days = calendar_age("order_date", as_of)
    return shop.orders.select("order_id", years.alias("years"), months.alias("months"), days.alias("days"))


ORDER_AGE_SQL = """
WITH e AS (SELECT order_id, order_date > DATE '2025-07-01' AS future,
                  least(order_date, DATE '2025-07-01') AS a, greatest(order_date, DATE '2025-07-01') AS b
           FROM shop_orders),
f AS (SELECT order_id, future, a, year(b) - year(a) AS y, month(b) - month(a) AS m, day(b) - day(a) AS d FROM e),
g AS (SELECT order_id, future, CASE WHEN d < 0 THEN d + day(last_day(a)) ELSE d END AS d,
             CASE WHEN d < 0 THEN m - 1 ELSE m END AS m, y FROM f),
h AS (SELECT order_id, future, d, CASE WHEN m < 0 THEN m + 12 ELSE m END AS m,
             CASE WHEN m < 0 THEN y - 1 ELSE y END AS y FROM g)
SELECT order_id, CAST(CASE WHEN future THEN -y ELSE y END AS INTEGER) AS years,
       CAST(CASE WHEN future THEN -m ELSE m END AS INTEGER) AS months,
       CAST(CASE WHEN future THEN -d ELSE d END AS INTEGER) AS days
FROM h
"""
