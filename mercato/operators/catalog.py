"""Catalog lookups, listings and storefront search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.sales import total_stock
from mercato.shop import Shop


def top_priced_products(shop: Shop, k: int = 5) -> DataFrame:
    """The k most expensive products (ties by id) with their gross margin."""
    return (shop.products.orderBy(F.col("price").desc(), F.col("product_id").asc()).limit(k)
            .select("product_id", F.col("product_name").alias("name"), "price", "cogs",
                    (F.col("price") - F.col("cogs")).alias("gross_margin")))


TOP_PRICED_PRODUCTS_SQL = """
SELECT product_id, product_name AS name, price, cogs, price - cogs AS gross_margin
FROM products ORDER BY price DESC, product_id LIMIT 5
"""


def distinct_states(shop: Shop) -> DataFrame:
    """The distinct customer states, compared exactly."""
    return shop.customers.select("state").distinct()


DISTINCT_STATES_SQL = "SELECT DISTINCT state FROM customers"


def products_in_price_range(shop: Shop, lo: float = 50, hi: float = 100, pattern: str = "pro") -> DataFrame:
    """Products priced in [lo, hi] whose name holds ``pattern``, ignoring case."""
    return (shop.products
            .filter(F.col("price").between(lo, hi) & F.lower("product_name").contains(pattern.lower()))
            .select("product_id", "product_name", "price"))


PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT product_id, product_name, price FROM products
WHERE price BETWEEN 50 AND 100 AND contains(lower(product_name), 'pro')
"""


def shipments_not_returned(shop: Shop) -> DataFrame:
    """Shipments without a return date."""
    return (shop.shippings.filter(F.col("return_date").isNull())
            .select("shipping_id", "order_id", "shipping_date", "delivery_status", "return_date"))


SHIPMENTS_NOT_RETURNED_SQL = """
SELECT shipping_id, order_id, shipping_date, delivery_status, return_date FROM shippings WHERE return_date IS NULL
"""


def list_categories(shop: Shop) -> DataFrame:
    """All categories by name."""
    return shop.categories.select("category_id", "category_name").orderBy("category_name", "category_id")


LIST_CATEGORIES_SQL = "SELECT category_id, category_name FROM categories ORDER BY category_name, category_id"


def product_stock(shop: Shop, product_id: int = 7) -> DataFrame:
    """One product's stock rows, as stored."""
    return (shop.inventory.filter(F.col("product_id") == product_id)
            .select("inventory_id", "stock", "warehouse_id", "last_stock_date"))


PRODUCT_STOCK_SQL = """
SELECT inventory_id, stock, warehouse_id, last_stock_date FROM inventory WHERE product_id = 7
"""

_STOCK_CTE = "st AS (SELECT product_id, CAST(sum(stock) AS BIGINT) AS total_stock FROM inventory GROUP BY product_id)"


def product_detail(shop: Shop) -> DataFrame:
    """Each product with its category name and stock summed over all warehouses."""
    return (shop.products.join(shop.categories, "category_id", "left")
            .join(total_stock(shop.inventory), "product_id", "left")
            .select("product_id", "product_name", "price", "cogs", "category_id", "category_name",
                    F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock")))


PRODUCT_DETAIL_SQL = f"""WITH {_STOCK_CTE}
SELECT p.product_id, p.product_name, p.price, p.cogs, p.category_id, c.category_name,
       coalesce(st.total_stock, 0) AS total_stock
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN st ON st.product_id = p.product_id
"""


def product_listing(shop: Shop) -> DataFrame:
    """The catalog with category name and stock summed over warehouses; products without a category drop."""
    return (shop.products.join(shop.categories, "category_id")
            .join(total_stock(shop.inventory), "product_id", "left")
            .select("product_id", "product_name", "price", "cogs", "category_name",
                    F.coalesce("total_stock", F.lit(0)).cast("long").alias("stock")))


PRODUCT_LISTING_SQL = f"""WITH {_STOCK_CTE}
SELECT p.product_id, p.product_name, p.price, p.cogs, c.category_name, coalesce(st.total_stock, 0) AS stock
FROM products p JOIN categories c ON c.category_id = p.category_id
LEFT JOIN st ON st.product_id = p.product_id
"""

# Storefront sort choices: column and direction; 'newest' falls back to the name.
SORTS = {
    "price_asc": ("price", "asc"),
    "price_desc": ("price", "desc"),
    "name": ("product_name", "asc"),
    "newest": ("product_name", "asc"),
}


def search_products(shop: Shop, query: str = "", category_id: int | None = None, sort: str = "name",
                    page: int = 1, page_size: int = 12) -> DataFrame:
    """One page of catalog matches for a case-insensitive substring of product or category name.

    Only the page's products meet the inventory; the match count is a scalar.
    """
    q = query.lower()
    matches = shop.products.join(shop.categories, "category_id", "left")
    if q:
        hit = F.lower("product_name").contains(q) | F.coalesce(F.lower("category_name").contains(q), F.lit(False))
        matches = matches.filter(hit)
    if category_id is not None:
        matches = matches.filter(F.col("category_id") == category_id)
    total = matches.agg(F.count(F.lit(1))).scalar()
    column, direction = SORTS.get(sort, SORTS["name"])
    first = F.col(column).desc() if direction == "desc" else F.col(column).asc()
    order = [first, F.col("product_id").asc()]
    ordered = matches.orderBy(*order)
    rows = ordered.offset((page - 1) * page_size).limit(page_size) if page > 1 else ordered.limit(page_size)
    stock = total_stock(shop.inventory.join(rows.select("product_id"), "product_id", "left_semi"))
    pages = F.greatest(F.lit(1).cast("long"), F.ceil(total / F.lit(page_size)).cast("long"))
    return (rows.join(stock, "product_id", "left")
            .select("product_id", "product_name", "price", "category_name",
                    F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock"),
                    total.alias("total_matches"), pages.alias("pages")))


SEARCH_PRODUCTS_SQL = f"""WITH {_STOCK_CTE},
m AS (SELECT p.product_id, p.product_name, p.price, c.category_name
      FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
      WHERE contains(lower(p.product_name), 'gear') OR coalesce(contains(lower(c.category_name), 'gear'), false)),
n AS (SELECT count(*) AS total FROM m)
SELECT m.product_id, m.product_name, m.price, m.category_name, coalesce(st.total_stock, 0) AS total_stock,
       n.total AS total_matches, CAST(greatest(1, ceil(n.total / 12)) AS BIGINT) AS pages
FROM m CROSS JOIN n LEFT JOIN st ON st.product_id = m.product_id
ORDER BY m.price, m.product_id LIMIT 12
"""


def related_products(shop: Shop, k: int = 4, product_id: int | None = None) -> DataFrame:
    """For every product, up to k other products of its category (lowest ids first), with their stock.

    The first k+1 products of each category are enough: dropping the product
    itself leaves at least k. The per-category limit runs as a group limit
    before the shuffle, so a large category never lands in one task whole.
    """
    first = Window.partitionBy("category_id").orderBy("related_id")
    candidates = (shop.products.select("category_id", F.col("product_id").alias("related_id"),
                                       F.col("product_name").alias("related_name"),
                                       F.col("price").alias("related_price"))
                  .withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") <= k + 1))
    products = shop.products.select("product_id", "category_id")
    if product_id is not None:
        products = products.filter(F.col("product_id") == product_id)
    pairs = (products.join(candidates, "category_id")
             .filter(F.col("related_id") != F.col("product_id")))
    mine = Window.partitionBy("product_id").orderBy("_rn")
    kept = pairs.withColumn("_k", F.row_number().over(mine)).filter(F.col("_k") <= k)
    stock = total_stock(shop.inventory.join(candidates.select(F.col("related_id").alias("product_id")),
                                            "product_id", "left_semi"))
    return (kept.join(stock.withColumnRenamed("product_id", "related_id"), "related_id", "left")
            .select("product_id", "related_id", "related_name", "related_price",
                    F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock")))


RELATED_PRODUCTS_SQL = f"""WITH {_STOCK_CTE},
r AS (SELECT product_id, product_name, price, category_id,
             row_number() OVER (PARTITION BY category_id ORDER BY product_id) AS rn FROM products),
pairs AS (SELECT p.product_id, r.product_id AS related_id, r.product_name AS related_name, r.price AS related_price,
                 row_number() OVER (PARTITION BY p.product_id ORDER BY r.product_id) AS k
          FROM products p JOIN r ON r.category_id = p.category_id AND r.product_id <> p.product_id AND r.rn <= 5)
SELECT pairs.product_id, related_id, related_name, related_price, coalesce(st.total_stock, 0) AS total_stock
FROM pairs LEFT JOIN st ON st.product_id = pairs.related_id WHERE k <= 4
"""


def products_by_category(shop: Shop, category_id: int = 3) -> DataFrame:
    """One category's products with each of their stock rows, keeping products without stock."""
    return (shop.products.filter(F.col("category_id") == category_id)
            .join(shop.inventory.select("product_id", "stock", "warehouse_id", "inventory_id"), "product_id", "left")
            .select("product_id", "product_name", "price", "stock", "warehouse_id", "inventory_id"))


PRODUCTS_BY_CATEGORY_SQL = """
SELECT p.product_id, p.product_name, p.price, i.stock, i.warehouse_id, i.inventory_id
FROM products p LEFT JOIN inventory i ON i.product_id = p.product_id WHERE p.category_id = 3
"""


def price_index(shop: Shop, k: int = 5) -> DataFrame:
    """The k priciest products against the catalog's mean price.

    The index divides by the exact mean, price × count / sum, rounded once.
    """
    totals = shop.products.agg(F.struct(F.sum("price").alias("s"), F.count("price").alias("n"))).scalar()
    s, n = totals["s"], totals["n"]
    money = T.DecimalType(16, 2)
    avg = F.round(F.try_divide(s.cast(T.DecimalType(28, 2)), n.cast(T.DecimalType(18, 0))), 2).cast(money)
    index = F.round(F.try_divide((F.col("price") * n).cast(T.DecimalType(28, 2)), s.cast(T.DecimalType(24, 2))),
                    2).cast(money)
    return (shop.products.orderBy(F.col("price").desc(), F.col("product_id").asc()).limit(k)
            .select("product_id", "product_name", "price", avg.alias("avg_price"), index.alias("price_index")))


PRICE_INDEX_SQL = """
WITH t AS (SELECT CAST(sum(CAST(price * 100 AS HUGEINT)) AS HUGEINT) AS s, count(price) AS n FROM products),
top AS (SELECT product_id, product_name, price FROM products ORDER BY price DESC, product_id LIMIT 5)
SELECT top.product_id, top.product_name, top.price,
       CAST(sign(t.s) * ((2 * abs(t.s) + t.n) // (2 * t.n)) AS DECIMAL(18,0)) * 0.01 AS avg_price,
       CAST(sign(CAST(top.price * 100 AS HUGEINT) * t.s) *
            ((2 * abs(CAST(top.price * 100 AS HUGEINT)) * t.n * 100 + abs(t.s)) // (2 * abs(t.s)))
            AS DECIMAL(18,0)) * 0.01 AS price_index
FROM top CROSS JOIN t
"""


def priciest_per_category(shop: Shop) -> DataFrame:
    """The most expensive products of each category, ties kept."""
    top = shop.products.groupBy("category_id").agg(F.max("price").alias("price"))
    return (shop.products.join(top, ["category_id", "price"]).join(shop.categories, "category_id")
            .select("category_name", "product_id", "product_name", "price"))


PRICIEST_PER_CATEGORY_SQL = """
SELECT c.category_name, p.product_id, p.product_name, p.price
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.price = (SELECT max(price) FROM products q WHERE q.category_id = p.category_id)
"""


def never_ordered_products(shop: Shop) -> DataFrame:
    """Products that appear on no order line."""
    return (shop.products.join(shop.order_items.select("product_id"), "product_id", "left_anti")
            .select("product_id", "product_name"))


NEVER_ORDERED_PRODUCTS_SQL = """
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items li WHERE li.product_id = p.product_id)
"""


def product_order_counts(shop: Shop) -> DataFrame:
    """How often each product name appears on order lines, names never ordered kept with 0."""
    per_product = shop.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return (shop.products.join(per_product, "product_id", "left").groupBy("product_name")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("times_ordered")))


PRODUCT_ORDER_COUNTS_SQL = """
SELECT p.product_name, count(li.order_item_id) AS times_ordered
FROM products p LEFT JOIN order_items li ON li.product_id = p.product_id GROUP BY p.product_name
"""


def same_price_pairs(shop: Shop, rows_per_task: int = 2000) -> DataFrame:
    """Every pair of distinct products sharing exactly one price (each unordered pair once).

    The output of a price group is quadratic in its size, so a popular price
    point is split: its left rows are spread over several buckets and its right
    rows copied into each bucket, so every pair is still made exactly once but
    by several tasks. Ordinary prices keep one bucket.
    """
    products = shop.products.select("product_id", "product_name", "price")
    sizes = products.groupBy("price").agg(F.count(F.lit(1)).alias("_size"))
    splits = F.greatest(F.lit(1), F.ceil(F.col("_size") / rows_per_task)).cast("int")
    sized = products.join(sizes.withColumn("_splits", splits).drop("_size"), "price")
    left = sized.select(F.col("price"), F.col("product_id").alias("product_a_id"),
                        F.col("product_name").alias("product_a"),
                        F.pmod(F.xxhash64("product_id"), F.col("_splits")).cast("int").alias("_bucket"))
    right = sized.select(F.col("price"), F.col("product_id").alias("product_b_id"),
                         F.col("product_name").alias("product_b"),
                         F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)).alias("_bucket"))
    return (left.join(right, ["price", "_bucket"]).filter(F.col("product_a_id") < F.col("product_b_id"))
            .select("product_a", "product_b", "price", "product_a_id", "product_b_id"))


SAME_PRICE_PAIRS_SQL = """
SELECT a.product_name AS product_a, b.product_name AS product_b, a.price, a.product_id AS product_a_id,
       b.product_id AS product_b_id
FROM products a JOIN products b ON a.price = b.price AND a.product_id < b.product_id
"""


def category_warehouse_grid(shop: Shop) -> DataFrame:
    """Every category against every distinct warehouse holding stock (a null warehouse is one value).

    The distinct warehouses are a handful; they are gathered into one array and
    spread over the category rows.
    """
    ids = shop.inventory.agg(F.struct(F.array_sort(F.collect_set("warehouse_id")).alias("ids"),
                                      F.max(F.col("warehouse_id").isNull().cast("int")).alias("has_null"))).scalar()
    ids_col, has_null = ids["ids"], ids["has_null"]
    warehouses = F.when(has_null == 1, F.concat(ids_col, F.array(F.lit(None).cast("int")))).otherwise(ids_col)
    return shop.categories.select("category_name", F.explode(warehouses).alias("warehouse_id"))


CATEGORY_WAREHOUSE_GRID_SQL = """
SELECT c.category_name, w.warehouse_id
FROM categories c CROSS JOIN (SELECT DISTINCT warehouse_id FROM inventory) w
"""
