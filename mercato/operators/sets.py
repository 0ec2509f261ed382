"""Set operations over names, states and product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.shop import Shop


def names_union(shop: Shop) -> DataFrame:
    """The distinct names among products and sellers, compared exactly."""
    products = shop.products.select(F.col("product_name").alias("name"))
    sellers = shop.sellers.select(F.col("seller_name").alias("name"))
    return products.union(sellers).distinct()


NAMES_UNION_SQL = "SELECT product_name AS name FROM products UNION SELECT seller_name FROM sellers"


def states_intersect(shop: Shop) -> DataFrame:
    """States held both by customers and by the customers of some order (null counts as a value)."""
    ordering = shop.orders.select("customer_id").join(shop.customers.select("customer_id", "state"), "customer_id")
    return shop.customers.select("state").intersect(ordering.select("state"))


STATES_INTERSECT_SQL = """
SELECT state FROM customers
INTERSECT
SELECT c.state FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
"""


def products_except(shop: Shop) -> DataFrame:
    """Catalog product ids used by no order line."""
    return shop.products.select("product_id").subtract(shop.order_items.select("product_id"))


PRODUCTS_EXCEPT_SQL = "SELECT product_id FROM products EXCEPT SELECT product_id FROM order_items"
