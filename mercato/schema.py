"""Declared schemas, domains, defaults and length rules of the shop tables.

Everything else in the library reads tables through these definitions, so a job
works on any data laid out this way, whatever produced it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
LINE_MONEY = T.DecimalType(12, 2)
SUM_MONEY = T.DecimalType(22, 2)
MEAN_MONEY = T.DecimalType(16, 2)

# The date that stands in for "today" in reports and defaults.
DEFAULT_AS_OF = dt.date(2025, 7, 1)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()

CATEGORIES = _struct(("category_id", L), ("category_name", S))
PRODUCTS = _struct(("product_id", L), ("product_name", S), ("price", MONEY), ("cogs", MONEY), ("category_id", L))
CUSTOMERS = _struct(("customer_id", L), ("first_name", S), ("last_name", S), ("state", S), ("address", S))
SELLERS = _struct(("seller_id", L), ("seller_name", S))
ORDERS = _struct(
    ("order_id", L), ("order_date", D), ("customer_id", L), ("order_status", S), ("product_id", L), ("seller_id", L)
)
ORDER_ITEMS = _struct(
    ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
    ("price_per_unit", MONEY), ("total_price", LINE_MONEY),
)
INVENTORY = _struct(("inventory_id", L), ("product_id", L), ("stock", I), ("warehouse_id", I), ("last_stock_date", D))
PAYMENTS = _struct(("payment_id", L), ("payment_date", D), ("payment_mode", S), ("payment_status", S), ("order_id", L))
SHIPPINGS = _struct(("shipping_id", L), ("order_id", L), ("delivery_status", S), ("shipping_date", D), ("return_date", D))

REQUESTS = _struct(
    ("seq", L), ("requested_at", TS), ("kind", S), ("customer_id", L), ("seller_id", L), ("product_id", L),
    ("order_id", L), ("order_item_id", L), ("inventory_id", L), ("payment_id", L), ("shipping_id", L),
    ("quantity", I), ("units", I), ("new_stock", I), ("warehouse_id", I), ("event_date", D),
    ("order_status", S), ("payment_mode", S), ("payment_status", S), ("first_name", S), ("last_name", S),
    ("state", S), ("address", S), ("seller_name", S), ("product_name", S), ("price", MONEY), ("cogs", MONEY),
    ("category_id", L),
)

# Row image of a change: the union of the columns of the four tables that emit changes.
ROW_IMAGE = _struct(
    ("order_id", L), ("order_date", D), ("customer_id", L), ("seller_id", L), ("product_id", L),
    ("order_status", S), ("order_item_id", L), ("quantity", I), ("price_per_unit", MONEY),
    ("total_price", LINE_MONEY), ("inventory_id", L), ("stock", I), ("warehouse_id", I),
    ("last_stock_date", D), ("payment_id", L), ("payment_date", D), ("payment_mode", S), ("payment_status", S),
)
CHANGES = _struct(("seq", L), ("ts", TS), ("source", S), ("op", S), ("before", ROW_IMAGE), ("after", ROW_IMAGE))

# Logical table name -> declared schema, in load order.
TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "inventory": INVENTORY,
    "payments": PAYMENTS,
    "shippings": SHIPPINGS,
}

# Logical name -> stored name, where they differ: orders are kept as shop_orders.
STORED_NAMES = {"orders": "shop_orders", "requests": "shop_requests", "changes": "change_feed"}

# Primary key (the first column) of each table.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Allowed values of the enumerated columns, in their declared sort order.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
PAYMENT_STATUSES = ("Completed", "Pending", "Failed")
PAYMENT_MODES = ("Credit Card", "Gift Card", "PayPal")
DELIVERY_STATUSES = ("Pending", "In Transit", "Delivered")

ENUMS = {
    ("orders", "order_status"): ORDER_STATUSES,
    ("payments", "payment_status"): PAYMENT_STATUSES,
    ("payments", "payment_mode"): PAYMENT_MODES,
    ("shippings", "delivery_status"): DELIVERY_STATUSES,
}

# Longest allowed text per column.
MAX_LENGTHS = {
    ("categories", "category_name"): 20,
    ("products", "product_name"): 50,
    ("customers", "first_name"): 20,
    ("customers", "last_name"): 20,
    ("customers", "state"): 100,
    ("customers", "address"): 255,
    ("sellers", "seller_name"): 50,
}

# Columns that may hold null.
NULLABLE = {("customers", "address"), ("shippings", "return_date")}

# Foreign keys: (child table, column) -> parent table (the parent's primary key of the same name).
FOREIGN_KEYS = {
    ("products", "category_id"): "categories",
    ("orders", "customer_id"): "customers",
    ("orders", "seller_id"): "sellers",
    ("orders", "product_id"): "products",
    ("order_items", "order_id"): "orders",
    ("order_items", "product_id"): "products",
    ("inventory", "product_id"): "products",
    ("payments", "order_id"): "orders",
    ("shippings", "order_id"): "orders",
}

# Unique keys other than the primary key.
UNIQUE_KEYS = {
    "categories": [("category_name",)],
    "products": [("product_name",)],
    "order_items": [("order_id", "product_id")],
}

# Defaults of columns a load may lack. Dates default to the as-of date.
DEFAULTS = {
    "state": "Unknown",
    "address": "Unknown",
    "order_status": "Pending",
    "delivery_status": "Pending",
    "payment_mode": "Credit Card",
    "payment_status": "Completed",
    "stock": 0,
    "warehouse_id": 1,
}
DATE_DEFAULT_COLUMNS = ("order_date", "last_stock_date", "payment_date", "shipping_date")
