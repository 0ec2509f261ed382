"""CSV exports: loading the shop's exports by position and writing tables as CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato import schema
from mercato.schema import DEFAULT_AS_OF
from mercato.shop import Shop
from mercato.sources.tables import apply_defaults

# Column order of each export file; orders, payments and shippings differ from the table
# order, and the customer export has no address.
EXPORT_COLUMNS = {
    "categories": ("category_id", "category_name"),
    "products": ("product_id", "product_name", "price", "cogs", "category_id"),
    "customers": ("customer_id", "first_name", "last_name", "state"),
    "sellers": ("seller_id", "seller_name"),
    "orders": ("order_id", "order_date", "customer_id", "order_status", "product_id", "seller_id"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price"),
    "inventory": ("inventory_id", "product_id", "stock", "warehouse_id", "last_stock_date"),
    "payments": ("payment_id", "payment_date", "payment_mode", "payment_status", "order_id"),
    "shippings": ("shipping_id", "order_id", "delivery_status", "shipping_date", "return_date"),
}

# Header names of the exports where they differ from the column names.
EXPORT_HEADERS = {
    "first_name": "f_name",
    "last_name": "l_name",
    "stock": "stock_remaining",
    "warehouse_id": "ware_house_id",
    "last_stock_date": "restock_date",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def export_schema(table: str) -> T.StructType:
    declared = {f.name: f for f in schema.TABLES[table].fields}
    return T.StructType([declared[c] for c in EXPORT_COLUMNS[table]])


def read_export(spark: SparkSession, path: str, table: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One export file read by position with the table's types; missing columns get their defaults.

    The header row is skipped, not used for names; a malformed row fails the read.
    """
    raw = spark.read.options(**READ_OPTIONS).schema(export_schema(table)).csv(path)
    return apply_defaults(table, raw, as_of)


def load_csv(spark: SparkSession, folder: str, files: dict[str, str] | None = None,
             as_of: dt.date = DEFAULT_AS_OF) -> Shop:
    """The shop from a folder of CSV exports, one file (or folder) per table named ``<table>.csv``."""
    names = files or {t: f"{schema.STORED_NAMES.get(t, t)}.csv" for t in schema.TABLES}
    return Shop({t: read_export(spark, f"{folder.rstrip('/')}/{names[t]}", t, as_of) for t in schema.TABLES})


def export_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write ``df`` as CSV with a header line on each file.

    A field holding a comma, double quote or line break is quoted with inner
    quotes doubled; null and empty strings are both written as empty fields;
    spaces are kept.
    """
    renamed = df
    for column, header in (headers or {}).items():
        if column in renamed.columns:
            renamed = renamed.withColumnRenamed(column, header)
    renamed.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
