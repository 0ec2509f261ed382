"""Key maintenance: inserting only missing keys, renumbering, and cascading key updates to foreign keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.changes import union_all
from mercato.operators.changes.orders import payment_rows
from mercato.operators.ranking import row_numbers
from mercato.schema import DEFAULT_AS_OF, FOREIGN_KEYS, PRIMARY_KEYS, STORED_NAMES
from mercato.shop import Shop


def insert_missing(target: DataFrame, rows: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """``target`` plus the rows whose key it lacks; of several rows per new key, the lowest ``order`` wins."""
    columns = target.columns
    first = (rows.groupBy(key).agg(F.min_by(F.struct(*[c for c in columns if c != key]), F.col(order)).alias("_r"))
             .select(key, *[F.col(f"_r.{c}").alias(c) for c in columns if c != key]))
    new = first.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*columns))


def payments_with_requested(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The payments table after inserting the payment requests whose payment_id is new."""
    requested = payment_rows(shop.requests.filter(F.col("kind") == "record_payment"), as_of)
    return insert_missing(shop.payments, requested.filter(F.col("payment_id").isNotNull()), "payment_id")


class KeyHeld(ValueError):
    """Raised when a key to be rewritten is held by a table whose foreign key does not cascade."""


def rewrite_key(df: DataFrame, column: str, mapping: DataFrame, keep_unmapped: bool = True) -> DataFrame:
    """``df`` with ``column`` replaced by its new id in ``mapping`` (old_id, new_id); ids that it lacks stay or become null."""
    mapped = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    new = F.coalesce("_new", column) if keep_unmapped else F.col("_new")
    return df.join(mapped, df[column] == mapped["_old"], "left").withColumn(column, new).select(*df.columns)


def cascade_key_updates(shop: Shop, mapping: DataFrame, ledger: DataFrame | None = None, parent: str = "categories") -> dict[str, DataFrame]:
    """Rewrite the keys of ``parent`` by ``mapping`` (old_id, new_id), and every foreign key that points at them.

    The sales ledger's category and product keys do not cascade, so a mapped key held by
    the ledger rejects the whole map. Returns the rewritten tables.
    """
    key = PRIMARY_KEYS[parent]
    if ledger is not None and key in ledger.columns:
        held = ledger.join(mapping.withColumnRenamed("old_id", key), key, "left_semi")
        if not held.isEmpty():
            raise KeyHeld(f"a {key} to be rewritten is held by the sales ledger")
    children = [table for (table, column), of in FOREIGN_KEYS.items() if of == parent]
    return {table: rewrite_key(shop.table(table), key, mapping) for table in (parent, *children)}


def renumber_keys(shop: Shop, path: str) -> DataFrame:
    """Give every table the keys 1, 2, 3, ... in the order of the old ones, and write tables and maps under ``path``.

    Rows that share a key share the new one. Foreign keys follow; one without a parent becomes null, as its number may
    now belong to another row. ``path/maps`` holds old_id and new_id per table, ``path/tables`` the renumbered tables,
    each with the column old_id besides its own.
    Returns one row per stored row: table_name, old_id, new_id and its foreign keys.
    """
    spark = shop.orders.sparkSession
    maps = {}
    for table, key in PRIMARY_KEYS.items():
        ids = shop.table(table).select(F.col(key).alias("old_id")).where("old_id IS NOT NULL").distinct()
        row_numbers(ids, [F.col("old_id")], name="new_id", kind="long").write.parquet(f"{path}/maps/{table}")
        maps[table] = spark.read.parquet(f"{path}/maps/{table}")
    report = []
    for table, key in PRIMARY_KEYS.items():
        renumbered, parents = shop.table(table).withColumn("old_id", F.col(key)), {column: of for (child, column), of in FOREIGN_KEYS.items() if child == table}
        for column, of in {key: table, **parents}.items():
            renumbered = rewrite_key(renumbered, column, maps[of], keep_unmapped=False)
        stored = f"{path}/tables/{STORED_NAMES.get(table, table)}.parquet"
        renumbered.write.parquet(stored)
        links = [(F.col(c) if c in parents else F.lit(None).cast("long")).alias(c) for c in dict.fromkeys(PRIMARY_KEYS[of] for of in FOREIGN_KEYS.values())]
        report.append(spark.read.parquet(stored).select(F.lit(STORED_NAMES.get(table, table)).alias("table_name"), "old_id", F.col(key).alias("new_id"), *links))
    return union_all(report)


RENUMBER_KEYS_SQL = """
WITH c AS (SELECT DISTINCT category_id AS o, dense_rank() OVER (ORDER BY category_id) AS n FROM categories),
 p AS (SELECT DISTINCT product_id AS o, dense_rank() OVER (ORDER BY product_id) AS n FROM products),
 cu AS (SELECT DISTINCT customer_id AS o, dense_rank() OVER (ORDER BY customer_id) AS n FROM customers),
 s AS (SELECT DISTINCT seller_id AS o, dense_rank() OVER (ORDER BY seller_id) AS n FROM sellers),
 so AS (SELECT DISTINCT order_id AS o, dense_rank() OVER (ORDER BY order_id) AS n FROM shop_orders)
SELECT 'categories' AS table_name, category_id AS old_id, dense_rank() OVER (ORDER BY category_id) AS new_id, NULL::BIGINT AS category_id,
       NULL::BIGINT AS customer_id, NULL::BIGINT AS seller_id, NULL::BIGINT AS product_id, NULL::BIGINT AS order_id FROM categories
UNION ALL SELECT 'products', product_id, dense_rank() OVER (ORDER BY product_id), c.n, NULL, NULL, NULL, NULL FROM products LEFT JOIN c ON c.o = category_id
UNION ALL SELECT 'customers', customer_id, dense_rank() OVER (ORDER BY customer_id), NULL, NULL, NULL, NULL, NULL FROM customers
UNION ALL SELECT 'sellers', seller_id, dense_rank() OVER (ORDER BY seller_id), NULL, NULL, NULL, NULL, NULL FROM sellers
UNION ALL SELECT 'shop_orders', order_id, dense_rank() OVER (ORDER BY order_id), NULL, cu.n, s.n, p.n, NULL FROM shop_orders
 LEFT JOIN cu ON cu.o = customer_id LEFT JOIN s ON s.o = seller_id LEFT JOIN p ON p.o = product_id
UNION ALL SELECT 'order_items', order_item_id, dense_rank() OVER (ORDER BY order_item_id), NULL, NULL, NULL, p.n, so.n FROM order_items
 LEFT JOIN p ON p.o = product_id LEFT JOIN so ON so.o = order_id
UNION ALL SELECT 'inventory', inventory_id, dense_rank() OVER (ORDER BY inventory_id), NULL, NULL, NULL, p.n, NULL FROM inventory LEFT JOIN p ON p.o = product_id
UNION ALL SELECT 'payments', payment_id, dense_rank() OVER (ORDER BY payment_id), NULL, NULL, NULL, NULL, so.n FROM payments LEFT JOIN so ON so.o = order_id
UNION ALL SELECT 'shippings', shipping_id, dense_rank() OVER (ORDER BY shipping_id), NULL, NULL, NULL, NULL, so.n FROM shippings LEFT JOIN so ON so.o = order_id
"""
