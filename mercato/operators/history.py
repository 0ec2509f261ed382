"""The history of orders: every version with the span of changes during which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.ranking import row_numbers
from mercato.schema import ORDERS
from mercato.shop import Shop

_VALUES = [name for name in ORDERS.names if name != "order_id"]
VERSION_COLUMNS = ("order_id", "from_seq", "to_seq", "changed_at", "order_date", "customer_id", "order_status", "product_id", "seller_id")


def order_events(changes: DataFrame) -> DataFrame:
    """One event per order change: order_id, from_seq, changed_at, live (false for a deletion) and the order's new values."""
    live = F.col("op") != "DELETE"
    events = changes.where("source = 'orders'").select(F.coalesce("after.order_id", "before.order_id").alias("order_id"), F.col("seq").alias("from_seq"),
                                                       F.col("ts").alias("changed_at"), live.alias("live"), *[F.col(f"after.{c}").alias(c) for c in _VALUES])
    return events.where("order_id IS NOT NULL")


def _past_events(versions: DataFrame) -> DataFrame:
    """The events that led to a version table: each version's start, and each end, of which only deletions are not a start too."""
    starts = versions.select("order_id", "from_seq", "changed_at", F.lit(True).alias("live"), *_VALUES)
    ends = versions.where("to_seq IS NOT NULL").select("order_id", F.col("to_seq").alias("from_seq"))
    deletions = ends.join(starts.select("order_id", "from_seq"), ["order_id", "from_seq"], "left_anti").withColumn("live", F.lit(False))
    return starts.unionByName(deletions, allowMissingColumns=True)


def extend_versions(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """``versions`` after more changes, which may repeat earlier ones or come late.

    An order's next change ends a version. It is found by its number within the order, so an
    order with a large share of all changes is still spread over tasks.
    """
    events = _past_events(versions).unionByName(order_events(changes)).dropDuplicates(["order_id", "from_seq"])
    numbered = row_numbers(events, [F.col("from_seq").asc_nulls_first()], by=["order_id"], name="_n", kind="long")
    following = numbered.select("order_id", (F.col("_n") - 1).alias("_n"), F.col("from_seq").alias("to_seq"))
    return numbered.join(following, ["order_id", "_n"], "left").where("live").select(*VERSION_COLUMNS)


def first_versions(orders: DataFrame) -> DataFrame:
    """The orders as they stand before any change."""
    none = {"from_seq": F.lit(None).cast("long"), "to_seq": F.lit(None).cast("long"), "changed_at": F.lit(None).cast("timestamp")}
    return orders.withColumns(none).select(*VERSION_COLUMNS)


def orders_after(versions: DataFrame, seq: int) -> DataFrame:
    """The orders as they stood after change ``seq``."""
    valid = (F.col("from_seq").isNull() | (F.col("from_seq") <= seq)) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
    return versions.where(valid).select(*ORDERS.names)


def order_versions(shop: Shop, path: str, earlier: str | None = None) -> DataFrame:
    """Write every version of each order to ``path`` and read the table back.

    With ``earlier``, a version table stored before, the change feed extends that one; changes it has seen add nothing.
    """
    spark = shop.orders.sparkSession
    versions = spark.read.parquet(earlier) if earlier else first_versions(shop.orders)
    extend_versions(versions, shop.changes).write.parquet(path)
    return spark.read.parquet(path)


ORDER_VERSIONS_SQL = """
WITH feed AS (SELECT DISTINCT ON (seq) * FROM change_feed WHERE source = 'orders'),
events AS (
 SELECT order_id, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts, 'INSERT' AS op, order_date, customer_id, order_status, product_id, seller_id FROM shop_orders
 UNION ALL
 SELECT coalesce(after.order_id, before.order_id), seq, ts, op, after.order_date, after.customer_id, after.order_status, after.product_id, after.seller_id
 FROM feed WHERE coalesce(after.order_id, before.order_id) IS NOT NULL),
spans AS (SELECT *, lead(seq) OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS to_seq FROM events)
SELECT order_id, seq AS from_seq, to_seq, ts AS changed_at, order_date, customer_id, order_status, product_id, seller_id FROM spans WHERE op <> 'DELETE'
"""
