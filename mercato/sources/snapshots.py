"""Stored snapshots: the daily revenue table and the daily sales snapshot.

A snapshot is a Parquet table that a refresh rewrites. The daily sales
snapshot is partitioned by month, so an upsert rewrites only the months it
touches (dynamic partition overwrite) and a rerun of the same update leaves
the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.sales import weighted_paid_lines
from mercato.schema import SUM_MONEY
from mercato.session import pin, scratch_path
from mercato.shop import Shop


def daily_revenue(shop: Shop) -> DataFrame:
    """order_date, orders (distinct), revenue: paid revenue per day with paid lines."""
    return (weighted_paid_lines(shop).groupBy("order_date")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum(F.col("total_price") * F.col("weight")).cast(SUM_MONEY).alias("revenue")))


def materialize_daily_revenue(shop: Shop, path: str) -> DataFrame:
    """Write daily paid revenue to ``path``, replacing the whole content, and read it back."""
    daily_revenue(shop).write.mode("overwrite").parquet(path)
    return shop.orders.sparkSession.read.parquet(path)


MATERIALIZE_DAILY_REVENUE_SQL = """
SELECT o.order_date, count(DISTINCT o.order_id) AS orders, CAST(sum(li.total_price) AS DECIMAL(22,2)) AS revenue
FROM order_items li JOIN shop_orders o ON o.order_id = li.order_id
JOIN payments p ON p.order_id = li.order_id AND p.payment_status = 'Completed'
GROUP BY o.order_date
"""

SNAPSHOT_COLUMNS = ("snapshot_date", "total_orders", "total_revenue", "units_sold", "avg_order_value",
                    "new_customers", "top_category", "captured_at")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_month", F.date_format("snapshot_date", "yyyy-MM"))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Store a snapshot table from scratch, partitioned by month."""
    _with_month(snapshot.select(*SNAPSHOT_COLUMNS)).write.mode("overwrite").partitionBy("snapshot_month") \
        .parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def upsert_snapshot(spark: SparkSession, path: str, rollup: DataFrame, captured_at: dt.datetime) -> DataFrame:
    """Merge ``rollup`` rows into the snapshot at ``path`` by date, stamping ``captured_at`` (UTC without a zone).

    A snapshot that does not exist yet is created.
    Dates in the rollup replace the stored rows; other dates keep theirs. Only
    the months the rollup touches are rewritten. The merged months are staged
    in a fresh folder first, because a table cannot be overwritten while it is
    being read.
    """
    if captured_at.tzinfo is None:
        captured_at = captured_at.replace(tzinfo=dt.timezone.utc)
    fresh = pin(rollup.select(*[c for c in SNAPSHOT_COLUMNS if c != "captured_at"])
                .withColumn("captured_at", F.lit(captured_at).cast(T.TimestampType())))
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        write_snapshot(fresh, path)
        return read_snapshot(spark, path)
    months = _with_month(fresh).select("snapshot_month").distinct()
    touched = stored.join(months, "snapshot_month", "left_semi")
    kept = touched.join(fresh.select("snapshot_date"), "snapshot_date", "left_anti")
    merged = _with_month(fresh).unionByName(kept.select(*SNAPSHOT_COLUMNS, "snapshot_month"))
    staging = scratch_path(spark, "snapshot-merge")
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_month").parquet(path))
    return read_snapshot(spark, path)
