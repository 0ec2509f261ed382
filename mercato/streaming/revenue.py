"""Daily paid revenue kept current while orders, order lines and payments change.

The stored state lies in one folder, in versions that never change once committed:

- ``log``: per micro-batch the latest change of each row;
- ``paid``: one row per paid order with its date, customer, revenue and units, in a folder per date;
- ``daily``: the revenue table, and for each date the version that holds its paid orders.

A micro-batch finds the orders that its rows belong to, now or before, works these out again from
the shop's tables and the log, and rewrites only the dates they fall on. Of several changes of a row the highest seq
decides, whenever it arrives. A batch is committed last, under the stream's name and batch id, so a restart
neither skips nor repeats one, and feeding all changes again alters nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schema import SUM_MONEY
from mercato.session import pin
from mercato.shop import Shop

IDS = {"orders": "order_id", "order_items": "order_item_id", "payments": "payment_id"}
FIELDS = ("order_id", "order_date", "customer_id", "total_price", "quantity", "payment_status")

LIVE_DAILY_REVENUE_SQL = """
WITH c AS (SELECT *, CASE source WHEN 'orders' THEN coalesce(after.order_id, before.order_id)
                     WHEN 'order_items' THEN coalesce(after.order_item_id, before.order_item_id)
                     WHEN 'payments' THEN coalesce(after.payment_id, before.payment_id) END AS id FROM change_feed),
newest AS (SELECT source, id, arg_max({'op': op, 'a': after}, seq) AS v FROM c WHERE id IS NOT NULL GROUP BY source, id),
last AS (SELECT source, id, v.op AS op, v.a AS a FROM newest),
o AS (SELECT order_id, order_date, customer_id FROM shop_orders WHERE order_id NOT IN (SELECT id FROM last WHERE source = 'orders')
      UNION ALL SELECT id, a.order_date, a.customer_id FROM last WHERE source = 'orders' AND op <> 'DELETE'),
l AS (SELECT order_id, total_price, quantity FROM order_items WHERE order_item_id NOT IN (SELECT id FROM last WHERE source = 'order_items')
      UNION ALL SELECT a.order_id, a.total_price, a.quantity FROM last WHERE source = 'order_items' AND op <> 'DELETE'),
p AS (SELECT order_id, payment_status FROM payments WHERE payment_id NOT IN (SELECT id FROM last WHERE source = 'payments')
      UNION ALL SELECT a.order_id, a.payment_status FROM last WHERE source = 'payments' AND op <> 'DELETE')
SELECT o.order_date, count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS customers,
       CAST(coalesce(sum(l.total_price), 0) AS DECIMAL(22, 2)) AS revenue, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
FROM o JOIN l USING (order_id) JOIN p USING (order_id) WHERE p.payment_status = 'Completed' AND o.order_date IS NOT NULL GROUP BY o.order_date
"""


def _paid_orders(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with lines and completed payments: date, customer, revenue and units, each line counted once per payment."""
    paid = payments.where("payment_status = 'Completed'").groupBy("order_id").agg(F.count(F.lit(1)).alias("times"))
    sums = lines.groupBy("order_id").agg(F.sum("total_price").alias("total"), F.sum("quantity").alias("n"))
    return orders.where("order_date IS NOT NULL").join(paid, "order_id").join(sums, "order_id").select(
        "order_id", "order_date", "customer_id", (F.coalesce("total", F.lit(0)) * F.col("times")).cast(SUM_MONEY).alias("revenue"),
        (F.coalesce("n", F.lit(0)) * F.col("times")).cast("long").alias("units"))


def _per_date(paid: DataFrame) -> DataFrame:
    return paid.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"),
                                          F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.sum("units").alias("units"))


def changed_rows(changes: DataFrame) -> DataFrame:
    """The latest change of each order, line and payment: source, id, seq, op and the row's values after it."""

    def id_of(source: str, key: str) -> Column:
        return F.when(F.col("source") == source, F.coalesce(f"after.{key}", f"before.{key}"))

    row = changes.withColumn("id", F.coalesce(*[id_of(source, key) for source, key in IDS.items()])).where("id IS NOT NULL")
    values = F.struct("seq", "op", *[F.col(f"after.{name}").alias(name) for name in FIELDS])
    last = row.groupBy("source", "id").agg(F.max_by(values, "seq").alias("last")).select("source", "id", "last.*")
    return last.withColumn("order_id", F.when(F.col("source") == "orders", F.col("id")).otherwise(F.col("order_id")))


@dataclass(frozen=True)
class LiveRevenue:
    """The stored state under ``root`` for the shop whose tables the changes start from."""

    root: str
    shop: Shop

    def _path(self, part: str, version: int | None = None) -> str:
        return f"{self.root.rstrip('/')}/{part}" + ("" if version is None else f"/version={version}")

    def _read(self, spark: SparkSession, part: str) -> DataFrame:
        return spark.read.option("basePath", self._path(part)).parquet(self._path(part))

    def _commit(self, spark: SparkSession, version: int, stream: str, batch_id: int) -> None:
        done = spark.createDataFrame([(stream, batch_id)], "stream string, batch_id long")
        done.coalesce(1).write.mode("overwrite").parquet(self._path("commits", version))

    def last_commit(self, spark: SparkSession) -> tuple[int, str, int] | None:
        """Version, stream and batch id of the latest commit."""
        try:
            commits = self._read(spark, "commits")
        except AnalysisException:
            return None
        return tuple(commits.orderBy(F.desc("version")).select("version", "stream", "batch_id").first())

    def _store(self, paid: DataFrame, dates: DataFrame, others: DataFrame | None, version: int) -> None:
        """Write the paid orders of ``dates`` and the revenue table; dates without any keep a row of zeros."""
        spread = paid.repartitionByRange(F.col("order_date"), F.col("order_id"))
        spread.write.mode("overwrite").partitionBy("order_date").parquet(self._path("paid", version))
        daily = dates.join(_per_date(paid), "order_date", "left").na.fill(0).withColumn("stored", F.lit(version))
        daily = daily if others is None else others.unionByName(daily)
        daily.coalesce(1).write.mode("overwrite").parquet(self._path("daily", version))

    def start(self, spark: SparkSession) -> None:
        """Store the revenue of the shop as it is, unless that was done before."""
        if self.last_commit(spark) is None:
            paid = pin(_paid_orders(self.shop.orders, self.shop.order_items, self.shop.payments))
            self._store(paid, paid.select("order_date").distinct(), None, 0)
            self._commit(spark, 0, "", -1)

    def apply(self, changes: DataFrame, stream: str, batch_id: int) -> None:
        """Bring the table up to date with a batch of changes; a batch committed before is left out."""
        spark = changes.sparkSession
        before, *done = self.last_commit(spark)
        if done == [stream, batch_id]:
            return
        version = before + 1
        changed_rows(changes).write.mode("overwrite").parquet(self._path("log", version))
        log = self._read(spark, "log").where(F.col("version") <= version)
        new = log.where(F.col("version") == version).select("source", "id")
        touched = log.join(new, ["source", "id"], "left_semi").select("order_id")
        for source, key in IDS.items():
            ids = new.where(F.col("source") == source).select(F.col("id").alias(key))
            touched = touched.union(self.shop.table(source).join(ids, key, "left_semi").select("order_id"))
        touched = pin(touched.where("order_id IS NOT NULL").distinct())
        current = pin(self._current_rows(log, touched))
        tables = [current.where(F.col("source") == source) for source in IDS]
        paid = _paid_orders(*tables)

        versions = log.where("source = 'orders'").select("order_id", "order_date").union(self.shop.orders.select("order_id", "order_date"))
        dates = pin(versions.join(touched, "order_id", "left_semi").where("order_date IS NOT NULL").select("order_date").distinct())
        daily = self._read(spark, "daily").where(F.col("version") == before).drop("version")
        held = daily.join(dates, "order_date", "left_semi").where("orders > 0").select("order_date", F.col("stored").alias("version"))
        kept = self._read(spark, "paid").join(held, ["order_date", "version"], "left_semi").join(touched, "order_id", "left_anti")
        self._store(pin(kept.select(*paid.columns).unionByName(paid)), dates, daily.join(dates, "order_date", "left_anti"), version)
        self._commit(spark, version, stream, batch_id)

    def _current_rows(self, log: DataFrame, orders: DataFrame) -> DataFrame:
        """The rows of ``orders`` in all three tables: those never changed, and the latest version of the others."""
        ids = log.join(orders, "order_id", "left_semi").select("source", "id").distinct()
        last = log.join(ids, ["source", "id"], "left_semi").groupBy("source", "id").agg(F.max_by(F.struct("op", *FIELDS), "seq").alias("last"))
        out = last.where("last.op <> 'DELETE'").select("source", "last.*").drop("op").join(orders, "order_id", "left_semi").select("source", *FIELDS)
        for source, key in IDS.items():
            changed = log.where(F.col("source") == source).select(F.col("id").alias(key)).distinct()
            rows = self.shop.table(source).join(orders, "order_id", "left_semi").join(changed, key, "left_anti")
            kinds = dict(out.dtypes)
            own = [F.col(c) if c in rows.columns else F.lit(None).cast(kinds[c]).alias(c) for c in FIELDS]
            out = out.unionByName(rows.select(F.lit(source).alias("source"), *own))
        return out

    def follow(self, changes: DataFrame, checkpoint: str) -> None:
        """Apply everything now available on a stream of changes; the checkpoint folder names the stream."""
        self.start(changes.sparkSession)
        query = changes.writeStream.foreachBatch(lambda batch, batch_id: self.apply(batch, checkpoint, batch_id)).option(
            "checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    def table(self, spark: SparkSession) -> DataFrame:
        """The current daily revenue: order_date, orders, customers, revenue, units."""
        version = self.last_commit(spark)[0]
        return spark.read.parquet(self._path("daily", version)).where("orders > 0").drop("stored")
