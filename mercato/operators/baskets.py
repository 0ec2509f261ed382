"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import pin
from mercato.shop import Shop

#: Products of a basket that are paired in one piece; larger baskets are cut.
PIECE = 256

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IN (SELECT order_id FROM shop_orders) AND order_id IN (SELECT order_id FROM payments WHERE payment_status = 'Completed')),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, p.baskets, na.baskets AS baskets_a, nb.baskets AS baskets_b,
       p.baskets::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.baskets::DOUBLE * nb.baskets) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""


def paid_baskets(shop: Shop) -> DataFrame:
    """(order_id, product_id): the distinct products of every order with a completed payment."""
    paid = shop.payments.where("payment_status = 'Completed'").select("order_id")
    lines = shop.order_items.select("order_id", "product_id").join(shop.orders.select("order_id"), "order_id", "left_semi")
    return lines.join(paid, "order_id", "left_semi").distinct()


def pairs_within(baskets: DataFrame, piece: int = PIECE) -> DataFrame:
    """(product_a, product_b, baskets): how many baskets hold both products, for every pair that shares one.

    A basket is cut into parts of about ``piece`` products, and every two parts meet in a group of their own.
    So a basket of thousands of products is paired by many tasks, and no group outgrows two parts.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / piece).cast("int").alias("parts"))
    placed = baskets.join(sizes, "order_id").withColumn("part", F.pmod(F.hash("product_id"), F.col("parts")))
    met = placed.select("order_id", "product_id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    groups = met.groupBy("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("product_id", "part")).alias("members")).where(F.size("members") > 1)
    first = groups.select("low", "high", "members", F.explode("members").alias("a"))
    # Two products of one part meet in all groups of that part, but count only in the part's own.
    partners = F.filter("members", lambda b: (b["product_id"] > F.col("a.product_id")) & (F.least(b["part"], F.col("a.part")) == F.col("low"))
                        & (F.greatest(b["part"], F.col("a.part")) == F.col("high")))
    pairs = first.select(F.col("a.product_id").alias("product_a"), F.explode(partners).alias("b")).select("product_a", F.col("b.product_id").alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def basket_pairs(shop: Shop) -> DataFrame:
    """Every pair of products bought together: shared baskets, baskets of each, and lift (above 1: more often than chance)."""
    baskets = pin(paid_baskets(shop))
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.countDistinct("order_id").cast("double").alias("total"))
    a, b = (held.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"baskets_{x}")) for x in "ab")
    lift = F.col("baskets") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs_within(baskets).join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
