"""What the shop earned after the cost of goods, and what it owes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import money_sum
from mercato.operators.sales import weighted_paid_lines
from mercato.schema import SUM_MONEY
from mercato.shop import Shop


def refunds_due(shop: Shop) -> DataFrame:
    """Completed payments to give back: all those of cancelled orders, and all but the first of the others.

    A payment has no amount of its own; it pays its order's lines in full, each line counted once
    however often it was loaded. Orders worth nothing and payments of unknown orders give no row.
    """
    paid = shop.payments.where("payment_status = 'Completed'").select("payment_id", "order_id", "payment_mode", "payment_date")
    firsts = paid.groupBy("order_id").agg(F.min(F.struct("payment_date", "payment_id"))["payment_id"].alias("_first"), F.count(F.lit(1)).alias("_n"))
    cancelled = F.col("order_status") == "Cancelled"
    owed = (shop.orders.select("order_id", "customer_id", cancelled.alias("_cancelled")).join(firsts, "order_id")
            .where("_cancelled OR _n > 1"))
    lines = shop.order_items.join(owed, "order_id", "left_semi").groupBy("order_id", "order_item_id").agg(F.first("total_price").alias("total_price"))
    worth = lines.groupBy("order_id").agg(money_sum("total_price").alias("amount")).where("amount > 0")
    back = paid.join(owed.join(worth, "order_id"), "order_id").where("_cancelled OR payment_id <> _first")
    reason = F.when(F.col("_cancelled"), "cancelled").otherwise("paid_again")
    return back.select("payment_id", "order_id", "customer_id", "payment_mode", reason.alias("reason"), "amount")


REFUNDS_DUE_SQL = """
WITH worth AS (SELECT order_id, sum(total_price) AS amount FROM (SELECT DISTINCT ON (order_item_id) * FROM order_items) GROUP BY order_id),
paid AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) AS n FROM payments WHERE payment_status = 'Completed')
SELECT payment_id, order_id, customer_id, payment_mode, CASE WHEN order_status = 'Cancelled' THEN 'cancelled' ELSE 'paid_again' END AS reason,
       CAST(amount AS DECIMAL(22,2)) AS amount
FROM paid JOIN shop_orders USING (order_id) JOIN worth USING (order_id) WHERE amount > 0 AND (order_status = 'Cancelled' OR n > 1)
"""


def monthly_profit(shop: Shop) -> DataFrame:
    """Paid revenue per month and category, the cost of the goods sold, the profit, and the loss on lines sold below cost.

    Revenue from lines whose product or cost is unknown is shown apart and counts as neither profit nor loss.
    """
    lines = weighted_paid_lines(shop).join(shop.products.select("product_id", "category_id", "cogs"), "product_id", "left")
    cost = F.col("quantity") * F.col("cogs")
    lines = lines.select(F.trunc("order_date", "month").alias("month"), "category_id", "total_price", "weight", cost.alias("cost"))

    def total(value):
        return F.coalesce(F.sum(value * F.col("weight")), F.lit(0)).cast(SUM_MONEY)

    loss = F.col("cost") - F.col("total_price")
    sums = lines.groupBy("month", "category_id").agg(
        total(F.col("total_price")).alias("revenue"), total(F.when(F.col("cost").isNull(), F.col("total_price"))).alias("uncosted_revenue"),
        total(F.col("cost")).alias("cost"), total(F.when(loss > 0, loss)).alias("below_cost_loss"))
    profit = (F.col("revenue") - F.col("uncosted_revenue") - F.col("cost")).cast(SUM_MONEY)
    return sums.select("month", "category_id", "revenue", "uncosted_revenue", "cost", profit.alias("profit"), "below_cost_loss")


MONTHLY_PROFIT_SQL = """
WITH paid AS (
 SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category_id, li.total_price, li.quantity * p.cogs AS cost
 FROM order_items li JOIN shop_orders o USING (order_id) JOIN payments pay ON pay.order_id = li.order_id AND pay.payment_status = 'Completed'
 LEFT JOIN products p ON p.product_id = li.product_id)
SELECT month, category_id, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(total_price) FILTER (cost IS NULL), 0) AS DECIMAL(22,2)) AS uncosted_revenue, CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS cost,
       CAST(coalesce(sum(total_price - cost) FILTER (cost IS NOT NULL), 0) AS DECIMAL(22,2)) AS profit,
       CAST(coalesce(sum(cost - total_price) FILTER (cost > total_price), 0) AS DECIMAL(22,2)) AS below_cost_loss
FROM paid GROUP BY month, category_id
"""
