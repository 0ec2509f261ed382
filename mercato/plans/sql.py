"""SQL access: the shop tables and named report views as temporary views, and the read
functions as SQL table functions.

Queries run in Spark's own SQL dialect; Catalyst pushes their filters and
column choices into the views' plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import orders, sales
from mercato.shop import Shop
from mercato.streaming.feeds import order_audit_log

# Named report views, as a dashboard or ad hoc query refers to them.
REPORT_VIEWS = {
    "v_order_details": orders.order_details,
    "v_top_products": sales.top_products,
    "v_revenue_daily": sales.revenue_daily,
    "v_revenue_monthly": sales.revenue_monthly,
    "v_customer_lifetime_value": sales.customer_lifetime_value,
    "v_inventory_status": sales.inventory_status,
    "v_seller_performance": sales.seller_performance,
    "v_category_sales": sales.category_sales,
    "v_payment_summary": sales.payment_summary,
}


def register_shop(shop: Shop, with_reports: bool = True, used_by: str | None = None) -> None:
    """Register the tables (orders also as shop_orders) and, optionally, the report views.

    Report views that rank over all rows pin their ranked rows when registered,
    so with ``used_by`` only the views whose names occur in that SQL text are
    built.
    """
    shop.register_views()
    sales.weighted_paid_lines(shop).createOrReplaceTempView("weighted_paid_lines")
    if with_reports:
        text = used_by.lower() if used_by is not None else None
        for name, report in REPORT_VIEWS.items():
            if text is None or name in text:
                report(shop).createOrReplaceTempView(name)


DEFAULT_QUERY = "SELECT category_name, revenue, revenue_share_pct FROM v_category_sales"


def sql_query(shop: Shop, text: str = DEFAULT_QUERY, args: dict | None = None) -> DataFrame:
    """Run an ad hoc SELECT over the shop tables and report views."""
    register_shop(shop, used_by=text)
    return shop.orders.sparkSession.sql(text, args=args)


def run_sql_query(spark: SparkSession, path: str) -> DataFrame:
    """The default ad hoc query over the shop at ``path``."""
    return sql_query(Shop.read(spark, path))


# The read functions as SQL table functions: name, parameters, output columns, body.
TABLE_FUNCTIONS = {
    "product_stock": (
        "pid BIGINT", "inventory_id BIGINT, stock INT, warehouse_id INT, last_stock_date DATE",
        "SELECT inventory_id, stock, warehouse_id, last_stock_date FROM inventory WHERE product_id = pid"),
    "customer_orders": (
        "cid BIGINT", "order_id BIGINT, order_date DATE, order_status STRING, product_name STRING, "
                      "seller_name STRING",
        "SELECT o.order_id, o.order_date, o.order_status, p.product_name, s.seller_name FROM shop_orders o "
        "JOIN products p ON p.product_id = o.product_id JOIN sellers s ON s.seller_id = o.seller_id "
        "WHERE o.customer_id = cid"),
    "customer_orders_with_log": (
        "cid BIGINT", "order_id BIGINT, order_date DATE, order_status STRING, last_action STRING, "
                      "changed_at TIMESTAMP",
        "SELECT o.order_id, o.order_date, o.order_status, l.last.action, l.last.changed_at FROM shop_orders o "
        "LEFT JOIN (SELECT order_id, max_by(named_struct('action', action, 'changed_at', changed_at), "
        "named_struct('t', changed_at, 'id', log_id)) AS last FROM order_logs GROUP BY order_id) l "
        "ON l.order_id = o.order_id WHERE o.customer_id = cid"),
    "seller_revenue": (
        "sid BIGINT", "seller_id BIGINT, seller_name STRING, total_orders BIGINT, total_revenue DECIMAL(22,2), "
                      "avg_order_value DECIMAL(22,2)",
        "SELECT s.seller_id, s.seller_name, r.total_orders, r.total_revenue, "
        "CAST(round(r.total_revenue / r.total_orders, 2) AS DECIMAL(22,2)) FROM sellers s JOIN "
        "(SELECT seller_id, count(DISTINCT order_id) AS total_orders, "
        "CAST(sum(total_price * weight) AS DECIMAL(22,2)) AS total_revenue FROM weighted_paid_lines "
        "WHERE sid IS NULL OR seller_id = sid GROUP BY seller_id) r ON r.seller_id = s.seller_id"),
    "top_selling_product": (
        "", "product_name STRING, units_sold BIGINT, revenue DECIMAL(22,2)",
        "SELECT p.product_name, CAST(sum(w.quantity * w.weight) AS BIGINT) AS units_sold, "
        "CAST(sum(w.total_price * w.weight) AS DECIMAL(22,2)) AS revenue FROM weighted_paid_lines w "
        "JOIN products p ON p.product_id = w.product_id GROUP BY p.product_name "
        "ORDER BY revenue DESC, product_name LIMIT 1"),
    "products_by_category": (
        "cat BIGINT", "product_id BIGINT, product_name STRING, price DECIMAL(10,2), stock INT, warehouse_id INT",
        "SELECT p.product_id, p.product_name, p.price, i.stock, i.warehouse_id FROM products p "
        "LEFT JOIN inventory i ON i.product_id = p.product_id WHERE p.category_id = cat"),
    "category_sales": (
        "", "category_name STRING, units_sold BIGINT, revenue DECIMAL(22,2)",
        "SELECT c.category_name, CAST(sum(w.quantity * w.weight) AS BIGINT), "
        "CAST(sum(w.total_price * w.weight) AS DECIMAL(22,2)) FROM weighted_paid_lines w "
        "JOIN products p ON p.product_id = w.product_id JOIN categories c ON c.category_id = p.category_id "
        "GROUP BY c.category_name"),
    "unpaid_orders": (
        "", "order_id BIGINT, order_date DATE, customer_id BIGINT, order_status STRING",
        "SELECT order_id, order_date, customer_id, order_status FROM shop_orders o "
        "WHERE order_status <> 'Cancelled' AND NOT EXISTS (SELECT 1 FROM payments p "
        "WHERE p.order_id = o.order_id AND p.payment_status = 'Completed')"),
    "customer_order_counts": (
        "", "customer_id BIGINT, first_name STRING, last_name STRING, state STRING, order_count BIGINT",
        "SELECT c.customer_id, c.first_name, c.last_name, c.state, coalesce(n.n, 0) FROM customers c "
        "LEFT JOIN (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY customer_id) n "
        "ON n.customer_id = c.customer_id"),
    "seller_order_counts": (
        "", "seller_id BIGINT, seller_name STRING, order_count BIGINT",
        "SELECT s.seller_id, s.seller_name, coalesce(n.n, 0) FROM sellers s "
        "LEFT JOIN (SELECT seller_id, count(*) AS n FROM shop_orders GROUP BY seller_id) n "
        "ON n.seller_id = s.seller_id"),
    "product_listing": (
        "", "product_id BIGINT, product_name STRING, price DECIMAL(10,2), cogs DECIMAL(10,2), "
            "category_name STRING, stock BIGINT",
        "SELECT p.product_id, p.product_name, p.price, p.cogs, c.category_name, coalesce(i.s, 0) FROM products p "
        "JOIN categories c ON c.category_id = p.category_id LEFT JOIN (SELECT product_id, "
        "CAST(sum(stock) AS BIGINT) AS s FROM inventory GROUP BY product_id) i ON i.product_id = p.product_id"),
}

# Arguments used when every function is called once as a check.
DEFAULT_ARGS = {"product_stock": "7", "customer_orders": "1", "customer_orders_with_log": "1",
                "seller_revenue": "NULL", "products_by_category": "3"}


def register_table_functions(shop: Shop) -> list[str]:
    """Create the read functions as temporary SQL table functions over the shop's views."""
    spark = shop.orders.sparkSession
    register_shop(shop, with_reports=False)
    if shop.table("changes") is not None:
        order_audit_log(shop.changes).createOrReplaceTempView("order_logs")
    for name, (params, returns, body) in TABLE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({returns}) "
                  f"RETURN {body}")
    return list(TABLE_FUNCTIONS)


def sql_table_functions(spark: SparkSession, path: str) -> DataFrame:
    """Register the table functions for the shop at ``path`` and call each once: function, rows."""
    shop = Shop.read(spark, path)
    names = register_table_functions(shop)
    rows = [F.struct(F.lit(name).alias("function"),
                     spark.sql(f"SELECT count(*) FROM {name}({DEFAULT_ARGS.get(name, '')})").scalar()
                     .alias("rows")) for name in names]
    return spark.range(1).select(F.inline(F.array(*rows)))
