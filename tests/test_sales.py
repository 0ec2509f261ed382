"""Revenue reports against their SQL statements, run by DuckDB over the same files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from mercato.operators import sales

CASES = [
    ("paid_lines", sales.paid_lines, sales.PAID_LINES_SQL),
    ("category_sales", sales.category_sales, sales.CATEGORY_SALES_SQL),
    ("top_products", sales.top_products, sales.TOP_PRODUCTS_SQL),
    ("top_selling_product", sales.top_selling_product, sales.TOP_SELLING_PRODUCT_SQL),
    ("revenue_daily", sales.revenue_daily, sales.REVENUE_DAILY_SQL),
    ("revenue_calendar", sales.revenue_calendar, sales.REVENUE_CALENDAR_SQL),
    ("revenue_by_state", sales.revenue_by_state, sales.REVENUE_BY_STATE_SQL),
    ("repeat_customers", sales.repeat_customers, sales.REPEAT_CUSTOMERS_SQL),
    ("revenue_weekly", sales.revenue_weekly, sales.REVENUE_WEEKLY_SQL),
    ("revenue_monthly", sales.revenue_monthly, sales.REVENUE_MONTHLY_SQL),
    ("customer_lifetime_value", sales.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    ("value_quartiles", sales.value_quartiles, sales.VALUE_QUARTILES_SQL),
    ("seller_performance", sales.seller_performance, sales.SELLER_PERFORMANCE_SQL),
    ("seller_revenue", sales.seller_revenue, sales.SELLER_REVENUE_SQL),
    ("inventory_status", sales.inventory_status, sales.INVENTORY_STATUS_SQL),
    ("lowest_stock", sales.lowest_stock, sales.LOWEST_STOCK_SQL),
    ("payment_summary", sales.payment_summary, sales.PAYMENT_SUMMARY_SQL),
    ("payment_volume_share", sales.payment_volume_share, sales.PAYMENT_VOLUME_SHARE_SQL),
    ("kpis", sales.kpis, sales.KPIS_SQL),
    ("database_snapshot", sales.database_snapshot, sales.DATABASE_SNAPSHOT_SQL),
    ("product_sales_stats", sales.product_sales_stats, sales.PRODUCT_SALES_STATS_SQL),
    ("featured_products", sales.featured_products, sales.FEATURED_PRODUCTS_SQL),
    ("top_sellers", sales.top_sellers, sales.TOP_SELLERS_SQL),
    ("recent_orders", sales.recent_orders, sales.RECENT_ORDERS_SQL),
    ("orders_page", sales.orders_page, sales.ORDERS_PAGE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(name, fn, sql, odd_shop, odd_duck):
    assert_same_rows(fn(odd_shop), odd_duck, sql)


def test_paid_lines_count_once_keeps_each_line_once(odd_shop):
    once = sales.paid_lines(odd_shop, count_once=True)
    weighted = sales.weighted_paid_lines(odd_shop)
    assert once.count() == weighted.count()
    assert sales.paid_lines(odd_shop).count() == weighted.agg(F.sum("weight")).first()[0]


def test_top_products_with_k_is_the_head_of_the_full_ranking(odd_shop):
    head = sales.top_products(odd_shop, k=5).orderBy("rank").collect()
    full = sales.top_products(odd_shop).filter(F.col("rank") <= 5).orderBy("rank").collect()
    assert head == full


def test_shares_add_up_to_about_100(odd_shop):
    total = sales.category_sales(odd_shop).agg(F.sum("revenue_share_pct")).first()[0]
    assert abs(total - 100) < 0.2
