"""Standard jobs: each reads a shop folder and runs one operator with its standard parameters.

Every job takes ``(spark, path)``, where ``path`` is a folder holding one
Parquet table per shop table, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import accounts, baskets, catalog, compare, customers, daily, demand, fulfilment, grouping, history, orders, quality, sales, search, sets, text, windows
from mercato.operators.changes import Applied, checkout, interleaved, keys, parties, store
from mercato.operators.changes import catalog as catalog_changes
from mercato.operators.changes import orders as order_changes
from mercato.plans import close, dashboard, requests, sql
from mercato.plans import feeds as feed_plans
from mercato.session import scratch_path
from mercato.shop import Shop
from mercato.sources import consistent, snapshots, tables

Job = Callable[[SparkSession, str], DataFrame]

AS_OF = dt.date(2025, 7, 1)


def on_shop(fn: Callable[..., DataFrame], **params) -> Job:
    """A job that reads the shop at ``path`` and calls ``fn(shop, **params)``."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return fn(Shop.read(spark, path), **params)

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


# Revenue and dashboard reports.
paid_lines = on_shop(sales.paid_lines)
category_sales = on_shop(sales.category_sales)
top_products = on_shop(sales.top_products)
top_selling_product = on_shop(sales.top_selling_product)
revenue_daily = on_shop(sales.revenue_daily)
revenue_calendar = on_shop(sales.revenue_calendar)
revenue_by_state = on_shop(sales.revenue_by_state)
repeat_customers = on_shop(sales.repeat_customers)
revenue_weekly = on_shop(sales.revenue_weekly)
revenue_monthly = on_shop(sales.revenue_monthly)
customer_lifetime_value = on_shop(sales.customer_lifetime_value)
value_quartiles = on_shop(sales.value_quartiles)
seller_performance = on_shop(sales.seller_performance)
seller_revenue = on_shop(sales.seller_revenue)
inventory_status = on_shop(sales.inventory_status)
lowest_stock = on_shop(sales.lowest_stock, k=200)
payment_summary = on_shop(sales.payment_summary)
payment_volume_share = on_shop(sales.payment_volume_share)
kpis = on_shop(sales.kpis)
database_snapshot = on_shop(sales.database_snapshot)
product_sales_stats = on_shop(sales.product_sales_stats)
featured_products = on_shop(sales.featured_products, k=8)
top_sellers = on_shop(sales.top_sellers, k=5)
recent_orders = on_shop(sales.recent_orders, k=8)
orders_page = on_shop(sales.orders_page, page=1, page_size=50)

# Catalog lookups and storefront.
top_priced_products = on_shop(catalog.top_priced_products, k=5)
distinct_states = on_shop(catalog.distinct_states)
products_in_price_range = on_shop(catalog.products_in_price_range, lo=50, hi=100, pattern="pro")
shipments_not_returned = on_shop(catalog.shipments_not_returned)
list_categories = on_shop(catalog.list_categories)
product_stock = on_shop(catalog.product_stock, product_id=7)
product_detail = on_shop(catalog.product_detail)
product_listing = on_shop(catalog.product_listing)
search_products = on_shop(catalog.search_products, query="gear", sort="price_asc", page=1, page_size=12)
related_products = on_shop(catalog.related_products, k=4)
products_by_category = on_shop(catalog.products_by_category, category_id=3)
price_index = on_shop(catalog.price_index, k=5)
priciest_per_category = on_shop(catalog.priciest_per_category)
never_ordered_products = on_shop(catalog.never_ordered_products)
product_order_counts = on_shop(catalog.product_order_counts)
same_price_pairs = on_shop(catalog.same_price_pairs)
category_warehouse_grid = on_shop(catalog.category_warehouse_grid)

# Orders and payments state.
orders_with_names = on_shop(orders.orders_with_names)
order_details = on_shop(orders.order_details)
customer_order_coverage = on_shop(orders.customer_order_coverage)
active_customers = on_shop(orders.active_customers, as_of=AS_OF)
unpaid_orders = on_shop(orders.unpaid_orders)
shipped_unpaid = on_shop(orders.shipped_unpaid)
shipped_unsettled_payments = on_shop(orders.shipped_unsettled_payments)
customer_orders = on_shop(orders.customer_orders, customer_id=1)
customer_orders_with_log = on_shop(orders.customer_orders_with_log, customer_id=1)
customer_order_counts = on_shop(orders.customer_order_counts)
seller_order_counts = on_shop(orders.seller_order_counts)

# Aggregations, grouping sets and pivots.
order_line_stats = on_shop(grouping.order_line_stats)
categories_above_average = on_shop(grouping.categories_above_average)
order_status_counts = on_shop(grouping.order_status_counts)
price_bands = on_shop(grouping.price_bands)
monthly_orders_rollup = on_shop(grouping.monthly_orders_rollup)
category_status_rollup = on_shop(grouping.category_status_rollup)
state_status_cube = on_shop(grouping.state_status_cube)
payment_status_pivot = on_shop(grouping.payment_status_pivot)
monthly_status_pivot = on_shop(grouping.monthly_status_pivot)
payment_status_counts = on_shop(grouping.payment_status_counts)
duplicate_customers = on_shop(grouping.duplicate_customers)
duplicate_seller_names = on_shop(grouping.duplicate_seller_names)

# Planning.
restock_plan = on_shop(demand.restock_plan, as_of=AS_OF)
basket_pairs = on_shop(baskets.basket_pairs)
seller_fulfilment = on_shop(fulfilment.seller_fulfilment)

# Accounts and customers.
refunds_due = on_shop(accounts.refunds_due)
monthly_profit = on_shop(accounts.monthly_profit)
customer_cohorts = on_shop(customers.customer_cohorts)
customers_page = on_shop(customers.customers_page, page=1, page_size=50)

# Windows.
price_ranks = on_shop(windows.price_ranks)
running_revenue = on_shop(windows.running_revenue)
moving_avg_revenue = on_shop(windows.moving_avg_revenue, n=7)
revenue_day_over_day = on_shop(windows.revenue_day_over_day)
first_last_order = on_shop(windows.first_last_order)
product_category_share = on_shop(windows.product_category_share)

# Sets, scalars and text search.
names_union = on_shop(sets.names_union)
states_intersect = on_shop(sets.states_intersect)
products_except = on_shop(sets.products_except)
product_name_parts = on_shop(text.product_name_parts)
clean_seller_names = on_shop(text.clean_seller_names)
order_date_parts = on_shop(text.order_date_parts)
order_age = on_shop(text.order_age, as_of=AS_OF)
fulltext_search = on_shop(search.fulltext_search, query="gear", k=10)
term_postings = on_shop(search.product_term_postings)


def outcome_of(fn: Callable[..., Applied], **params) -> Job:
    """A job that applies one kind of request to the shop at ``path``.

    It stores the changed tables and the emitted changes in a fresh folder (or in
    ``target``) and returns the per-request outcome.
    """

    def job(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
        return store(fn(Shop.read(spark, path), **params), target or scratch_path(spark, fn.__name__))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


# Quality and comparison.


def validate_constraints(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Store the valid and the rejected rows of all nine tables and return the rejected ones."""
    return quality.write_validated(Shop.read(spark, path), target or scratch_path(spark, "validated"), AS_OF)


quality_audit = on_shop(quality.quality_audit, as_of=AS_OF)
orphan_counts = on_shop(quality.orphan_counts)
line_total_mismatches = on_shop(quality.line_total_mismatches)
below_cost_products = on_shop(quality.below_cost_products)


def normalize_cells(spark: SparkSession, path: str) -> DataFrame:
    """The catalog with every cell in canonical comparable form."""
    return compare.normalize_cells(Shop.read(spark, path).products)


# Daily snapshot, key maintenance.
daily_sales_rollup = on_shop(daily.daily_sales_rollup)


def insert_missing(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Store the payments with the requested ones that they lacked, and read them back."""
    target = target or scratch_path(spark, "payments")
    keys.payments_with_requested(Shop.read(spark, path), AS_OF).write.parquet(target)
    return spark.read.parquet(target)


assign_ids = on_shop(parties.assign_customer_ids)

# Batch changes: one outcome row per request.
add_customers = outcome_of(parties.add_customers)
remove_customers = outcome_of(parties.remove_customers)
add_sellers = outcome_of(parties.add_sellers)
remove_sellers = outcome_of(parties.remove_sellers)
add_products = outcome_of(catalog_changes.add_products)
update_products = outcome_of(catalog_changes.update_products)
remove_products = outcome_of(catalog_changes.remove_products)
add_inventory = outcome_of(catalog_changes.add_inventory, as_of=AS_OF)
remove_inventory = outcome_of(catalog_changes.remove_inventory)
set_stock = outcome_of(checkout.set_stock, as_of=AS_OF)
restock_products = outcome_of(checkout.restock_products, as_of=AS_OF)
add_orders = outcome_of(order_changes.add_orders, as_of=AS_OF)
add_order_items = outcome_of(order_changes.add_order_items)
mark_cancelled = outcome_of(order_changes.mark_cancelled)
record_payments = outcome_of(order_changes.record_payments, as_of=AS_OF)
add_shippings = outcome_of(order_changes.add_shippings, as_of=AS_OF)
record_returns = outcome_of(order_changes.record_returns, as_of=AS_OF)
cancel_orders = outcome_of(order_changes.cancel_orders, as_of=AS_OF)
place_orders = outcome_of(checkout.place_orders, as_of=AS_OF)


def bulk_load(spark: SparkSession, path: str) -> DataFrame:
    """Store the nine tables of ``path`` unchanged in a fresh folder and report their row counts."""
    return tables.bulk_load(spark, path, scratch_path(spark, "bulk-load"))


def materialize_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Store daily paid revenue in a fresh snapshot folder and read it back."""
    return snapshots.materialize_daily_revenue(Shop.read(spark, path), scratch_path(spark, "daily-revenue"))


def writing(fn: Callable[..., DataFrame], **params) -> Job:
    """A job that reads the shop at ``path`` and calls ``fn(shop, target, **params)``; without a target it writes to a fresh folder."""

    def job(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
        return fn(Shop.read(spark, path), target or scratch_path(spark, fn.__name__), **params)

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


consistent_load = writing(consistent.consistent_load, as_of=AS_OF)
renumber_keys = writing(keys.renumber_keys)
merge_customers = writing(customers.merge_customers)
order_versions = writing(history.order_versions)

# Plans over several operators.
dashboard_refresh = dashboard.dashboard_refresh
nightly_close = close.nightly_close
sql_query = sql.run_sql_query
sql_table_functions = sql.sql_table_functions
apply_requests = requests.apply_requests
stock_timeline = on_shop(interleaved.stock_timeline, as_of=AS_OF)
order_audit_log = feed_plans.order_audit_log
customer_order_counters = feed_plans.customer_order_counters
category_sales_ledger = feed_plans.category_sales_ledger
guard_negative_stock = feed_plans.guard_negative_stock
advance_paid_orders = feed_plans.advance_paid_orders
feed_derivations = feed_plans.feed_derivations
live_daily_revenue = feed_plans.live_daily_revenue
merge_order_changes = feed_plans.merge_order_changes
merge_line_changes = feed_plans.merge_line_changes
