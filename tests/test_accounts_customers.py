"""Refunds, profit, cohorts, the customer list and merged customers against DuckDB and small hand-made rows."""

from __future__ import annotations

import pytest

from mercato import schema
from mercato.operators import accounts, customers
from mercato.shop import Shop
from table_checks import assert_same_rows


@pytest.mark.parametrize("report, sql", [
    (accounts.refunds_due, accounts.REFUNDS_DUE_SQL), (accounts.monthly_profit, accounts.MONTHLY_PROFIT_SQL),
    (customers.customer_cohorts, customers.CUSTOMER_COHORTS_SQL), (customers.customers_page, customers.CUSTOMERS_PAGE_SQL)])
def test_reports_equal_sql(odd_shop, odd_duck, report, sql):
    assert_same_rows(report(odd_shop), odd_duck, sql)


def test_merged_customers_equal_sql_and_merge_only_once(spark, odd_shop, odd_duck, tmp_path):
    assert_same_rows(customers.merge_customers(odd_shop, f"{tmp_path}/once"), odd_duck, customers.MERGE_CUSTOMERS_SQL)
    merged = odd_shop.replace(customers=spark.read.parquet(f"{tmp_path}/once/customers").drop("records"), orders=spark.read.parquet(f"{tmp_path}/once/shop_orders"))
    again = customers.merge_customers(merged, f"{tmp_path}/twice")
    assert again.where("records > 1").count() == 0 and again.count() == merged.customers.count()
    assert merged.orders.count() == odd_shop.orders.count()


def test_who_is_the_same_person(spark, odd_shop, tmp_path):
    # Made-up people for this test.
    rows = [(1, "Élan", "Roe", "Ohio", " "), (2, " ÉLAN", "roe ", "ohio", "Unknown"), (3, "élan", "ROE", "OHIO", "5 High St"), (4, "Elan", "Roe", "Ohio", "x"),
            (5, "Ann", "Lee", "Unknown", None), (6, "Ann", "Lee", "unknown", None), (7, None, "Lee", "Ohio", "y"), (8, None, "Lee", "Ohio", "z"), (9, " ", "Lee", "Ohio", "")]
    orders = spark.createDataFrame([(i, None, customer, "Pending", 1, 1) for i, customer in enumerate([1, 2, 3, 3, 5, 99])], schema.ORDERS)
    shop = odd_shop.replace(customers=spark.createDataFrame(rows, schema.CUSTOMERS), orders=orders)
    found = {r.customer_id: (r.address, r.records, r.orders) for r in customers.merge_customers(shop, f"{tmp_path}/merged").collect()}
    assert found == {1: ("5 High St", 3, 4), 4: ("x", 1, 0), 5: (None, 1, 1), 6: (None, 1, 0), 7: ("y", 1, 0), 8: ("z", 1, 0), 9: ("", 1, 0)}
    assert sorted(r.customer_id for r in spark.read.parquet(f"{tmp_path}/merged/shop_orders").collect()) == [1, 1, 1, 1, 5, 99]


def test_later_pages(odd_shop):
    ids = sorted(r.customer_id for r in odd_shop.customers.select("customer_id").collect())
    assert [r.customer_id for r in customers.customers_page(odd_shop, page=3, page_size=7).collect()] == ids[14:21]


def test_empty_shop(spark, tmp_path):
    empty = Shop({name: spark.createDataFrame([], columns) for name, columns in schema.TABLES.items()})
    for report in (accounts.refunds_due, accounts.monthly_profit, customers.customer_cohorts, customers.customers_page):
        assert report(empty).count() == 0
    assert customers.merge_customers(empty, f"{tmp_path}/merged").count() == 0
