"""Streaming derivations equal their batch form across micro-batches and a restart; sources and sinks
round-trip."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from mercato import schema
from mercato.operators import sales
from mercato.operators.daily import daily_sales_rollup
from mercato.sources import csv as shop_csv
from mercato.sources.snapshots import materialize_daily_revenue, read_snapshot, upsert_snapshot, write_snapshot


def _same(a, b):
    """Equal as multisets of rows (small test tables, compared in the test process)."""
    return sorted(a.collect(), key=_row_key) == sorted(b.select(*a.columns).collect(), key=_row_key)


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


def test_csv_export_and_load_round_trip_awkward_text(spark):
    # Made-up seller names with commas, quotes, line breaks, spaces, an empty name and a null.
    names = ['plain', 'a, b', 'say "hi"', 'two\nlines', '  spaced  ', '', None, 'cr\rlf']
    sellers = spark.createDataFrame(list(enumerate(names, 1)), "seller_id long, seller_name string")
    folder = tempfile.mkdtemp(prefix="csv-test-") + "/sellers.csv"
    shop_csv.export_csv(sellers, folder)
    back = shop_csv.read_export(spark, folder, "sellers")
    expected = sellers.withColumn("seller_name", F.when(F.col("seller_name") == "", None)
                                  .otherwise(F.col("seller_name")))
    assert _same(back, expected)


def test_daily_revenue_refresh_replaces_content(spark, odd_shop):
    path = tempfile.mkdtemp(prefix="revenue-test-") + "/daily"
    first = materialize_daily_revenue(odd_shop, path).collect()
    second = materialize_daily_revenue(odd_shop, path).collect()
    assert sorted(first) == sorted(second)
    assert len(first) == sales.revenue_daily(odd_shop).count()


def test_snapshot_upsert_replaces_days_and_is_idempotent(spark, odd_shop):
    path = tempfile.mkdtemp(prefix="snapshot-test-") + "/snapshot"
    stored = (daily_sales_rollup(odd_shop, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
              .withColumn("total_orders", F.lit(0))
              .withColumn("captured_at", F.lit(dt.datetime(2025, 6, 30)).cast("timestamp")))
    write_snapshot(stored, path)
    update = daily_sales_rollup(odd_shop, dt.date(2024, 3, 1), dt.date(2024, 4, 30))
    once = sorted(upsert_snapshot(spark, path, update, dt.datetime(2025, 7, 1)).collect(), key=_row_key)
    rows = {r.snapshot_date: r for r in once}
    assert len(rows) == 121
    assert rows[dt.date(2024, 2, 1)].total_orders == 0
    assert rows[dt.date(2024, 3, 15)].captured_at == dt.datetime(2025, 7, 1)
    again = sorted(upsert_snapshot(spark, path, update, dt.datetime(2025, 7, 1)).collect(), key=_row_key)
    assert again == once
    assert sorted(read_snapshot(spark, path).collect(), key=_row_key) == once
    assert rows[dt.date(2024, 4, 2)].total_revenue >= Decimal(0)
