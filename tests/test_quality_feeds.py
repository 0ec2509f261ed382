"""Quality checks, the daily rollup and change-feed derivations against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from mercato.operators import daily
from mercato.shop import Shop


def _shop_of(spark, **tables):
    return Shop({name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()})


def test_rollup_covers_every_day(odd_shop):
    rows = daily.daily_sales_rollup(odd_shop, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert rows.count() == 31
    assert rows.filter(F.col("total_orders") < 0).count() == 0
