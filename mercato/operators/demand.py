"""Demand forecasts and restock quantities per product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.schema import DEFAULT_AS_OF
from mercato.shop import Shop

PERIOD = 30
#: How many past periods a forecast may average.
SPANS = (1, 2, 3, 4, 6, 9, 12)


def period_demand(shop: Shop, before: dt.date, periods: int) -> DataFrame:
    """Per catalog product the units ordered in each of the last ``periods`` 30-day periods before a date, latest first."""
    ago = F.floor((F.datediff(F.lit(before), "order_date") - 1) / PERIOD)
    orders = shop.orders.where(F.col("order_date") < F.lit(before)).select("order_id", ago.alias("ago")).where(F.col("ago") < periods)
    sums = [F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("quantity"))), F.lit(0)) for i in range(periods)]
    sold = shop.order_items.select("order_id", "product_id", "quantity").join(orders, "order_id").groupBy("product_id").agg(F.array(*sums).alias("units"))
    none = F.array_repeat(F.lit(0).cast("long"), periods)
    return shop.products.select("product_id").join(sold, "product_id", "left").withColumn("units", F.coalesce("units", none))


def _mean(first: int, span: int) -> Column:
    """Mean units of ``span`` periods from the ``first`` one on, returns not counted below zero."""
    total = F.aggregate(F.slice("units", first + 1, span), F.lit(0).cast("long"), lambda a, b: a + b)
    return F.greatest(total / span, F.lit(0.0))


def forecast(shop: Shop, start: dt.date) -> DataFrame:
    """Per catalog product the ``units`` expected in the 30 days from ``start`` on, from earlier orders only.

    Demand per product is sparse, so the last 30 days alone say little. The forecast is the mean over several
    past periods; how many is decided on the period just before ``start``: the span that would have
    forecast it with the least absolute error over all products.
    """
    history = period_demand(shop, start, max(SPANS) + 1)
    errors = F.array_min(F.array(*[F.struct(F.sum(F.abs(F.col("units")[0] - _mean(1, span))).alias("error"), F.lit(span).alias("span")) for span in SPANS]))
    best = history.agg(errors["span"].alias("best"))
    means = F.coalesce(*[F.when(F.col("best") == span, _mean(0, span)) for span in SPANS])
    return history.crossJoin(F.broadcast(best)).select("product_id", means.alias("units"))


def restock_plan(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per product: the demand expected in the next 30 days, the forecast the same method gave 30 days ago, stock and units to order.

    The earlier forecast starts on the first day of the month before and uses only orders before that day, so it can be held
    against what was sold since.
    """
    month_ago = (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    stock = shop.inventory.groupBy("product_id").agg(F.sum("stock").cast("long").alias("stock"))
    plan = forecast(shop, as_of).withColumnRenamed("units", "forecast_units").join(forecast(shop, month_ago).withColumnRenamed("units", "backtest_units"), "product_id")
    held = plan.join(stock, "product_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0).cast("long")))
    missing = F.greatest(F.ceil(F.col("forecast_units") - F.col("stock")), F.lit(0)).cast("long")
    return held.select("product_id", "forecast_units", "backtest_units", "stock", missing.alias("to_order"))
