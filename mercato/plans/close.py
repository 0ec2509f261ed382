"""Closing a business day: roll up the day, upsert the snapshot, refresh daily revenue, audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.daily import daily_sales_rollup
from mercato.operators.quality import quality_audit
from mercato.schema import DEFAULT_AS_OF
from mercato.session import scratch_path
from mercato.shop import Shop
from mercato.sources.snapshots import materialize_daily_revenue, upsert_snapshot

SNAPSHOT_FOLDER = "daily_sales_snapshot"
REVENUE_FOLDER = "daily_revenue"


def close_day(shop: Shop, root: str, day: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF,
              captured_at: dt.datetime | None = None) -> DataFrame:
    """Close ``day`` (default: the day before as_of) into the tables under ``root``.

    Returns one row per step: step, detail and rows. The audit's failed checks
    are reported as a step, so the close records them instead of aborting. Days
    closed earlier stay in the snapshot; closing a day again replaces it.
    """
    spark = shop.orders.sparkSession
    day = day or as_of - dt.timedelta(days=1)
    captured_at = captured_at or dt.datetime.combine(as_of, dt.time(0, 0))
    rollup = daily_sales_rollup(shop, day, day)
    snapshot_path = f"{root}/{SNAPSHOT_FOLDER}"
    snapshot = upsert_snapshot(spark, snapshot_path, rollup, captured_at)
    revenue = materialize_daily_revenue(shop, f"{root}/{REVENUE_FOLDER}")
    audit = quality_audit(shop, as_of)
    failed = audit.filter(~F.col("passed"))
    steps = [
        ("rollup", F.lit(day.isoformat()), rollup.agg(F.count(F.lit(1))).scalar()),
        ("snapshot", F.lit(snapshot_path), snapshot.agg(F.count(F.lit(1))).scalar()),
        ("daily_revenue", F.lit(f"{root}/{REVENUE_FOLDER}"), revenue.agg(F.count(F.lit(1))).scalar()),
        ("audit_failed_checks", failed.agg(F.concat_ws("; ", F.sort_array(F.collect_list("check_name")))).scalar(),
         failed.agg(F.count(F.lit(1))).scalar()),
    ]
    rows = [F.struct(F.lit(step).alias("step"), detail.cast("string").alias("detail"), n.cast("long").alias("rows"))
            for step, detail, n in steps]
    return spark.range(1).select(F.inline(F.array(*rows)))


def nightly_close(spark: SparkSession, path: str) -> DataFrame:
    """Close the day before the as-of date for the shop at ``path``, into a fresh folder."""
    return close_day(Shop.read(spark, path), scratch_path(spark, "nightly-close"))
