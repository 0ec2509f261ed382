"""Jobs that change tables store them: the changed tables, the changes and the snapshot's history."""

from __future__ import annotations

import datetime as dt

from interleaved_model import Shopkeeper

from mercato import jobs
from mercato.plans.close import SNAPSHOT_FOLDER, close_day
from mercato.session import scratch_path
from mercato.sources.snapshots import read_snapshot


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_request_job_stores_tables_and_changes(spark, odd_dir, odd_shop):
    target = scratch_path(spark, "restock")
    outcome = jobs.restock_products(spark, odd_dir, target)
    model = Shopkeeper(odd_shop.replace(requests=odd_shop.requests.where("kind = 'restock'")))
    model.run()
    assert {r.seq: (r.accepted, r.reason) for r in outcome.collect()} == model.outcomes
    assert {r.seq: r.stock_after for r in outcome.collect() if r.accepted} == {seq: told[2] for seq, told in model.timeline.items()}
    stored = {r.inventory_id: r.asDict() for r in spark.read.parquet(f"{target}/tables/inventory").collect()}
    assert stored == model.inventory
    changes = spark.read.parquet(f"{target}/changes").collect()
    assert sorted(r.seq for r in changes) == list(range(1, len(changes) + 1))
    assert {r.request_seq for r in changes} == set(model.timeline)


def test_closing_days_keeps_history(spark, odd_shop):
    root = scratch_path(spark, "close")
    first, second = dt.date(2025, 6, 28), dt.date(2025, 6, 29)
    for day in (first, second, second):
        close_day(odd_shop, root, day)
    stored = read_snapshot(spark, f"{root}/{SNAPSHOT_FOLDER}")
    assert sorted(r.snapshot_date for r in stored.collect()) == [first, second]
