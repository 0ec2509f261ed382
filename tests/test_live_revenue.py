"""The live revenue table against DuckDB over the final tables, however the feed is cut, restarted or repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.shop import Shop
from mercato.streaming.revenue import LIVE_DAILY_REVENUE_SQL, LiveRevenue
from mercato.streaming.runner import read_change_stream


@pytest.fixture(scope="module")
def expected(odd_duck):
    return sorted(odd_duck.execute(LIVE_DAILY_REVENUE_SQL).fetchall())


def cut(shop: Shop, folder: str, by, parts: int) -> None:
    """Write the feed as ``parts`` files, dealt by an expression."""
    for part in range(parts):
        shop.changes.where(F.pmod(by, F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def current(live: LiveRevenue, spark) -> list[tuple]:
    return sorted(tuple(r) for r in live.table(spark).select("order_date", "orders", "customers", "revenue", "units").collect())


def test_cut_restarted_and_repeated(spark, odd_shop, expected, tmp_path):
    feed, live = f"{tmp_path}/feed", LiveRevenue(f"{tmp_path}/revenue", odd_shop)
    cut(odd_shop, feed, F.xxhash64("seq"), 3)
    # Changes of one row land in different batches, not in seq order.
    live.follow(read_change_stream(spark, feed, 1), f"{tmp_path}/first")
    assert live.last_commit(spark)[0] == 3
    assert current(live, spark) == expected
    live.follow(read_change_stream(spark, feed, 1), f"{tmp_path}/first")
    assert live.last_commit(spark)[0] == 3
    live.follow(read_change_stream(spark, feed), f"{tmp_path}/second")
    assert live.last_commit(spark)[0] == 4
    assert current(live, spark) == expected


def test_batch_that_failed_before_its_commit_is_applied_once(spark, odd_shop, expected, tmp_path):
    live = LiveRevenue(f"{tmp_path}/revenue", odd_shop)
    live.start(spark)
    early, late = odd_shop.changes.where("seq % 2 = 0"), odd_shop.changes.where("seq % 2 = 1")

    class Lost(LiveRevenue):
        def _commit(self, *args):
            raise RuntimeError("lost before the commit")

    with pytest.raises(RuntimeError):
        Lost(live.root, odd_shop).apply(late, "s", 0)
    for changes, batch_id in ((early, 0), (early, 0), (late, 1)):
        live.apply(changes, "s", batch_id)
    assert live.last_commit(spark)[0] == 2
    assert current(live, spark) == expected
