import random

from pyspark.sql import functions as F

from corpus_rows import corpus, prose
from mercato.llm import resharding


def test_flow_moves_the_fewest_bytes():
    pick = random.Random(2)
    for _ in range(20):
        supply = [pick.randrange(50) for _ in range(pick.randrange(1, 7))]
        cuts = sorted(pick.randrange(sum(supply) + 1) for _ in range(pick.randrange(6)))
        demand = [b - a for a, b in zip([0, *cuts], [*cuts, sum(supply)], strict=True)]
        flow = resharding.min_cost_flow(supply, demand)
        assert [sum(row) for row in flow] == supply and [sum(column) for column in zip(*flow, strict=True)] == demand
        stay = sum(min(s, d) for s, d in zip(supply, demand, strict=False))
        assert sum(flow[i][i] for i in range(min(len(supply), len(demand)))) == stay


def test_shards_are_even_and_slots_gapless(spark, tmp_path):
    texts = [None, "", *[prose(i, 10 + i % 20) for i in range(400)]]
    docs = corpus(spark, texts).withColumn("old", F.when(F.col("doc_id") % 3 > 0, 0).when(F.col("doc_id") % 2 > 0, 2).cast("int"))
    placed = resharding.plan(docs, "old", 4)
    rows = placed.collect()
    assert len(rows) == len(texts)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 4 * max(r.size for r in rows)
    for shard in range(4):
        own = sorted((r.doc_id, r.slot) for r in rows if r.shard == shard)
        assert [slot for _, slot in own] == list(range(len(own)))
    resharding.rewrite(docs, placed, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert {r.doc_id: r.text for r in written.collect()} == dict(enumerate(texts, 1))


def test_repeated_rows_and_shards_left_alone(spark, tmp_path):
    docs = corpus(spark, ["aaaa", "bbbb", None]).withColumn("old", F.when(F.col("doc_id") == 2, 1).otherwise(0))
    for name, table, shards in (("even", docs.where("doc_id < 3"), 2), ("repeated", docs.union(docs), 3), ("empty", docs.limit(0), 2)):
        placed = resharding.plan(table, "old", shards)
        resharding.rewrite(table, placed, f"{tmp_path}/{name}")
        rows = resharding.read_shards(table, placed, shards, f"{tmp_path}/{name}").collect()
        assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in table.collect())
        assert len({(r.shard, r.slot) for r in rows}) == len(rows)
