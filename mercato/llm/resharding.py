"""Move a sharded corpus to new shard capacities while moving as few bytes as possible.

Which bytes go where is a transport problem between a few dozen shards, solved as
a minimum-cost flow on their sizes: keeping a byte in its shard costs nothing,
moving it costs one. Each old shard is then cut, in document order, into one block
per receiving shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.ranking import row_numbers, running_sums


def min_cost_flow(supply: list[int], demand: list[int]) -> list[list[int]]:
    """Flows from each supply to each demand that move the fewest bytes to another index; the sums must agree.

    Successive shortest paths: each round finds the cheapest way from a shard with
    bytes to place to one with room, over residual edges, and fills it.
    """
    n, m = len(supply), len(demand)
    flow = [[0] * m for _ in range(n)]
    have, room = list(supply), list(demand)
    while any(have):
        cost = [0 if h else None for h in have] + [None] * m
        came = [-1] * (n + m)
        for _ in range(n + m):
            changed = False
            for i in range(n):
                for j in range(m):
                    price = int(i != j)
                    if cost[i] is not None and (cost[n + j] is None or cost[i] + price < cost[n + j]):
                        cost[n + j], came[n + j], changed = cost[i] + price, i, True
                    if flow[i][j] and cost[n + j] is not None and (cost[i] is None or cost[n + j] - price < cost[i]):
                        cost[i], came[i], changed = cost[n + j] - price, n + j, True
            if not changed:
                break
        end = min((n + j for j in range(m) if room[j]), key=lambda v: (cost[v], v))
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:], strict=False))
        amount = min(have[path[0]], room[end - n], *(flow[b][a - n] for a, b in steps if a >= n))
        for a, b in steps:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        have[path[0]] -= amount
        room[end - n] -= amount
    return flow


def plan(docs: DataFrame, old_shard: str, shards: int, weights: list[int] | None = None) -> DataFrame:
    """The new place of every document: doc_id, text_hash, size, old_shard, shard and slot.

    ``old_shard`` is an integer column from 0 on; null counts as 0. Shards get bytes
    in proportion to ``weights`` (equal by default), to within a document or two at
    each cut. A document's size is its text's UTF-8 bytes plus 1 (null text: 1).
    Slots number a shard's documents by doc_id, from 0 without gaps. Repeated rows
    are placed each; an empty table gives an empty plan.
    """
    sized = docs.select("doc_id", F.hash("text").alias("text_hash"), F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long").alias("size"),
                        F.coalesce(F.col(old_shard), F.lit(0)).cast("int").alias("old_shard"))
    sizes = {r.old_shard: r.size for r in sized.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}  # a row per shard
    supply = [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    share = weights or [1] * shards
    ends = [sum(supply) * sum(share[:j + 1]) // sum(share) for j in range(shards)]
    flow = min_cost_flow(supply, [b - a for a, b in zip([0, *ends], ends, strict=False)])

    cuts = [(i, j, sum(row[:j]), sum(row[:j + 1])) for i, row in enumerate(flow) for j, moved in enumerate(row) if moved]
    blocks = docs.sparkSession.createDataFrame(cuts, "from_shard int, shard int, first long, last long")
    placed = running_sums(sized, [F.col("doc_id")], {"until": F.col("size")}, by=["old_shard"])
    middle = F.col("until") - F.expr("size div 2") - 1
    moved = placed.join(F.broadcast(blocks), (F.col("old_shard") == F.col("from_shard")) & (middle >= F.col("first")) & (middle < F.col("last")))
    numbered = row_numbers(moved.select("doc_id", "text_hash", "size", "old_shard", "shard"), [F.col("doc_id")], by=["shard"], name="slot", kind="long")
    return numbered.withColumn("slot", F.col("slot") - 1)


def _with_text(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Placed documents with their texts; rows that repeat a document each get its text once.

    The id as text, empty for null, makes a plain join key: dropping repeats and joining then share one shuffle of the texts.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_name")
    texts = docs.select(name, F.hash("text").alias("text_hash"), "text").dropDuplicates(["_name", "text_hash"])
    return placed.select("*", name).join(texts, ["_name", "text_hash"]).select("doc_id", "text", "size", "old_shard", "slot", "shard")


def rewrite(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the shards whose documents change, one folder per shard, with their new place.

    A shard is left alone when it neither gains nor loses a document.
    """
    moved = placed.where("shard <> old_shard")
    affected = moved.select("shard").union(moved.select("old_shard")).distinct()
    _with_text(docs, placed.join(affected, "shard", "left_semi")).write.partitionBy("shard").parquet(path)


def read_shards(docs: DataFrame, placed: DataFrame, shards: int, path: str) -> DataFrame:
    """Every document in its new shard: rewritten shards from ``path``, those left alone from ``docs``."""
    written = docs.sparkSession.read.schema("doc_id long, text string, size long, old_shard int, slot long, shard int").parquet(path)
    found = [r.shard for r in written.select("shard").distinct().collect()]  # a row per shard
    if len(found) == shards:
        return written
    return written.unionByName(_with_text(docs, placed.where(~F.col("shard").isin(found))))
