"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import pin


def _star(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v): link every v to the smallest of u and its partners."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(least, "u")


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of the undirected ``links`` with its component's smallest node: (node, component).

    Each pass links the larger partners of every node to its smallest partner,
    then the smaller ones, which halves the depth of the trees; it stops when a
    pass changes nothing. Null ends and self-links are ignored. The edges never
    outnumber the input's, and each pass is written to the checkpoint folder.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, before = pin(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            break
        before = tuple(state)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _star(large)
        edges = pin(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .union(small.select("u", F.col("m").alias("v"))).where("u > v").distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
