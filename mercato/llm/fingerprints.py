"""Near-duplicate texts by 64-bit similarity fingerprints (SimHash), compared exactly.

Equal fingerprints are folded first. The distinct ones are cut into ``radius`` + 2 blocks of
bits: two that differ in at most ``radius`` bits agree on at least two whole blocks. So
fingerprints meet in the group of each pair of blocks, and a group larger than ``GROUP`` is
cut into parts whose pairs are spread over tasks. In a task the members are sorted by their
number of set bits and cut into tiles. Two tiles are compared by exclusive-or and bit counts
unless their numbers of set bits are further apart than the radius.

A comparison keeps one link for each member that joins another, not every pair, so a dense
group of copies yields no more links than members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.graph import components
from mercato.llm.words import blocks
from mercato.session import pin

SEED = 42
GROUP = 8192
TILE = 512


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """The XXH64 hashes of all ``words``-word shingles, repeats included; a shorter text is one shingle."""
    parts = text.lower().split()
    if len(parts) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(parts), SEED)] if parts else []
    joined, ends = b" ".join(parts), np.cumsum([len(part) + 1 for part in parts]).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[start:end - 1], SEED) for start, end in zip([0, *ends], ends[words - 1:], strict=False)]


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its hashes; zero without hashes."""
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        counts = np.add.reduceat(bits, bounds[:-1][filled], axis=0, dtype=np.int64)
        out[filled] = np.packbits(2 * counts > sizes[filled, None], axis=1).view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Per row: doc_id and the text's fingerprint as a long."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in blocks(batch, "text"):
                hashes = [shingle_hashes(data[bounds[i]:bounds[i + 1]].tobytes(), words) for i in range(high - low)]
                flat = np.fromiter((h for each in hashes for h in each), np.uint64, sum(map(len, hashes)))
                found = majority_bits(flat, np.cumsum([0, *map(len, hashes)]))
                yield pa.record_batch([batch.column("doc_id").slice(low, high - low), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of each a and b; ``label`` names a class by its first member."""
    while True:
        of_a, of_b = label[a], label[b]
        open_ = of_a != of_b
        if not open_.any():
            return
        a, b, of_a, of_b = a[open_], b[open_], of_a[open_], of_b[open_]
        np.minimum.at(label, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


def close_classes(values: np.ndarray, radius: int) -> np.ndarray:
    """Label each fingerprint with one of its class, where classes follow links of at most ``radius`` differing bits."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order].astype(np.int64)
    label = np.arange(len(values))
    for low in range(0, len(values), TILE):
        tile = values[low:low + TILE]
        most = counts[min(low + TILE, len(values)) - 1]
        for other in range(low, len(values), TILE):
            if counts[other] - most > radius:
                break
            near = np.bitwise_count(tile[:, None] ^ values[None, other:other + TILE]) <= radius
            a, b = np.nonzero(near)
            _join(label, a + low, b + other)
    out = np.empty_like(values)
    out[order] = values[label]
    return out


def _block_keys(fingerprint: Column, radius: int) -> Column:
    """One key per pair of bit blocks: the pair's number and a hash of the bits of both blocks."""
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(k), fingerprint.bitwiseAND(F.lit(signed[i] | signed[j]).cast("long")))
                     for k, (i, j) in enumerate(combinations(range(n), 2))])


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join the distinct ``fingerprint`` values into the classes that all close pairs would."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            bounds, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
            a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                members = values[start:end]
                joined = close_classes(members, radius)
                moved = joined != members
                a.append(members[moved])
                b.append(joined[moved])
            yield pa.record_batch([pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)], ["a", "b"])

    keyed = distinct.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), radius)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    placed = keyed.join(sizes, "key").select("key", "fingerprint", parts.alias("parts"), F.pmod(F.hash("fingerprint"), parts).alias("part"))
    met = placed.select("key", "fingerprint", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tiles = met.groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list("fingerprint").alias("members"))
    return tiles.select("members").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: doc_id, its fingerprint as 16 hexadecimal digits and component_id.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A bit of the fingerprint is
    set if it is set in over half of the shingles' hashes. Documents are linked when their
    fingerprints differ in at most ``radius`` bits; component_id is the smallest doc_id that
    links reach. A null or blank text has fingerprint zero and is linked like any other. Rows
    without a doc_id take part too; component_id is null only if no row of the class has one.
    Only ``doc_id`` and ``text`` are read.
    """
    signed = pin(fingerprints(docs, words))
    distinct = pin(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    classes = components(links(distinct, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(first, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
