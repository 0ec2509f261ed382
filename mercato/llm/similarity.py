"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Comparing every pair of texts of similar length does not scale, so the pairs
that are compared come from tiles: texts of one size class that share a run of
neighbouring shingles in hash order. Two sets that differ in few shingles agree
on long runs of that order:

- up to ``SMALL`` shingles, every run is a key. The differing shingles of a linked
  pair are too few to break all runs of p / (1 - p) for a similarity of p, so no
  pair is missed;
- beyond, ``ORDERS`` x ``POINTS`` longer runs are taken at fixed points of ``ORDERS``
  independent hash orders. Their length is the largest at which a pair exactly at
  the similarity shares none with probability ``MISS``; closer pairs miss far less.

Candidates are compared by bitmaps first: the bits in which two hashed bitmaps
differ bound the overlap from above. What passes is decided by intersecting the
sorted shingle arrays.

Groups of copies never become all their pairs. Equal sets collapse to one
representative; each remaining text is compared with one leader of its tiles, then,
where these leave a tile in several components, with ``LEADERS`` others. Only texts that
are still in different components are compared pair by pair. Close texts
share many tiles: a pair is left to an earlier tile if one of the ``EARLIER`` tiles before
this one is shared too, so it is formed about once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.graph import components
from mercato.llm.words import blocks, mix, shingle_set, word_hashes
from mercato.session import pin

SMALL = 128
ORDERS, POINTS = 8, 8
MISS = 5e-9
WORDS = 16
EARLIER = 8
LEADERS = 4
_PLACES = (np.arange(POINTS, dtype=np.uint64) * np.uint64(2**64 // POINTS)).astype(np.uint64)


def _runs(ordered: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash ``length`` neighbours from each start, the order taken as a circle."""
    total = np.zeros(len(starts), np.uint64)
    for j in range(length):
        total = mix(total + ordered[(starts + j) % len(ordered)])
    return total


def tile_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys of the tiles that a shingle set belongs to; sets near ``SMALL`` carry both kinds.

    A set shorter than a run can only be linked to an equal one and needs no key.
    """
    n, keys = len(shingles), []
    short = -(-percent // max(1, 100 - percent))
    long = max(1, int(math.log(1 - MISS ** (1 / (ORDERS * POINTS))) / math.log(min(percent, 99) / 100)))
    if short <= n <= SMALL:
        keys.append(_runs(shingles, np.arange(n), short))
    if 100 * n >= SMALL * percent:
        for order in range(ORDERS):
            turned = np.sort(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (order + 1) % 2**64)))
            keys.append(_runs(turned, np.searchsorted(turned, _PLACES), long))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """The shingles hashed to ``WORDS`` x 64 bits, as signed integers."""
    bits = np.zeros(WORDS * 64, np.uint8)
    bits[(shingles >> np.uint64(20)) % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether the bitmaps leave room for the similarity, from the columns n and bit0, bit1, ... with these suffixes.

    Each bit set in one bitmap only needs a shingle of that set alone, so half of
    what the sizes' sum exceeds the differing bits by bounds the intersection from above.
    """
    both = F.col(f"n{a}") + F.col(f"n{b}")
    differing = sum((F.bit_count(F.col(f"bit{i}{a}").bitwiseXOR(F.col(f"bit{i}{b}"))) for i in range(WORDS)), F.lit(0))
    return (100 * F.least(f"n{a}", f"n{b}") >= percent * F.greatest(f"n{a}", f"n{b}")) & (
        (100 + percent) * (both - differing) >= 2 * percent * both)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 x intersection reaches ``percent`` x union, for sorted distinct shingles."""
    merged = np.concatenate((a, b))
    merged.sort(kind="stable")
    return (100 + percent) * int((merged[1:] == merged[:-1]).sum()) >= percent * len(merged)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    for _, _, data, bounds in blocks(batch, "text"):
        hashes, at = word_hashes(data, bounds)
        for i in range(len(at) - 1):
            yield shingle_set(hashes[at[i]:at[i + 1]], words)


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: the size and digest of its shingle set and its tile keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in _sets(batch, words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(tile_keys(shingles, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                  ["doc_id", "n", "digest", "keys"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, digest binary, keys array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("set_a"), batch.column("set_b"), strict=True)
            keep = [similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent) for a, b in both]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in "ab")
    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(decide, "a long, b long")


def _side(rows: DataFrame, suffix: str, keep: str = "") -> DataFrame:
    return rows.select(*[F.col(c).alias(c if c == keep else f"{c}{suffix}") for c in rows.columns])


def _mixed(tiles: DataFrame, known: DataFrame) -> DataFrame:
    """(key, doc_id, component) of the tiles whose members are not all in one component yet."""
    placed = tiles.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return placed.join(mixed, "key", "left_semi")


def _with_leaders(open_tiles: DataFrame) -> DataFrame:
    """Pairs (doc_id_a, doc_id_b) of different components, each a member with one of ``LEADERS`` leaders of its tiles.

    Leaders come first in one of as many hash orders, so the tiles of a group of copies mostly share them.
    """
    first = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(order))) for order in range(LEADERS)]
    leaders = open_tiles.groupBy("key").agg(F.array_distinct(F.array(*first)).alias("leaders"))
    met = open_tiles.join(leaders, "key").select("doc_id", "component", F.explode("leaders").alias("leader")).where("doc_id <> leader").distinct()
    of_leader = open_tiles.select(F.col("doc_id").alias("leader"), F.col("component").alias("of_leader")).distinct()
    pairs = met.join(of_leader, "leader").where("component <> of_leader")
    return pairs.select(F.least("doc_id", "leader").alias("doc_id_a"), F.greatest("doc_id", "leader").alias("doc_id_b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Texts are lower-cased (A-Z) and cut at ASCII white space. Two documents are
    linked when 100 x the size of the intersection of their shingle sets is at
    least ``percent`` x that of the union; a component's id is the smallest doc_id
    that links reach. A text with fewer than ``words`` words is one shingle; a null
    or blank text has no shingle and stays alone. A row without a doc_id takes the
    class of an equal text, if there is one, and links nothing. Only ``doc_id`` and
    ``text`` are read, whatever other columns there are.
    """
    signed = pin(_signed(docs, words, percent))
    filled = signed.where("n > 0 AND doc_id IS NOT NULL")
    first = filled.groupBy("digest").agg(F.min(F.struct("doc_id", "keys")).alias("s"))
    distinct = first.select(F.col("s.doc_id").alias("doc_id"), F.explode("s.keys").alias("key")).repartition("key")
    leaders = distinct.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    tiles = pin(distinct.join(leaders.drop("members"), "key"))

    wanted = tiles.select("doc_id").distinct()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, words))
            bits = np.array([bitmap(s) for s in sets], np.int64).reshape(-1, WORDS)
            yield pa.record_batch([batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(list(map(len, sets)), pa.int64()),
                                   *map(pa.array, bits.T)], ["doc_id", "shingles", "n", *bit_names])

    bit_names = [f"bit{i}" for i in range(WORDS)]
    sets = pin(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(
        measure, "doc_id long, shingles binary, n long, " + ", ".join(f"{b} long" for b in bit_names)))
    bitmaps = sets.drop("shingles")

    to_leader = tiles.where("doc_id > leader").groupBy("doc_id").agg(F.min("leader").alias("doc_id_a")).withColumnRenamed("doc_id", "doc_id_b")
    likely = to_leader.join(_side(bitmaps, "_a"), "doc_id_a").join(_side(bitmaps, "_b"), "doc_id_b").where(may_match("_a", "_b", percent))
    links = pin(_linked(likely.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")), sets, percent))
    open_tiles = pin(_mixed(tiles.select("key", "doc_id"), components(links, "a", "b")))

    likely = _with_leaders(open_tiles).join(_side(bitmaps, "_a"), "doc_id_a").join(_side(bitmaps, "_b"), "doc_id_b").where(may_match("_a", "_b", percent))
    links = pin(links.union(_linked(likely.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")), sets, percent)))
    before = Window.partitionBy("doc_id").orderBy("key").rowsBetween(-EARLIER, -1)
    open_tiles = _mixed(open_tiles.select("key", "doc_id"), components(links, "a", "b")).join(bitmaps, "doc_id")
    open_tiles = pin(open_tiles.withColumn("earlier", F.collect_list("key").over(before)))
    across = _side(open_tiles, "_a", "key").join(_side(open_tiles, "_b", "key"), "key").where(
        (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b")) & may_match("_a", "_b", percent)
        & ~F.arrays_overlap("earlier_a", "earlier_b"))
    pairs = across.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    groups = components(links.union(_linked(pairs, sets, percent)), "a", "b")

    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("node")).join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(
        classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
