"""Remove every passage of a given length that occurs more than once in a corpus.

Suffix arrays find repeats exactly, but no task can sort a whole corpus. So strings
of ``length`` bytes are dealt to shards by their smallest ``GRAM``-byte hash: equal strings
get the same key, and the strings of neighbouring positions mostly share one, so
what travels are stretches of text rather than single strings. Stretches whose key
occurs once hold no repeat and never travel.

Equal stretches are folded into one first; a stretch that occurs twice is repeated
throughout. What remains, mostly the edges of copied passages, is decided by the
suffix array of its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.suffixes import prefix_hashes, repeated_starts, slice_hashes
from mercato.llm.words import blocks
from mercato.session import scratch_path

GRAM = 32
SORT_BYTES = 2 << 20
#: Keys with more text than this are too large for one task and are decided string by string.
KEY_BYTES = 64 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values, from runs of doubling length."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches of string starts with one key: (text, start, strings, key, hash, whether it repeats itself)."""
    gram, none = min(GRAM, length), np.empty(0, np.int64)
    sizes = np.diff(bounds)
    if not len(sizes) or sizes.max() < length:
        return none, none, none, none, none, none.astype(bool)
    hashes = prefix_hashes(data)
    key = _least(slice_hashes(hashes, slice(0, len(data) - gram + 1), slice(gram, None)), length - gram + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(key)]
    valid = np.arange(len(key)) + length <= bounds[text + 1]
    fresh = valid.copy()
    fresh[1:] &= (key[1:] != key[:-1]) | ~valid[:-1]
    first = np.flatnonzero(fresh)
    of = np.cumsum(fresh) - 1
    count = np.bincount(of[valid], minlength=len(first))

    at = np.flatnonzero(valid)
    strings = slice_hashes(hashes, at, at + length)
    ranked = np.sort(strings)
    twice = np.isin(strings, ranked[1:][ranked[1:] == ranked[:-1]])
    inner = np.zeros(len(first), bool)
    if twice.any():
        owner, string = of[at[twice]], strings[twice]
        order = np.lexsort((string, owner))
        owner, string = owner[order], string[order]
        inner[owner[1:][(owner[1:] == owner[:-1]) & (string[1:] == string[:-1])]] = True
    whole = slice_hashes(hashes, first, first + count - 1 + length)
    return text[first], first - bounds[text[first]], count, key[first].view(np.int64), whole.view(np.int64), inner


def _keyed(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "mark"))
            for first, _, data, bounds in blocks(batch, "text"):
                text, *columns = stretches(data, bounds, length)
                yield pa.record_batch([pa.array(ids[first + text]), pa.array(marks[first + text]), *map(pa.array, columns)],
                                      ["doc_id", "mark", "start", "strings", "key", "hash", "inner"])

    return docs.mapInArrow(cut, "doc_id long, mark int, start long, strings long, key long, hash long, inner boolean")


def _with_text(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(key, hash, own): the bytes of the wanted stretches."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, listed in zip(batch.column("text"), batch.column("listed"), strict=True):
                data, rows = text.as_py().encode(), listed.as_py()
                yield pa.record_batch([pa.array([s["key"] for s in rows]), pa.array([s["hash"] for s in rows]),
                                       pa.array([data[s["start"]:s["start"] + s["strings"] - 1 + length] for s in rows])], ["key", "hash", "own"])

    listed = wanted.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "strings", "key", "hash")).alias("listed"))
    return docs.join(listed, ["doc_id", "mark"]).select("text", "listed").mapInArrow(fetch, "key long, hash long, own binary")


def _sorted_repeats(shards: DataFrame, length: int) -> DataFrame:
    """(key, hash, at): where repeated strings start in each stretch, by suffix arrays over whole keys."""

    def decide(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        keys, hashes, owns = zip(*rows, strict=True)
        text = np.frombuffer(b"".join(own + b"\0" for own in owns), np.uint8).astype(np.int64) + 1
        ends = np.cumsum([len(own) + 1 for own in owns])
        text[ends - 1] = 257
        inside = np.ones(len(text), bool)
        for end in ends:
            inside[max(0, end - length):end] = False
        found = np.flatnonzero(repeated_starts(text, inside, length))
        cuts = np.searchsorted(found, np.concatenate(([0], ends)))
        at = [found[a:b] - s for a, b, s in zip(cuts, cuts[1:], [0, *ends[:-1]], strict=False)]
        return pa.record_batch([pa.array(keys), pa.array(hashes), pa.array(at, pa.list_(pa.int64()))], ["key", "hash", "at"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for key, hashed, own in zip(*(batch.column(c).to_pylist() for c in ("key", "hash", "own")), strict=True):
                if size > SORT_BYTES and key != last:
                    yield decide(rows)
                    rows, size = [], 0
                rows.append((key, hashed, own))
                size, last = size + len(own), key
        if rows:
            yield decide(rows)

    return shards.repartition("key").sortWithinPartitions("key").mapInArrow(sort, "key long, hash long, at array<long>")


def _counted_repeats(stretches_: DataFrame, length: int) -> DataFrame:
    """The same for keys too large to sort: every string is hashed and counted, so no task gathers a key."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, hashed, own in zip(*(batch.column(c).to_pylist() for c in ("key", "hash", "own")), strict=True):
                found = [hashlib.blake2b(own[i:i + length], digest_size=16).digest() for i in range(len(own) - length + 1)]
                yield pa.record_batch([pa.array([key] * len(found)), pa.array([hashed] * len(found)), pa.array(range(len(found)), pa.int64()),
                                       pa.array(found)], ["key", "hash", "i", "string"])

    each = stretches_.mapInArrow(strings, "key long, hash long, i long, string binary")
    twice = each.groupBy("string").count().where("count > 1").select("string")
    return each.join(twice, "string", "left_semi").groupBy("key", "hash").agg(F.collect_list("i").alias("at"))


def remove_repeats(docs: DataFrame, length: int = 200, keep_text: bool = False) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; strings never cross documents, overlapping occurrences
    count, and all are judged on the input. One row per document: doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining bytes,
    joined) and with ``keep_text`` these bytes as ``kept``. A null text is empty. Rows that
    repeat a doc_id are documents of their own; rows without one are left out. Only
    ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.hash("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    cut = stored(_keyed(texts, length), "stretches")
    keys = cut.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("any_inner")).where("n > 1 OR any_inner").select("key")
    shared = stored(cut.join(keys, "key", "left_semi"), "shared-stretches")

    distinct = shared.groupBy("key", "hash").agg(F.count(F.lit(1)).alias("copies"), F.max("inner").alias("inner"),
                                                 F.min(F.struct("doc_id", "mark", "start", "strings")).alias("one"))
    per_key = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.max("inner").alias("any_inner"),
                                          F.sum(F.col("one.strings") + length).alias("key_bytes"))
    unsure = distinct.join(per_key.where("kinds > 1 OR any_inner"), "key").select("key", "hash", "key_bytes", "one.*")
    sorted_ = _sorted_repeats(_with_text(texts, unsure.where(F.col("key_bytes") <= KEY_BYTES), length), length)
    counted = _counted_repeats(_with_text(texts, unsure.where(F.col("key_bytes") > KEY_BYTES), length), length)
    repeated = sorted_.union(counted).where(F.size("at") > 0)

    copied = distinct.where("copies > 1").select("key", "hash", F.lit(None).cast("array<long>").alias("at"))
    once = distinct.where("copies = 1").select("key", "hash").join(repeated, ["key", "hash"])
    spans = shared.select("doc_id", "mark", "start", "strings", "key", "hash").join(copied.union(once), ["key", "hash"]).groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("start", "strings", "at")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans")), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                for s in spans.as_py() or ():
                    if s["at"] is None:
                        depth[s["start"]] += 1
                        depth[s["start"] + s["strings"] - 1 + length] -= 1
                    else:
                        at = np.array(s["at"]) + s["start"]
                        np.add.at(depth, at, 1)
                        np.add.at(depth, at + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = data[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    out = texts.join(spans, ["doc_id", "mark"], "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out if keep_text else out.drop("kept")
