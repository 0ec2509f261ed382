"""A quality filter by language-model perplexity.

An interpolated modified Kneser-Ney model of characters is trained on all trusted
texts. Clean prose of a language is about equally surprising throughout; menus,
shouting, symbol runs and garbled lines are not. A document is kept unless its
perplexity is beyond a quantile of the trusted documents of its language and length:
a few words vary far more than a page, so one limit for all lengths would be set by
the shortest texts and let poor pages pass.

A few insults vanish in a page's mean. The ``RUN`` neighbouring characters that
surprise the model most are therefore scored as well, with a limit of their own.

The model has the orders 1, 2, 3 and ``LONG``. Characters fall into ``SYMBOLS``
classes, so the three short orders have at most SYMBOLS^3 entries and are broadcast.
The long order grows with the corpus: its counts stay a table sharded by gram. The
most frequent grams, ``FREQUENT`` at most, are broadcast too, and a bitmap of the contexts
that the trusted texts hold: after any other context the short orders alone decide. Only
grams that neither settles are joined with the sharded counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.filters import among
from mercato.session import pin

SYMBOLS = 128
LONG = 5
FREQUENT = 1 << 19
LANGUAGES = 1000
BLOCK = 1 << 22
#: Of the trusted texts one in HELD_OUT sets the limits and the others train the model, which finds its own texts too easy.
HELD_OUT = 5
#: Characters in the runs of which a text's worst is scored.
RUN = 12
#: Held-out documents that a language and length needs for limits of its own.
ENOUGH = 20
#: A limit from fewer documents is no quantile but the greatest value among a few, and gets at least this slack.
FEW_SLACK = 1.5


class Model(NamedTuple):
    """``short``: probabilities of all trigrams; ``frequent``: the most frequent long grams, sorted, and ``logs`` their
    log2 probabilities; ``contexts``: a bit for every possible context of a long gram, set if it occurs; ``own`` (gram, own)
    and ``down`` (context, weight): the sharded long order."""

    short: np.ndarray
    frequent: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    own: DataFrame
    down: DataFrame


def symbols(text: str) -> np.ndarray:
    """A class per character: ASCII by itself, the rest by hash in the 32 places of the control characters.

    White-space runs count as one space; LONG - 1 spaces start the text.
    """
    codes = np.frombuffer(f"{' ' * (LONG - 1)}{' '.join(text.split())}".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    return np.where(codes < SYMBOLS, codes, (codes * 2654435761 >> 7) % 32)


def long_grams(text: str | None) -> np.ndarray:
    """The gram that ends at each character, as a number in base SYMBOLS."""
    codes = symbols(text or "")
    size = len(codes) - LONG + 1
    grams = codes[:size].copy()
    for i in range(1, LONG):
        grams *= SYMBOLS
        grams += codes[i:i + size]
    return grams


def count_grams(trusted: DataFrame) -> DataFrame:
    """Long-gram counts (gram, n) over every text: summed per block of texts, then shuffled and summed per gram."""

    def counted(block: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(block), return_counts=True)
        return pa.record_batch([pa.array(grams), pa.array(n)], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for text in batch.column("text"):
                block.append(long_grams(text.as_py()))
                held += len(block[-1])
                if held >= BLOCK:
                    yield counted(block)
                    block, held = [], 0
        if block:
            yield counted(block)

    return trusted.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame) -> DataFrame:
    """One order's (gram, n, own, context, weight): discounted share of its context, and the mass the context gives down.

    Modified Kneser-Ney discounts counts of 1, 2 and more by three amounts, estimated
    from how many grams were counted one to four times.
    """
    times = counts.agg(*[F.greatest(F.count_if(F.col("n") == k), F.lit(1)).cast("double").alias(f"n{k}") for k in range(1, 5)]).first()
    y = times.n1 / (times.n1 + 2 * times.n2)
    by_count = [min(float(k), max(0.1, k - (k + 1) * y * times[k] / times[k - 1])) for k in (1, 2, 3)]
    discount = F.when(F.col("n") == 1, by_count[0]).when(F.col("n") == 2, by_count[1]).otherwise(F.least(F.col("n"), F.lit(by_count[2])))
    shares = counts.withColumn("context", F.expr(f"gram div {SYMBOLS}")).withColumn("discount", discount)
    totals = shares.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("weight"))
    return shares.join(totals, "context").select("gram", "n", ((F.col("n") - F.col("discount")) / F.col("total")).alias("own"), "context", "weight")


def short_orders(counts: DataFrame) -> np.ndarray:
    """Probability of every trigram's last character given the first two, at the trigram's index.

    A short gram counts once per different longer gram that it ends. Each order has at
    most SYMBOLS^3 rows. Without any text all characters are equally likely.
    """
    p = np.full(SYMBOLS, 1.0)
    three, two, one = [counts := counts.groupBy((F.col("gram") % SYMBOLS**k).alias("gram")).agg(F.count(F.lit(1)).alias("n")) for k in (3, 2, 1)]
    for gram, n in one.collect():
        p[gram] += n
    p /= p.sum()
    for order in (two, three):
        seen = _discounted(order).toArrow().to_pandas()
        lower = np.tile(p.reshape(-1, SYMBOLS), (SYMBOLS, 1))
        down = seen.drop_duplicates("context")
        lower[down.context] *= down.weight.to_numpy()[:, None]
        p = lower.reshape(-1)
        p[seen.gram] += seen.own
    return p


def most_frequent(long: DataFrame) -> DataFrame:
    """The grams above a count that at most FREQUENT of them exceed, found from a histogram of the counts' magnitudes."""
    size = F.floor(F.log2("n") * 8)
    room, least = FREQUENT, 0
    for r in long.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("grams")).orderBy(F.desc("size")).collect():
        room -= r["grams"]
        if room < 0:
            least = r["size"] + 1
            break
    return long.where(size >= least)


def context_bits(down: DataFrame) -> np.ndarray:
    """A bitmap of the contexts in ``down``: SYMBOLS^(LONG - 1) bits, however many there are."""
    place = F.col("context") + 1
    parts = down.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bits = np.zeros((SYMBOLS ** (LONG - 1) >> 15, 1 << 12), np.uint8)
    for part, found in zip(parts["part"].to_pylist(), parts["bits"], strict=True):
        bits[part - 1] = np.frombuffer(found.as_buffer(), np.uint8)
    return bits.reshape(-1)


def train(trusted: DataFrame) -> Model:
    """The model of all texts in ``trusted``. At most SYMBOLS^3 + FREQUENT rows and the bitmap of contexts reach the driver."""
    counts = pin(count_grams(trusted))
    short = short_orders(counts)
    long = pin(_discounted(counts))
    top = most_frequent(long).select("gram", "own", "weight").toArrow().to_pandas().sort_values("gram")
    grams = np.append(top.gram.to_numpy(np.int64), np.iinfo(np.int64).max)
    logs = np.append(np.log2(top.own + top.weight * short[grams[:-1] % SYMBOLS**3]), 0)
    down = long.groupBy("context").agg(F.first("weight").alias("weight"))
    return Model(short, grams, logs, context_bits(down), long.select("gram", "own"), down)


def worst_run(logs: np.ndarray, size: int) -> float:
    """The least mean of ``RUN`` neighbours in ``logs``, or of all characters of a text that has fewer; infinite without any run."""
    length = min(RUN, size)
    if not 0 < length <= len(logs):
        return float("inf")
    total = logs[:len(logs) - length + 1].copy()
    for i in range(1, length):
        total += logs[i:len(logs) - length + 1 + i]
    return float(total.min()) / length


def near_rare(logs: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The part of a text that shares a run with a rare gram: log2 probabilities, and at rare grams their ``place``.

    ``place`` is 0 at characters whose log2 probability is known and counts a text's
    rare grams from 1. Infinity parts stretches that are not neighbours.
    """
    before = np.concatenate(([0], np.cumsum(place > 0)))
    at = np.arange(len(place))

    def within(reach: int) -> np.ndarray:
        return before[np.minimum(at + reach + 1, len(place))] > before[np.maximum(at - reach, 0)]

    shared = within(RUN - 1)
    return np.where(place > 0, place, np.where(shared, logs, np.inf))[within(RUN)]


def pack_near(near: np.ndarray) -> np.ndarray:
    """The output of ``near_rare`` in half the bytes: places as they are, log2 probabilities in steps of 2^-20."""
    return np.where(near > 0, np.where(near < np.inf, near, -2.0**31), np.rint(near * 2**20)).astype(np.int32)


def unpack_near(packed: np.ndarray) -> np.ndarray:
    return np.where(packed > 0, packed, np.where(packed == -2**31, np.inf, packed / 2**20))


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang, digest, size in characters, perplexity, worst) for each row of ``docs``.

    ``perplexity`` is that per character of the whole text, ``worst`` that of its most
    surprising run; both are null for a null or blank text.
    """
    tables = docs.sparkSession.sparkContext.broadcast((model.short, model.frequent, model.logs, model.contexts))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, frequent, logs, contexts = tables.value
        for batch in batches:
            sizes, known, worst, rare, near = [], [], [], [], []
            for text in batch.column("text"):
                grams, where, times = np.unique(long_grams(text.as_py()), return_inverse=True, return_counts=True)
                at = np.searchsorted(frequent, grams)
                hit = frequent[at] == grams
                context = grams // SYMBOLS
                new = ~hit & (contexts[context >> 3] >> (context & 7) & 1 == 0)
                log = np.where(hit, logs[at], 0.0)
                log[new] = np.log2(short[grams[new] % SYMBOLS**3])
                hit |= new
                each, place = log[where], np.where(hit, 0, np.cumsum(~hit))[where]
                sizes.append(len(where))
                known.append(float(log @ times))
                worst.append(worst_run(np.where(place > 0, np.inf, each), len(where)))
                rare.append(np.stack([grams[~hit], times[~hit]]))
                near.append(near_rare(each, place))
            grams, times = np.concatenate(rare, axis=1)
            ends = pa.array(np.cumsum([0, *(r.shape[1] for r in rare)]), pa.int32())
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), batch.column("digest"), pa.array(sizes, pa.int64()), pa.array(known, pa.float64()),
                                   pa.array(worst, pa.float64()), pa.ListArray.from_arrays(ends, pa.array(grams)), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                                   pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, near)]), pa.int32()), pa.array(pack_near(np.concatenate(near))))],
                                  ["doc_id", "lang", "digest", "size", "known", "worst", "rare", "times", "near"])

    def add_lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("lower", pa.array(tables.value[0][batch.column("gram").to_numpy() % SYMBOLS**3]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, worst = [], []
            for size, known, least, times, near, logs in zip(*(batch.column(c) for c in ("size", "known", "worst", "times", "near", "logs")), strict=True):
                size, near = size.as_py(), unpack_near(near.values.to_numpy(zero_copy_only=False))
                logs = logs.values.to_numpy(zero_copy_only=False) if logs.is_valid else np.empty(0)
                rare = (near > 0) & (near < np.inf)
                near[rare] = logs[near[rare].astype(np.int64) - 1]
                means.append(2 ** -((known.as_py() + float(logs @ times.values.to_numpy())) / size) if size else None)
                worst.append(2 ** -min(least.as_py(), worst_run(near, size)) if size else None)
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "lang", "digest", "size")), pa.array(means, pa.float64()), pa.array(worst, pa.float64())],
                                  ["doc_id", "lang", "digest", "size", "perplexity", "worst"])

    shape = "doc_id long, lang string, digest long, size long, known double, worst double, rare array<long>, times array<int>, near array<int>"
    found = pin(docs.select("doc_id", "lang", "text", F.xxhash64("text", "lang").alias("digest")).mapInArrow(look_up, shape))
    found = found.withColumn("row", F.monotonically_increasing_id())
    rare = found.select("row", F.posexplode("rare").alias("place", "gram"))
    log = F.log2(F.coalesce("own", F.lit(0.0)) + F.coalesce("weight", F.lit(1.0)) * F.col("lower"))
    counted = (rare.select("gram").distinct().mapInArrow(add_lower, "gram long, lower double").join(model.own, "gram", "left")
               .withColumn("context", F.expr(f"gram div {SYMBOLS}")).join(model.down, "context", "left").select("gram", log.alias("log")))
    logs = rare.join(counted, "gram").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "log")))["log"].alias("logs"))
    return found.drop("rare").join(logs, "row", "left").drop("row").mapInArrow(score, "doc_id long, lang string, digest long, size long, perplexity double, worst double")


def held_out(digest: Column | str) -> Column:
    """Whether a text is kept from training; the same for all copies of it in a language."""
    return F.pmod(digest, F.lit(HELD_OUT)) == 0


def with_limits(scores: DataFrame, marks: DataFrame, quantile: float, run_quantile: float, slack: float) -> DataFrame:
    """Add ``limit`` and ``run_limit``: from the held-out trusted documents of the row's language and length band (powers of 4 in characters).

    Bands with fewer than ``ENOUGH`` of them take the limits of the language, and languages that are not among the
    ``LANGUAGES`` with most of them those over all. A limit for runs always needs ``ENOUGH`` documents: a number or
    a name that none of a few texts holds is no fault.
    """
    scores = scores.withColumn("band", F.floor(F.log2(F.greatest("size", F.lit(1))) / 2))
    trusted = scores.where(held_out("digest") & F.col("perplexity").isNotNull()).join(marks, "doc_id", "left_semi")
    n = F.count(F.lit(1))
    room = F.when(n >= ENOUGH, slack).otherwise(max(slack, FEW_SLACK))
    limits = F.struct((F.percentile_approx("perplexity", quantile, 10_000) * room).alias("whole"),
                      F.when(n >= ENOUGH, F.percentile_approx("worst", run_quantile, 10_000) * slack).alias("run"))
    most = trusted.where("lang IS NOT NULL").groupBy("lang").agg(limits.alias("of_lang"), n.alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES).drop("n")
    bands = trusted.join(F.broadcast(most), "lang", "left_semi").groupBy("lang", "band").agg(limits.alias("of_band"), n.alias("n")).where(F.col("n") >= ENOUGH).drop("n")
    overall = trusted.agg(limits.alias("limits")).first()["limits"]

    def nearest(part: str) -> Column:
        return F.coalesce(f"of_band.{part}", f"of_lang.{part}", F.lit(float("inf") if overall[part] is None else overall[part]))

    return scores.join(F.broadcast(most), "lang", "left").join(F.broadcast(bands), ["lang", "band"], "left").withColumns(
        {"limit": nearest("whole"), "run_limit": nearest("run")})


def accept(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, run_quantile: float = 0.99, slack: float = 1.1, score: str = "perplexity") -> DataFrame:
    """The documents that read like trusted text, with their perplexity in the column ``score``.

    ``labels`` (doc_id, quality, toxic) marks documents; those of quality 1 that are not
    toxic are trusted. One in HELD_OUT of their texts sets the limits, all others train
    the model. A document is rejected when its perplexity, or that of its worst run, exceeds the limit of its language
    and length: ``slack`` times the ``quantile`` (``run_quantile``) of the held-out documents' values. Where these are too few, the
    limits come from all lengths or all languages; without any, nothing is rejected but blank texts. A null or
    blank text has no perplexity and is rejected. Columns of ``docs`` are kept as they
    are, repeated rows too; a column already named ``score`` is replaced.
    """
    marks = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    trusted = among(docs.where(~held_out(F.xxhash64("text", "lang"))).select("doc_id", "text"), marks, "doc_id")
    scores = pin(perplexities(docs, train(trusted)))
    kept = with_limits(scores, marks, quantile, run_quantile, slack).where("perplexity <= limit AND worst <= run_limit").select(
        F.col("doc_id").alias("_scored_id"), F.col("digest").alias("_scored_digest"), F.col("perplexity").alias(score)).dropDuplicates(["_scored_id", "_scored_digest"])
    keyed = docs.drop(score).withColumn("_digest", F.xxhash64("text", "lang"))
    same = keyed["doc_id"].eqNullSafe(kept["_scored_id"]) & (keyed["_digest"] == kept["_scored_digest"])
    return keyed.join(kept, same).drop("_digest", "_scored_id", "_scored_digest")
