"""Find credentials in texts and tell live ones from copied examples by who holds them.

A credential that appears under many owners is an example from documentation or
a widely copied snippet. One that a single owner holds looks live. So candidates are
hashed and counted over the whole corpus: distinct repositories and owners per
hash. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import scratch_path

#: Kind, pattern, group of the credential within it, least length of that group. Runs of
#: a fixed class are matched at their least length at once, which finds the same runs.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
MASK = "[SECRET]"
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _spans(text: Column, rank: int) -> Column:
    """The kept matches of one kind, as structs with code-point positions (end exclusive).

    The text between matches comes from splitting at the pattern, so positions add up
    from the lengths of both.
    """
    _, pattern, group, least = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), row["value"].alias("value"))
        kept = F.coalesce(F.length(row["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span)).otherwise(state["spans"]).cast(_SPAN).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(rows, none, step, lambda s: s["spans"])).otherwise(F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    kind = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["rank"]), s["start"], s["end"])), ",")


def find_spans(docs: DataFrame, owner: str, repository: list[str], kept: list[str]) -> DataFrame:
    """Per row: a number, doc, owner, repository and the credential spans by start, then kind; values as hashes.

    ``doc`` holds the ``kept`` columns. The result is stored: the number tells rows apart, as a doc_id can be missing or repeat.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.array_sort(F.concat(*[_spans(text, rank) for rank in range(len(KINDS))]))
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("doc"), F.col(owner).alias("owner"),
                        F.concat_ws("/", *repository).alias("repository"), F.transform(
        spans, lambda s: F.struct(s["start"], s["rank"], s["end"], F.sha2(s["value"], 256).alias("hash"))).alias("spans"))
    stored = scratch_path(docs.sparkSession, "credentials")
    found.write.parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def holders(found: DataFrame) -> DataFrame:
    """Per credential hash: how many owners and repositories hold it.

    Repeats are folded per repository, then per owner, so a credential copied into a
    large part of the corpus never meets in one task.
    """
    each = found.select("owner", "repository", F.explode(F.transform("spans", lambda s: s["hash"])).alias("hash"))
    per_owner = each.distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.groupBy("hash").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))


def _with_live(found: DataFrame, example_owners: int) -> DataFrame:
    """Add ``live``: the row's spans of credentials held by fewer than ``example_owners`` owners; null if there are none.

    Only rows with credentials are joined, so most texts are not moved.
    """
    each = found.select("row", F.explode("spans").alias("span"))
    few = holders(found).where(F.col("n_owners") < example_owners).withColumnRenamed("hash", "of_hash")
    live = each.join(few, F.col("span.hash") == F.col("of_hash")).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("span.start", "span.end"))).alias("live"))
    none = found.where(F.size("spans") == 0).withColumn("live", F.lit(None).cast(live.schema["live"].dataType))
    return found.where(F.size("spans") > 0).join(live, "row", "left").unionByName(none)


def scan(docs: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang"),
         example_owners: int = 3) -> DataFrame:
    """One row per document with its credentials.

    n_assign, n_access and n_hex count the spans of each kind; ``spans`` lists them as
    kind:start:end (code points, end exclusive) by start, then kind, and base_sha256
    is that list's hash. n_live counts the spans whose credential fewer than
    ``example_owners`` owners hold; the others are copied examples. A null or empty
    text has no spans. A null owner counts as one owner. Other columns are not read.
    """
    found = _with_live(find_spans(docs, owner, list(repository), ["doc_id"]), example_owners)
    ranks = F.transform("spans", lambda s: s["rank"])
    count = [(F.size(ranks) - F.size(F.array_remove(ranks, r))).cast("long").alias(f"n_{k[0]}") for r, k in enumerate(KINDS)]
    listed = found.select("doc.doc_id", *count, _listed(F.col("spans")).alias("spans"), F.greatest(F.size("live"), F.lit(0)).cast("long").alias("n_live"))
    return listed.select("doc_id", *[f"n_{k[0]}" for k in KINDS], F.sha2("spans", 256).alias("base_sha256"), "spans", "n_live")


def mask_live(docs: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang"),
              example_owners: int = 3) -> DataFrame:
    """The documents with every live credential's span replaced by ``MASK``; all else stays as it is.

    Overlapping spans become one mask. Null texts stay null.
    """
    found = _with_live(find_spans(docs, owner, list(repository), docs.columns), example_owners)
    start, text = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), F.col("doc.text")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(MASK))).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("live", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.select(*[F.when(F.col("live").isNull(), text).otherwise(masked).alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
