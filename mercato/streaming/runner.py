"""Running the change-feed derivations as one Structured Streaming query.

One stream reads the feed, drops repeated seqs with streaming deduplication
state, and hands each micro-batch to ``foreachBatch``, which writes every
derived output of that batch into a folder named by the batch id. Rewriting a
batch's folders on a retry gives the same files, so a restart from the
checkpoint neither loses nor doubles rows. Readers combine the batch folders:
append outputs are their union, and each order is advanced once, under its
lowest-seq Completed payment over all batches.

Counters are merged as the stream goes: every second batch takes in the one before,
every fourth the three before, and so on. All counters up to batch n lie in at most
log2(n) + 1 folders, so reading them after a thousand batches costs what it does after
ten, and a counter is rewritten at most that often.

The deduplication state holds one key per distinct seq; sessions built by
``mercato.session.build_session`` keep it in the RocksDB state store.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato import schema
from mercato.streaming import feeds

OUTPUTS = ("order_log", "customer_counters", "category_ledger", "stock_accepted", "stock_rejected",
           "paid_advances")


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a folder of Parquet files, or one Parquet file) as a stream."""
    reader = spark.readStream.schema(schema.CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A file stream reads folders or globs; a one-character class turns the file into a glob of itself.
        parent, name = path.rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


@dataclass(frozen=True)
class FeedOutputs:
    """Where a feed run writes: one folder per output, one subfolder per micro-batch."""

    root: str

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def batch_folder(self, name: str, batch_id: int) -> str:
        return f"{self.folder(name)}/batch_id={batch_id}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"


def covering_batches(batches: int, after: int = 0) -> list[int]:
    """The batch ids whose counter folders together hold the batches from number ``after`` up to ``batches`` (both counted from 1)."""
    found = []
    while batches > after:
        found.append(batches - 1)
        batches -= batches & -batches
    return found


def _counters(spark: SparkSession, outputs: FeedOutputs, batch_ids: list[int]) -> DataFrame:
    return spark.read.parquet(*[outputs.batch_folder("customer_counters", i) for i in batch_ids])


def merged_counters(deltas: DataFrame, batch_id: int, outputs: FeedOutputs) -> DataFrame:
    """The counters that this batch's folder holds: its own, merged with those of the batches it takes in."""
    number = batch_id + 1
    earlier = covering_batches(number - 1, after=number - (number & -number))
    return feeds.merge_counters(deltas.unionByName(_counters(deltas.sparkSession, outputs, earlier))) if earlier else deltas


def write_batch(batch: DataFrame, batch_id: int, outputs: FeedOutputs, products: DataFrame,
                orders: DataFrame) -> None:
    """Derive and write every output of one deduplicated micro-batch of changes."""
    batch = batch.persist()
    try:
        derived = {
            "order_log": feeds.order_audit_log(batch, deduplicate=False),
            "customer_counters": merged_counters(feeds.counter_deltas(batch, deduplicate=False), batch_id, outputs),
            "category_ledger": feeds.category_sales_ledger(batch, products, deduplicate=False),
        }
        guarded = feeds.guard_negative_stock(batch, deduplicate=False)
        derived["stock_accepted"] = guarded.filter("accepted")
        derived["stock_rejected"] = guarded.filter(~F.col("accepted"))
        for name, df in derived.items():
            df.write.mode("overwrite").parquet(outputs.batch_folder(name, batch_id))
        advanced = feeds.advance_paid_orders(batch, orders, with_seq=True)
        advanced.write.mode("overwrite").parquet(outputs.batch_folder("paid_advances", batch_id))
    finally:
        batch.unpersist()


def start_feed_stream(spark: SparkSession, changes: DataFrame, products: DataFrame, orders: DataFrame,
                      outputs: FeedOutputs, available_now: bool = True) -> StreamingQuery:
    """Start the derivation stream over a streaming change feed."""
    deduped = changes.dropDuplicates(["seq"])
    writer = (deduped.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, outputs, products, orders))
              .option("checkpointLocation", outputs.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_feed_stream(spark: SparkSession, changes_path: str, products: DataFrame, orders: DataFrame,
                    outputs: FeedOutputs, max_files_per_trigger: int | None = None) -> None:
    """Process everything available on the feed now and stop."""
    stream = read_change_stream(spark, changes_path, max_files_per_trigger)
    query = start_feed_stream(spark, stream, products, orders, outputs, available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"change-feed stream failed: {error}")


def read_output(spark: SparkSession, outputs: FeedOutputs, name: str) -> DataFrame:
    """One derived output as a table; counters are combined over batches."""
    folder = outputs.folder(name)
    rows = spark.read.option("basePath", folder).parquet(f"{folder}/batch_id=*").drop("batch_id")
    if name == "customer_counters":
        latest = max(int(re.search(r"batch_id=(\d+)", file)[1]) for file in rows.inputFiles())
        return feeds.merge_counters(_counters(spark, outputs, covering_batches(latest + 1)))
    if name == "paid_advances":
        return feeds.first_advances(rows)
    return rows
