"""Structured Streaming jobs over the order change feed.

The feed is a folder of Parquet files of ``shop_orders`` rows (new files
arrive as loads land).  Every job keeps a checkpoint, so a stopped job
restarts where it left off; ``availableNow`` runs process what has arrived
and stop, which is how a scheduled job consumes the feed.

* :func:`orders_to_bronze` appends rows to a bronze table partitioned by
  order day through the file sink, whose commit log makes each row appear
  exactly once across restarts; rows without an order date go to a
  quarantine sink.
* :func:`order_state` upserts each micro-batch into a
  current-orders table; the batch id is committed with the table, so a
  replayed batch is skipped.
* :func:`daily_order_counts` adds each micro-batch's row counts per (order
  day, order) to a table, so rows and distinct orders per day stay exact
  however late rows arrive, and no state grows in memory.
* :func:`daily_revenue_watermarked` sums paid revenue per order day with a
  lateness bound; a day is emitted once, when the watermark passes it, and
  rows arriving after that are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.money import as_money
from lakeworks.functions.text import clean_status
from lakeworks.operators.upsert import KeyedTable
from lakeworks.plans.quality import ORDER_COLUMNS
from lakeworks.sources import storage


def order_feed(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None,
               schema=None) -> DataFrame:
    """The order feed as a stream: Parquet files below ``folder`` matching ``pattern``."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def orders_to_bronze(feed: DataFrame, bronze: str, quarantine: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Append feed rows to ``bronze`` partitioned by ``order_day``; null order dates to ``quarantine``."""
    dated = feed.where(F.col("order_date").isNotNull()).withColumn("order_day", F.to_date("order_date"))
    undated = feed.where(F.col("order_date").isNull())
    queries = []
    for df, path, name, parts in ((dated, bronze, "bronze", ["order_day"]), (undated, quarantine, "quarantine", [])):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", storage.join(checkpoint, name)).option("path", path))
        if parts:
            writer = writer.partitionBy(*parts)
        if once:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    if once:
        for q in queries:
            _run(q)
    return queries


def read_stream_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze table written by :func:`orders_to_bronze` (committed files only)."""
    return spark.read.parquet(bronze).select(*ORDER_COLUMNS, F.col("order_day").cast("date"))


def _batch_upsert(table: KeyedTable, key_columns: list[str]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        last = table.marks().get("last_batch")
        if last is not None and batch_id <= int(last):
            return
        table.upsert(batch.select(*key_columns), {"last_batch": batch_id})

    return apply


def order_state(feed: DataFrame, table: KeyedTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert every micro-batch into ``table`` (key order_id, latest loaded_at wins)."""
    query = (feed.select(*ORDER_COLUMNS).writeStream
             .foreachBatch(_batch_upsert(table, ORDER_COLUMNS))
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True).start() if once else query.start()
    if once:
        _run(query)
    return query


def order_state_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["order_id"], "loaded_at")


def daily_order_counts(feed: DataFrame, table: KeyedTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add every micro-batch's row counts per (order_day, order_id) to ``table``."""
    dated = feed.where(F.col("order_date").isNotNull()).select(F.to_date("order_date").alias("order_day"), "order_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = table.marks().get("last_batch")
        if last is not None and batch_id <= int(last):
            return
        counts = batch.groupBy("order_day", "order_id").agg(F.count(F.lit(1)).alias("rows"))
        table.upsert(counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")), {"last_batch": batch_id})

    query = (dated.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True).start() if once else query.start()
    if once:
        _run(query)
    return query


def order_counts_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["order_day", "order_id", "batch_id"], "batch_id")


def read_daily_order_counts(table: KeyedTable) -> DataFrame:
    """Rows and distinct orders per order day from the counts of all micro-batches."""
    pairs = table.read().groupBy("order_day", "order_id").agg(F.sum("rows").alias("rows"))
    return pairs.groupBy("order_day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_orders")
    )


def daily_revenue_watermarked(feed: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Paid revenue per order day, finalised once the watermark passes the day.

    The event time is the order day itself (as a timestamp), so days follow
    the calendar date of ``order_date`` in any session time zone.  Emitted in
    append mode: one row per day, once the latest order day seen is more than
    ``lateness`` after it; rows for a day already finalised are dropped.
    An order counts once, however often its row is delivered; the ids seen are
    kept as long as their day is open.
    """
    paid = (feed.where(F.col("order_date").isNotNull() & (clean_status("status") == "paid"))
            .withColumn("event_day", F.to_date("order_date").cast("timestamp")))
    return (paid.withWatermark("event_day", lateness)
            .dropDuplicates(["event_day", "order_id"])
            .groupBy("event_day")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(as_money("order_total")).alias("revenue"))
            .select(F.to_date("event_day").alias("order_day"), "orders",
                    F.col("revenue").cast("double").alias("revenue")))


@contextmanager
def _few_state_parts(spark: SparkSession) -> Iterator[None]:
    """A stream started inside keeps its state in one part for each core at most.

    Every part is committed in every micro-batch, however few rows it has, so many
    small ones cost more time than the rows.  A restarted stream keeps the number
    in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_finalised(result: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the days of :func:`daily_revenue_watermarked` to the table at ``path``."""
    query = (result.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", path))
    with _few_state_parts(result.sparkSession):
        query = query.trigger(availableNow=True).start() if once else query.start()
    if once:
        _run(query)
    return query
