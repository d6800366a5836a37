"""Shared helpers: input columns, written intermediate tables, size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import fresh_folder

# A broadcast side may hold this many rows of a few numbers each (some tens of MB).
BROADCAST_ROWS = 1_000_000
# Text handed to a Python worker at once. Each batch is in memory several times, in the executor and the worker.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Later readers neither recompute it nor lose it with an executor.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_batches(df: DataFrame, name: str) -> DataFrame:
    """``stored``, for tables that Python functions make of whole texts: these get ``BATCH_BYTES`` of text at a time."""
    conf = df.sparkSession.conf
    before = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        return stored(df, name)
    finally:
        conf.set(BATCH_SETTING, before)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if its counted size is within the bound.

    A larger one is left to an ordinary shuffled join.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns or "*")
