"""Streaming jobs over a folder of source tables.

Each job reads its source table as a stream (a Parquet file of the folder),
runs until everything that has arrived is processed, and returns the table
it maintains, read back.  Checkpoints and outputs live in a fresh folder
below the shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeworks.session import fresh_folder
from lakeworks.sources import storage
from lakeworks.sources.tables import read_table
from lakeworks.streaming import ingest as stream_ingest
from lakeworks.streaming import orders as stream_orders

# Lateness accepted by the watermarked daily revenue.
REVENUE_LATENESS = "2 days"
# Run time recorded for streamed ingestion batches.
STREAM_RUN_TS = dt.datetime(2025, 9, 1, 6, 10)


def _feed(spark: SparkSession, data_dir: str, table: str = "shop_orders") -> DataFrame:
    schema = read_table(spark, data_dir, table).schema
    return stream_orders.order_feed(spark, data_dir, f"{table}.parquet", files_per_batch=1, schema=schema)


def run_stream_orders_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_folder(spark, "stream-bronze")
    bronze = storage.join(work, "bronze")
    stream_orders.orders_to_bronze(_feed(spark, data_dir), bronze, storage.join(work, "quarantine"),
                                   storage.join(work, "checkpoint"))
    return stream_orders.read_stream_bronze(spark, bronze)


def run_stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_folder(spark, "stream-state")
    table = stream_orders.order_state_table(spark, storage.join(work, "current"))
    stream_orders.order_state(_feed(spark, data_dir), table, storage.join(work, "checkpoint"))
    return table.read()


def run_stream_daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_folder(spark, "stream-counts")
    table = stream_orders.order_counts_table(spark, storage.join(work, "pairs"))
    stream_orders.daily_order_counts(_feed(spark, data_dir), table, storage.join(work, "checkpoint"))
    return stream_orders.read_daily_order_counts(table)


def run_stream_daily_revenue_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_folder(spark, "stream-revenue")
    out = storage.join(work, "daily")
    result = stream_orders.daily_revenue_watermarked(_feed(spark, data_dir), REVENUE_LATENESS)
    stream_orders.write_finalised(result, out, storage.join(work, "checkpoint"))
    return spark.read.parquet(out)


def run_stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_folder(spark, "stream-ingest")
    manifest = storage.join(work, "manifest")
    requests = _feed(spark, data_dir, "ingest_requests")
    stream_ingest.ingest_stream(requests, read_table(spark, data_dir, "url_responses"),
                                read_table(spark, data_dir, "landed_files"), work, manifest,
                                storage.join(work, "checkpoint"), clock=lambda: STREAM_RUN_TS)
    return spark.read.parquet(manifest).drop("run_id")


# ---------------------------------------------------------------------------
# SQL statements of the final tables (DuckDB dialect), for any batching.

STREAM_ORDERS_TO_BRONZE_SQL = """
SELECT *, CAST(order_date AS DATE) AS order_day FROM shop_orders WHERE order_date IS NOT NULL
"""

STREAM_ORDER_STATE_SQL = """
SELECT order_id, order_date, customer_id, product_id, qty, unit_price, order_total, status, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM shop_orders)
WHERE rn = 1
"""

STREAM_DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS rows, count(DISTINCT order_id) AS distinct_orders
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""
