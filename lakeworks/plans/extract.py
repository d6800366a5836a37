"""Daily order extracts: shop tables -> one raw CSV folder per order day.

Any number of days is extracted in a single pass: one scan of the orders
(the day filter reaches the Parquet reader), one join with each dimension,
and one write partitioned by day into a staging folder.  Finished days that are
new are moved into place; where days are there already, they are staged as Parquet,
which is smaller, and overwritten, so no older copy of their rows stays behind.  A day without orders still lands a file holding
only the header.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import ntz_literal, on_day, parse_day
from lakeworks.operators.rewrite import overwrite_folders
from lakeworks.plans.lake import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, RAW_ORDERS_SCHEMA, Lake
from lakeworks.sources import storage

DAY_COLUMN = "_day"


def _day_filter(days: list[dt.date]):
    """Rows whose order_date falls on one of ``days``; a range test on the raw column is pushed to the scan."""
    lo = dt.datetime.combine(min(days), dt.time())
    hi = dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time())
    in_range = (F.col("order_date") >= ntz_literal(lo)) & (F.col("order_date") < ntz_literal(hi))
    if len(days) == 1:
        return on_day("order_date", days[0])
    if (max(days) - min(days)).days + 1 == len(days):
        return in_range
    return in_range & F.to_date("order_date").isin(*days)


def extract_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, days) -> DataFrame:
    """Orders placed on any of ``days``, with customer and product columns (twelve columns).

    Inner joins drop orders whose customer or product is null or unknown;
    repeats and status versions are kept, text is passed through unchanged.
    """
    wanted = sorted({parse_day(d) for d in days})
    return describe_orders(orders.where(_day_filter(wanted)), customers, products)


def describe_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``orders`` with the columns of their customer and product; without either, an order is left out."""
    cust = customers.select("customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"))
    prod = products.select("product_id", "product_name", "category")
    return (
        orders.join(prod, "product_id")
        .join(cust, "customer_id")
        .select(
            "order_id", F.to_date("order_date").alias("order_date"), "customer_id", "customer_name", "customer_email",
            "product_id", "product_name", "category", "qty", "unit_price", "order_total", "status",
        )
    )


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def land_raw_days(spark: SparkSession, extracted: DataFrame, lake: Lake, days) -> dict[dt.date, int]:
    """Write the extract of ``days`` as one CSV folder per day, replacing those days only.

    Returns the rows landed per day, counted from what was written.
    """
    wanted = sorted({parse_day(d) for d in days})
    staging = storage.join(lake.staging, f"raw-{uuid.uuid4().hex[:12]}")
    again = any(storage.exists(lake.raw_day(d)) for d in wanted)
    reader = spark.read.schema(RAW_ORDERS_SCHEMA)
    read = reader.parquet if again else reader.options(**CSV_READ_OPTIONS).csv
    try:
        keyed = extracted.withColumn(DAY_COLUMN, F.date_format("order_date", "yyyy-MM-dd")).hint("rebalance", DAY_COLUMN)
        if again:
            keyed.write.partitionBy(DAY_COLUMN).parquet(staging)
        else:
            write_csv(keyed, staging, [DAY_COLUMN])
        metrics = _count_staged(read, staging, wanted)
        rows = {d: metrics[d.isoformat()] for d in wanted}
        replaced, nothing = {}, spark.createDataFrame([], RAW_ORDERS_SCHEMA).coalesce(1)
        for d in wanted:
            part = storage.join(staging, f"{DAY_COLUMN}={d.isoformat()}")
            if rows[d] and not again:
                storage.move_new(part, lake.raw_day(d))
            else:
                replaced[lake.raw_day(d)] = read(part) if rows[d] else nothing
        overwrite_folders(replaced, write_csv)
    finally:
        storage.remove_tree(staging)
    return rows


def _count_staged(read: Callable[[str], DataFrame], staging: str, days: list[dt.date]) -> dict[str, int]:
    counts = {d.isoformat(): 0 for d in days}
    if any(n.startswith(f"{DAY_COLUMN}=") for n in storage.list_names(staging)):
        for r in read(staging).groupBy(F.col(DAY_COLUMN).cast("string").alias("d")).count().collect():
            counts[r.d] = int(r["count"])
    return counts


def extract_days(spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame,
                 lake: Lake, days) -> dict[dt.date, int]:
    """Extract and land ``days``; a malformed day argument is rejected before any write."""
    wanted = sorted({parse_day(d) for d in days})
    if not wanted:
        return {}
    there = {d for d in wanted if storage.exists(lake.raw_day(d))}
    rows = {}
    for some in ([d for d in wanted if d not in there], sorted(there)):
        if some:
            rows |= land_raw_days(spark, extract_orders(orders, customers, products, some), lake, some)
    return rows


def landed_days(lake: Lake) -> list[dt.date]:
    """Days with a raw folder."""
    return [parse_day(n) for n in storage.list_names(lake.raw_orders) if not n.startswith("_")]


def read_raw_day(spark: SparkSession, lake: Lake, day) -> DataFrame:
    return spark.read.schema(RAW_ORDERS_SCHEMA).options(**CSV_READ_OPTIONS).csv(lake.raw_day(day))
