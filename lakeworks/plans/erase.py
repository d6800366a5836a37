"""Erasing customers' personal data from every layer of the order lake while keeping their orders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import parse_day
from lakeworks.operators.rewrite import finish_rewrite, overwrite_folders, overwrite_partitions, rewrite
from lakeworks.plans.bronze import read_raw_days
from lakeworks.plans.extract import DAY_COLUMN, landed_days, write_csv
from lakeworks.plans.lake import Lake
from lakeworks.plans.partitions import PARTITION_COLUMNS
from lakeworks.plans.silver import build_silver, read_silver
from lakeworks.sources import storage

PERSONAL = ("customer_name", "customer_email")


def erase_customers(spark: SparkSession, lake: Lake, customer_ids: Iterable[int]) -> DataFrame:
    """Set name and e-mail of ``customer_ids`` to null in raw CSV, bronze and the customer dimension.

    Only days that still hold such a value are rewritten, and no older copy of them
    is kept, so a second call changes nothing.  Returns the rows changed per layer.
    A stopped call is finished by the next one.
    """
    ids = sorted(set(customer_ids))
    holds = F.col("customer_id").isin(ids) & (F.col("customer_name").isNotNull() | F.col("customer_email").isNotNull())
    erased = {c: F.when(F.col("customer_id").isin(ids), None).otherwise(F.col(c)) for c in PERSONAL}

    def put_raw(rows: DataFrame) -> None:
        days = [r[0] for r in rows.select(DAY_COLUMN).distinct().collect()]
        overwrite_folders({lake.raw_day(d): rows.where(F.col(DAY_COLUMN) == d).drop(DAY_COLUMN) for d in days}, write_csv)

    def put_bronze(rows: DataFrame) -> None:
        overwrite_partitions(rows, lake.bronze_orders, PARTITION_COLUMNS)  # they lie by day, as they were read

    changed = []
    finish_rewrite(spark, lake.raw_orders, put_raw)
    days = landed_days(lake)
    raw = read_raw_days(spark, lake, days) if days else None
    held = {r[DAY_COLUMN]: r["count"] for r in raw.where(holds).groupBy(DAY_COLUMN).count().collect()} if days else {}
    if held:
        rewrite(read_raw_days(spark, lake, [parse_day(d) for d in held]).withColumns(erased), lake.raw_orders, put_raw, [DAY_COLUMN])
    changed.append(("raw", sum(held.values())))

    finish_rewrite(spark, lake.bronze_orders, put_bronze)
    parts = {c: F.regexp_extract(F.col("_metadata.file_path"), rf"/{c}=(\d+)/", 1) for c in PARTITION_COLUMNS}  # as text, zeros kept
    bronze = spark.read.parquet(lake.bronze_orders)
    counts = bronze.where(holds).groupBy(*[v.alias(c) for c, v in parts.items()]).count().collect()
    if counts:
        folders = [storage.join(lake.bronze_orders, *[f"{c}={r[c]}" for c in PARTITION_COLUMNS]) for r in counts]
        rewrite(spark.read.parquet(*folders).withColumns(erased | parts), lake.bronze_orders, put_bronze)
    changed.append(("bronze", sum(r["count"] for r in counts)))

    if storage.exists(lake.silver_table("dim_customer")):
        changed.append(("dim_customer", read_silver(spark, lake, "dim_customer").where(holds).count()))
        build_silver(spark, lake)  # from the bronze days just rewritten
    return spark.createDataFrame(changed, "layer string, rows bigint")
