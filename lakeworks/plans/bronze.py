"""Bronze layer: raw daily CSV folders -> date-partitioned Parquet.

Any number of days is loaded in one job.  The raw folders are parsed with the
declared schema in fail-fast mode, and Spark replaces the partitions of the days
written when the whole job has succeeded; a malformed row therefore fails it
before the bronze dataset is touched.  A day whose extract is empty gets an empty
partition (a schema-only file), so re-running it clears older rows.

The partition of a row comes from the raw folder it was read from (the day
argument), never from the row's own values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import parse_day
from lakeworks.operators.rewrite import clear_partitions, overwrite_partitions
from lakeworks.plans.lake import BRONZE_COLUMNS, CSV_READ_OPTIONS, RAW_ORDERS_SCHEMA, Lake
from lakeworks.plans.partitions import PARTITION_COLUMNS, file_inventory, with_int_parts
from lakeworks.sources import storage

DAY_FROM_PATH = r"/(\d{4}-\d{2}-\d{2})/[^/]*$"


def read_raw_days(spark: SparkSession, lake: Lake, days) -> DataFrame:
    """Raw rows of ``days`` with ``_day``, the day folder each row was read from."""
    paths = [lake.raw_day(d) for d in days]
    missing = [p for p in paths if not storage.exists(p)]
    if missing:
        raise FileNotFoundError(f"raw extract missing: {', '.join(missing)}")
    raw = spark.read.schema(RAW_ORDERS_SCHEMA).options(**CSV_READ_OPTIONS).csv(paths)
    return raw.withColumn("_day", F.regexp_extract(F.col("_metadata.file_path"), DAY_FROM_PATH, 1))


def load_bronze_days(spark: SparkSession, lake: Lake, days) -> dict[dt.date, int]:
    """Load the raw folders of ``days`` into their bronze partitions; returns rows per day."""
    wanted = sorted({parse_day(d) for d in days})
    if not wanted:
        return {}
    raw = read_raw_days(spark, lake, wanted)
    parts = {
        "year": F.substring("_day", 1, 4),
        "month": F.substring("_day", 6, 2),
        "day": F.substring("_day", 9, 2),
    }
    before = {d: storage.list_names(lake.bronze_day(d)) for d in wanted}
    # A raw file has one day and is read by one task, so the rows already lie as they're written.
    overwrite_partitions(raw.withColumns(parts).drop("_day"), lake.bronze_orders, PARTITION_COLUMNS)
    empty = [lake.bronze_day(d) for d in wanted if storage.list_names(lake.bronze_day(d)) == before[d]]
    clear_partitions(spark, RAW_ORDERS_SCHEMA, empty)
    loaded = with_int_parts(spark.read.option("basePath", lake.bronze_orders).parquet(*[lake.bronze_day(d) for d in wanted]))
    rows = dict.fromkeys(wanted, 0)
    return rows | {dt.date(r.year, r.month, r.day): int(r["count"]) for r in loaded.groupBy(*PARTITION_COLUMNS).count().collect()}


def loaded_days(lake: Lake) -> set[dt.date]:
    """Days with a bronze partition folder (a folder appears only once complete)."""
    out = set()
    for y in storage.list_names(lake.bronze_orders):
        if not y.startswith("year="):
            continue
        for m in storage.list_names(storage.join(lake.bronze_orders, y)):
            if not m.startswith("month="):
                continue
            for d in storage.list_names(storage.join(lake.bronze_orders, y, m)):
                if d.startswith("day="):
                    out.add(dt.date(int(y[5:]), int(m[6:]), int(d[4:])))
    return out


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """All bronze partitions with integer year, month and day."""
    return with_int_parts(spark.read.parquet(lake.bronze_orders)).select(*BRONZE_COLUMNS)


def read_bronze_day(spark: SparkSession, lake: Lake, day) -> DataFrame:
    d = parse_day(day)
    return read_bronze(spark, lake).where(
        (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    )


def bronze_partition_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per bronze partition folder, empty partitions included with 0."""
    folders = (file_inventory(spark, lake.bronze_orders).select("partition").distinct()
               .select(*[F.regexp_extract("partition", rf"{c}=(\d+)", 1).cast("int").alias(c) for c in PARTITION_COLUMNS]))
    counts = read_bronze(spark, lake).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    return (folders.join(counts, list(PARTITION_COLUMNS), "left")
            .select(*PARTITION_COLUMNS, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy(*PARTITION_COLUMNS))
