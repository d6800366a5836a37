"""Date-partitioned Parquet datasets: write, count, scan and inventory.

Datasets use Hive folders ``year=YYYY/month=MM/day=DD`` with zero-padded
values, written from text partition columns so the padding survives, and are
read back with integer partition columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import date_parts
from lakeworks.operators.ordered import ordinals
from lakeworks.session import fresh_folder
from lakeworks.sources.tables import read_table

PARTITION_COLUMNS = ("year", "month", "day")
# First synthesized date for tables without a date column.
SYNTH_START = dt.date(2024, 1, 1)


def padded_parts(date_col: str) -> dict:
    d = F.col(date_col)
    return {"year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"), "day": F.date_format(d, "dd")}


def with_int_parts(df: DataFrame) -> DataFrame:
    """Partition columns read from folder names, as integers."""
    return df.withColumns({c: F.col(c).cast("int") for c in PARTITION_COLUMNS})


def write_by_date(df: DataFrame, root: str, quarantine: str, date_col: str = "date") -> dict:
    """Replace the dataset at ``root`` with ``df`` partitioned by its date; null dates go to ``quarantine``.

    The ``rebalance`` hint lets adaptive execution split a day that holds a
    large share of the rows into several files and merge small days, instead
    of one task per day.  Returns the number of quarantined rows.
    """
    dated = df.where(F.col(date_col).isNotNull())
    dated = dated.drop(*[c for c in PARTITION_COLUMNS if c in dated.columns and c != date_col])
    (dated.withColumns(padded_parts(date_col))
     .hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(root))
    df.where(F.col(date_col).isNull()).write.mode("overwrite").parquet(quarantine)
    return {"quarantined": df.sparkSession.read.schema(df.schema).parquet(quarantine).count()}


def read_dataset(spark: SparkSession, root: str) -> DataFrame:
    return with_int_parts(spark.read.parquet(root))


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (year, month, day) partition present, sorted."""
    return (read_dataset(spark, root).groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(*PARTITION_COLUMNS))


def recursive_parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below ``root`` at any depth, as stored: no columns from folder names.

    Names starting with '_' or '.' are skipped by Spark's file listing.
    """
    return (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
            .parquet(root))


def file_inventory(spark: SparkSession, root: str, pattern: str = "*.parquet") -> DataFrame:
    """One row per data file: its partition folder (``key=value/...``), name and size.

    Listed with the ``binaryFile`` source, selecting only path and length so
    no file content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", pattern).load(root).select("path", "length"))
    return files.select(
        F.regexp_extract("path", r"((?:[^/=]+=[^/]*/)*)[^/]+$", 1).alias("_folder"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("bytes"),
    ).select(F.regexp_replace("_folder", "/$", "").alias("partition"), "file_name", "bytes")


def ensure_date_column(df: DataFrame, order_cols: list[str], date_col: str = "date",
                       start: dt.date = SYNTH_START) -> DataFrame:
    """Make sure the table has a date column, then add integer year, month and day.

    A text date is cast; a null date fails the job when the row is reached.
    Without a date column, the row at position i (from 0, in ``order_cols``
    order) gets ``start + i`` days; positions come from distributed gap-free
    ordinals, so no task has to see the whole table.
    """
    if date_col in df.columns:
        d = F.col(date_col).cast("date")
        checked = F.when(d.isNull(), F.raise_error(F.lit(f"null value in date column {date_col}"))).otherwise(d)
        out = df.withColumn(date_col, checked.cast("date"))
    else:
        numbered = ordinals(df, order_cols, "_ordinal")
        out = numbered.withColumn(date_col, F.date_add(F.lit(start), (F.col("_ordinal") - 1).cast("int"))).drop("_ordinal")
    return out.withColumns(date_parts(date_col))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables; the partitioned dataset is store_daily.

def _written_store_daily(spark: SparkSession, data_dir: str) -> str:
    root = fresh_folder(spark, "store-daily-by-date")
    write_by_date(read_table(spark, data_dir, "store_daily"), f"{root}/dataset", f"{root}/quarantine")
    return f"{root}/dataset"


def run_write_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, _written_store_daily(spark, data_dir))


def run_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_counts(spark, _written_store_daily(spark, data_dir))


def run_recursive_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return recursive_parquet_scan(spark, _written_store_daily(spark, data_dir))


def run_partition_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_inventory(spark, _written_store_daily(spark, data_dir))


def run_ensure_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_date_column(read_table(spark, data_dir, "products"), ["product_id"])


def run_gap_free_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    numbered = ordinals(orders, ["order_date", "order_id", "loaded_at"])
    return numbered.select("ordinal", *orders.columns)


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

WRITE_BY_DATE_SQL = """
SELECT entry_id, store_code, date, sales, revenue, units,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM store_daily WHERE date IS NOT NULL
"""

PARTITION_COUNTS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, count(*) AS rows
FROM store_daily WHERE date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

RECURSIVE_PARQUET_SCAN_SQL = "SELECT * FROM store_daily WHERE date IS NOT NULL"

ENSURE_DATE_COLUMN_SQL = """
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM (SELECT *, CAST(DATE '2024-01-01' + CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER) AS DATE) AS date
      FROM products)
"""

GAP_FREE_ORDINALS_SQL = """
SELECT row_number() OVER (ORDER BY order_date ASC NULLS LAST, order_id, loaded_at) AS ordinal, *
FROM shop_orders
"""
