"""Reading operational tables from a relational database in parallel slices.

Spark splits a JDBC read into ``slices`` range queries on a numeric column;
every row falls in exactly one slice (the first and last slices are open
ended), so no row is read twice or skipped.  The bounds only shape the
slices; they come from one ``min``/``max`` query run by the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (int(row.lo), int(row.hi)) if row.lo is not None else (0, 0)


def read_sliced(spark: SparkSession, url: str, table: str, column: str, slices: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` as ``slices`` parallel range scans on integer ``column``."""
    props = dict(properties or {})
    lo, hi = column_bounds(spark, url, table, column, props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, slices), properties=props)
