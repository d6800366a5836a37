"""Finding which columns refer to which table's key, where tables declare no keys.

A key is a column without nulls whose values each belong to one row (exact copies
of a row count as one).  A column refers to another table's key if nearly all of its
filled rows hold one of the key's values.  Chance matches, such as small numbers
among ids, are listed too; ``used_values`` beside ``key_values`` tells them apart.

Every table is read once and shrinks to one row for each column and value before
anything is compared, so a value that fills a third of a column weighs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import shared_root
from lakeworks.sources.tables import SOURCE_TABLES, read_table

KEY_TYPES = ("bigint", "string")
MIN_SHARE = 0.9


def column_values(name: str, table: DataFrame) -> DataFrame | None:
    """table_name, column_name, type, value, its rows, and whether different rows share it; None without suitable columns."""
    usable = [f for f in table.schema.fields if f.dataType.simpleString() in KEY_TYPES]
    if not usable:
        return None
    every = [F.col(f"`{c}`") for c in table.columns]
    row = F.xxhash64(*every, *[c.isNull() for c in every])  # null marks, since nulls leave a hash as it is
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"`{f.name}`").cast("string").alias("value"))
        for f in usable])
    return (
        table.select(row.alias("row"), F.explode(cells).alias("cell")).select("row", "cell.*")
        .groupBy("column_name", "type", "value")
        .agg(F.count("*").alias("rows"), (F.min("row") != F.max("row")).alias("shared"))
        .select(F.lit(name).alias("table_name"), "*")
    )


def find_join_keys(spark: SparkSession, tables: dict[str, DataFrame], min_share: float = MIN_SHARE) -> DataFrame:
    """One row for each column and the key of another table that at least ``min_share`` of its filled rows are in.

    Whole numbers and text take part, each compared with its own type, text exactly.
    Columns that hold only nulls, and empty tables, give no row.
    """
    found = [v for v in (column_values(name, table) for name, table in tables.items()) if v is not None]
    if not found:
        return spark.createDataFrame([], "table_name string, column_name string, key_table string, key_column string, "
                                         "filled_rows bigint, matched_rows bigint, key_values bigint, used_values bigint")
    shared_root(spark)
    values = reduce(DataFrame.union, found).checkpoint()
    columns = values.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("filled_rows"),
        F.count("value").alias("key_values"),
        F.bool_and(F.col("value").isNotNull() & ~F.col("shared")).alias("is_key"))
    key = columns.where("is_key").select(
        F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "key_values")
    in_key = values.select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "type", "value").join(
        key, ["key_table", "key_column"])
    matched = (
        values.join(in_key, ["type", "value"]).where("table_name <> key_table")
        .groupBy("table_name", "column_name", "key_table", "key_column", "key_values")
        .agg(F.sum("rows").alias("matched_rows"), F.count("*").alias("used_values"))
    )
    return (
        matched.join(columns.select("table_name", "column_name", "filled_rows"), ["table_name", "column_name"])
        .where(F.col("matched_rows") / F.col("filled_rows") >= min_share)
        .select("table_name", "column_name", "key_table", "key_column", "filled_rows", "matched_rows", "key_values", "used_values")
    )


def run_find_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_join_keys(spark, {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES})
