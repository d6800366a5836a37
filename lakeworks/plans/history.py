"""Full history of every order, with the period in which each version was the current one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.dates import ntz_literal
from lakeworks.session import fresh_folder
from lakeworks.sources.tables import read_table


def version_history(feed: DataFrame, key: str = "order_id", version: str = "loaded_at") -> DataFrame:
    """One row per changed version in ``feed``: its columns, ``valid_from``, ``valid_to`` (null: still valid) and ``is_current``.

    Copies count once, and a version equal to the one before it in all columns but
    ``version`` is no change (nulls are equal, text is compared exactly).  One
    shuffle on the key does for both windows.
    """
    values = [c for c in feed.columns if c not in (key, version)]
    turn = Window.partitionBy(key).orderBy(version, *values)
    state = F.struct(*values)
    changed = (F.lag(F.lit(True)).over(turn).isNull()
               | (~F.lag(state).over(turn).eqNullSafe(state) & ~F.lag(version).over(turn).eqNullSafe(F.col(version))))
    kept = feed.withColumn("_changed", changed).where("_changed")
    until = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    return kept.select(key, *values, F.col(version).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rows of a :func:`version_history` that were valid at ``moment``: every order as loaded by then."""
    at = ntz_literal(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def run_order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_folder(spark, "order-history")
    version_history(read_table(spark, data_dir, "shop_orders")).write.parquet(path)
    return spark.read.parquet(path)


ORDER_VERSION_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT * FROM shop_orders),
steps AS (
  SELECT *, lag(loaded_at) OVER w AS before,
         row(order_date, customer_id, product_id, qty, unit_price, order_total, status)
           IS NOT DISTINCT FROM lag(row(order_date, customer_id, product_id, qty, unit_price, order_total, status)) OVER w AS same
  FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)),
kept AS (SELECT * FROM steps WHERE before IS NULL OR NOT same)
SELECT order_id, order_date, customer_id, product_id, qty, unit_price, order_total, status, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to, valid_to IS NULL AS is_current
FROM kept
"""
