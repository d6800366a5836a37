"""Version and copy handling for change-feed tables.

``shop_orders`` behaves like a change feed: an order appears again with a new
status and a later ``loaded_at``, and some rows are delivered twice.  Rows that
agree on the key and the version column are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], *version: str) -> DataFrame:
    """One row per key: the row with the largest version (one column or more); copies collapse to one.

    Planned as ``row_number() = 1`` over a window on the key.  Spark inserts a
    partial window-group limit before the shuffle, so each task sends at most
    one row per key; the key itself is spread evenly by hashing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(v).desc_nulls_last() for v in version])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def exact_copies(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Rows occurring two or more times with all columns equal (nulls equal), with their count.

    Grouping on every column treats nulls as equal; partial aggregation
    collapses copies inside each task before the shuffle.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*id_cols, "copies")
    )
