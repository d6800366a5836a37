"""Joins against reference tables.

No side is marked for broadcast here: Spark broadcasts one whose size, by file
statistics or as measured while the query runs, is below its threshold, and
otherwise shuffles both and splits the partitions of hot keys (one customer can
hold a large share of all orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_matching(df: DataFrame, ref: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``ref``; null keys never match."""
    return df.join(ref.select(key), key, "left_semi")


def flag_matching(df: DataFrame, ref: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` exists in ``ref`` (false for null keys).

    The keys of ``ref`` are made distinct first so the left join cannot multiply rows.
    """
    keys = ref.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
