"""Exact sums of money amounts.

Prices and order totals carry two decimals, other amounts up to four.  Summing them as doubles
gives results that depend on the order of addition, and so on partitioning.
Accumulating in ``decimal(18,4)`` and converting the exact total to a double
once gives the same value for any split of the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def as_money(col: Column | str) -> Column:
    """An amount as an exact decimal."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of an amount, exact, returned as a double (null when all are null)."""
    return F.sum(as_money(col)).cast("double")


def money_sum_or_zero(col: Column | str) -> Column:
    """As :func:`money_sum`, but 0.0 when every value is null."""
    return F.coalesce(money_sum(col), F.lit(0.0))


def money_mean(col: Column | str) -> Column:
    """Mean of an amount: exact sum divided by the count of non-null values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(as_money(c)).cast("double") / F.count(c)
