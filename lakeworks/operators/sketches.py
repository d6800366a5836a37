"""Approximate aggregates that merge partial results instead of shipping rows.

Each sketch is built per task and merged after the shuffle, so a group of any
size costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL register count.  At 14 the relative standard error is about
# 0.8%, and small groups are counted exactly (the sketch keeps the hashes
# themselves until it holds a few thousand).
HLL_LG_K = 14


def distinct_estimate(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct count of non-null values (exact for small groups)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def quantiles(col: Column | str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles; each is a value of the group, with rank error at most n / accuracy."""
    return F.percentile_approx(col, probabilities, accuracy)
