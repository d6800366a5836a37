"""Counts taken while a write runs, so the data is not read a second time.

An observation is evaluated by the write job itself.  When adaptive execution
proves the input empty it can drop the observing node, and the metrics are
then missing; callers fall back to counting what was written.
"""

from __future__ import annotations

from pyspark.sql import Observation


def observed(obs: Observation, names: list[str]) -> dict[str, int] | None:
    """The observed counts, or ``None`` when the write produced no metrics."""
    try:
        row = obs.get
        return {n: int(row[n]) for n in names}
    except Exception:
        return None
