"""What the columns of an unknown table are for, judged by their names.

Three roles matter to exploration: the day-like key to group by, the metric to
sum, and the column that puts rows in time order.  Each role has a list of
accepted names, best first.  Case doesn't matter.
"""

from __future__ import annotations

from typing import NamedTuple

# Accepted names of each role, best first.
ROLE_NAMES = {
    "key": ("day", "date", "dt"),
    "metric": ("sales", "amount", "value", "revenue", "example_metric"),
    "order": ("date", "day", "dt"),
}


class Roles(NamedTuple):
    """Lower-cased column names; ``None`` for a role that no column has."""

    key: str | None
    metric: str | None
    order: str | None


def _best(role: str, columns: list[str]) -> str | None:
    rank = {name: place for place, name in enumerate(ROLE_NAMES[role])}
    fitting = {name.lower() for name in columns} & rank.keys()
    return min(fitting, key=rank.get, default=None)


def detect_roles(columns: list[str]) -> Roles:
    return Roles(**{role: _best(role, columns) for role in Roles._fields})


def actual_name(columns: list[str], lowered: str | None) -> str | None:
    """How the table itself spells a role's column."""
    spelling = {name.lower(): name for name in reversed(columns)}
    return None if lowered is None else spelling[lowered]
