"""Day arguments, calendars and date parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_day(day) -> dt.date:
    """Accept a ``datetime.date`` or a strict ``YYYY-MM-DD`` string; reject anything else.

    Days reach SQL only as literals built from the parsed value, never as pasted text.
    """
    if isinstance(day, dt.datetime):
        raise ValueError(f"expected a day, got a timestamp: {day!r}")
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or len(day) != 10 or day[4] != "-" or day[7] != "-":
        raise ValueError(f"malformed day {day!r}; expected YYYY-MM-DD")
    try:
        return dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"malformed day {day!r}; expected YYYY-MM-DD") from exc


def parse_timestamp(ts) -> dt.datetime:
    if isinstance(ts, dt.datetime):
        return ts
    if isinstance(ts, str):
        return dt.datetime.fromisoformat(ts)
    raise ValueError(f"malformed timestamp {ts!r}")


def days_between(start, end) -> list[dt.date]:
    """Every day from start to end, inclusive (driver-side, for loops over a bounded range of days)."""
    first, last = parse_day(start), parse_day(end)
    if last < first:
        raise ValueError(f"range ends before it starts: {first} .. {last}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day from start to end inclusive, generated by Spark."""
    first, last = parse_day(start), parse_day(end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def ntz_literal(ts) -> Column:
    """A timestamp-without-time-zone literal, independent of the session and machine time zones."""
    return F.lit(parse_timestamp(ts).isoformat(sep=" ")).cast("timestamp_ntz")


def on_day(ts: Column | str, day) -> Column:
    """True when a timestamp falls on a day (00:00:00 through 23:59:59.999999).

    Written as a half-open range on the raw column so that it reaches the
    Parquet scan as a pushed filter; a null timestamp never matches.
    """
    d = parse_day(day)
    c = F.col(ts) if isinstance(ts, str) else ts
    start = dt.datetime.combine(d, dt.time())
    return (c >= ntz_literal(start)) & (c < ntz_literal(start + dt.timedelta(days=1)))


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Integer year, month and day of a date, for partition columns."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return {
        "year": F.year(c).cast("int"),
        "month": F.month(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
    }


def partition_dir(day) -> str:
    """Zero-padded Hive partition folder of a day: ``year=YYYY/month=MM/day=DD``."""
    d = parse_day(day)
    return f"year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"
