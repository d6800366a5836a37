"""The daily order pipeline: extract -> bronze -> silver -> health, and its backfills.

``run_daily`` moves one day through all four steps and stops at the first
failure.  ``backfill`` extracts and loads every pending day of a range in one
pass per layer, builds silver once and gates every day; a restart skips days
already in bronze.  ``reload_changed_days`` re-runs only the order days that
received rows since a given load time.  Every step is safe to re-run: a day's
raw folder and bronze partition are replaced as a whole.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import calendar, days_between, parse_day, parse_timestamp
from lakeworks.plans.bronze import load_bronze_days, loaded_days
from lakeworks.plans.extract import describe_orders, extract_days
from lakeworks.plans.lake import Lake
from lakeworks.plans.quality import days_to_reprocess
from lakeworks.plans.silver import HealthCheckFailed, build_silver, check_day, read_fact
from lakeworks.sources import storage

@dataclass
class Sources:
    """The three shop tables the pipeline reads."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


class PipelineFailed(RuntimeError):
    """A run stopped at a failing step; ``report`` holds what ran before it."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _report(spark: SparkSession, steps: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(steps, "step string, rows bigint")


def run_daily(spark: SparkSession, sources: Sources, lake: Lake, day) -> DataFrame:
    """Run the four steps for ``day``; returns (step, rows) or raises :class:`PipelineFailed`."""
    d = parse_day(day)
    steps: list[tuple[str, int]] = []
    try:
        landed = extract_days(spark, sources.orders, sources.customers, sources.products, lake, [d])[d]
        _record_extract_rows(lake, {d: landed})
        steps.append(("extract", landed))
        steps.append(("bronze", load_bronze_days(spark, lake, [d])[d]))
        steps.append(("silver", build_silver(spark, lake)["fact_orders"]))
        fact = read_fact(spark, lake)
        try:
            steps.append(("health", check_day(fact, d)))
        except HealthCheckFailed:
            steps.append(("health", 0))
            raise
    except Exception as exc:
        raise PipelineFailed(f"daily run for {d} failed: {exc}", _report(spark, steps)) from exc
    return _report(spark, steps)


def _state_file(lake: Lake) -> str:
    return storage.join(lake.state, "extract_rows.json")


def _record_extract_rows(lake: Lake, landed: dict) -> dict:
    state_path = _state_file(lake)
    counts = storage.read_json(state_path, default={}) or {}
    counts.update({parse_day(d).isoformat(): int(n) for d, n in landed.items()})
    storage.write_json(state_path, counts)
    return counts


def _load_days(spark: SparkSession, sources: Sources, lake: Lake, days: list[dt.date]) -> tuple[dict, dict]:
    """Extract and load ``days`` in one pass per layer; on failure, retry day by day.

    Returns (extract rows per day, error per failed day).
    """
    errors: dict[dt.date, str] = {}
    counts = storage.read_json(_state_file(lake), default={}) or {}
    try:
        landed = extract_days(spark, sources.orders, sources.customers, sources.products, lake, days)
        counts = _record_extract_rows(lake, landed)
        load_bronze_days(spark, lake, days)
    except Exception:
        for d in days:
            try:
                landed = extract_days(spark, sources.orders, sources.customers, sources.products, lake, [d])
                counts = _record_extract_rows(lake, landed)
                load_bronze_days(spark, lake, [d])
            except Exception as exc:
                errors[d] = str(exc)
    return counts, errors


def backfill(spark: SparkSession, sources: Sources, lake: Lake, start, end, batch_days: int | None = None) -> DataFrame:
    """Load every day of [start, end] through extract and bronze, build silver once, gate every day.

    Days already in bronze are not redone, so a stopped backfill resumes.
    Pending days are processed ``batch_days`` at a time (one extract job and
    one bronze job per batch; by default all pending days in one pass, and a
    smaller batch bounds the work lost to a stop).  Returns (run_day,
    extract_rows, fact_rows, status); raises :class:`PipelineFailed` listing
    failed days after all ran.
    """
    days = days_between(start, end)
    done = loaded_days(lake)
    pending = [d for d in days if d not in done]
    errors: dict[dt.date, str] = {}
    counts = storage.read_json(_state_file(lake), default={}) or {}
    step = batch_days or max(1, len(pending))
    for i in range(0, len(pending), step):
        counts, failed = _load_days(spark, sources, lake, pending[i:i + step])
        errors.update(failed)
    build_silver(spark, lake)
    report = gate_days(spark, lake, days, counts)
    failed_days = sorted(set(errors) | {r.run_day for r in report.where(F.col("status") == "FAIL").select("run_day").collect()})
    if failed_days:
        why = "".join(f"\n{d.isoformat()}: {error}" for d, error in sorted(errors.items()))
        raise PipelineFailed("days failed: " + ", ".join(d.isoformat() for d in failed_days) + why, report)
    return report


def gate_days(spark: SparkSession, lake: Lake, days: list[dt.date], extract_rows: dict) -> DataFrame:
    """Health of every day at once: one aggregation of the fact over the range."""
    first, last = min(days), max(days)
    fact = read_fact(spark, lake).where(F.col("order_date").between(F.lit(first), F.lit(last)))
    per_day = fact.groupBy(F.col("order_date").alias("run_day")).agg(F.count(F.lit(1)).alias("fact_rows"))
    extracted = spark.createDataFrame(
        [(parse_day(k), int(v)) for k, v in extract_rows.items() if first <= parse_day(k) <= last] or [],
        "run_day date, extract_rows bigint",
    )
    return (
        calendar(spark, first, last, "run_day")
        .join(extracted, "run_day", "left")
        .join(per_day, "run_day", "left")
        .select(
            "run_day",
            F.coalesce("extract_rows", F.lit(0)).cast("bigint").alias("extract_rows"),
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
            F.when(F.coalesce("fact_rows", F.lit(0)) >= 1, "OK").otherwise("FAIL").alias("status"),
        )
    )


def reload_changed_days(spark: SparkSession, sources: Sources, lake: Lake, since) -> list[dt.date]:
    """Re-extract and reload only the order days with rows loaded at or after ``since``; rebuild silver once."""
    cutoff = parse_timestamp(since)
    days = [r.order_day for r in days_to_reprocess(sources.orders, cutoff).select("order_day").collect()]
    days = sorted(days)
    if days:
        _, errors = _load_days(spark, sources, lake, days)
        if errors:
            raise RuntimeError("reload failed" + "".join(f"\n{d.isoformat()}: {error}" for d, error in sorted(errors.items())))
    build_silver(spark, lake)
    return days


def day_drift(sources: Sources, bronze: DataFrame) -> DataFrame:
    """Per order day: rows in ``bronze``, rows an extract would give now, and the difference.

    A day with a drift has to be reloaded.  Rows without a known customer or product
    are never extracted, so they are no drift.
    """
    dated = sources.orders.where(F.col("order_date").isNotNull())
    now = describe_orders(dated, sources.customers, sources.products)
    count = lambda df, name: df.groupBy(F.col("order_date").alias("order_day")).agg(F.count("*").alias(name))
    counts = count(bronze, "bronze_rows").join(count(now, "source_rows"), "order_day", "full").na.fill(0)
    return counts.withColumn("drift", F.col("source_rows") - F.col("bronze_rows"))
