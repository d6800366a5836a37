"""The physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from lakeworks.operators.ordered import ordinals, trailing_sum
from lakeworks.plans import explore, order_lake as L, orders
from lakeworks.plans.extract import extract_orders
from lakeworks.plans.silver import day_health, read_fact

from conftest import data_dir


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark):
    src = L.sources_from_dir(spark, data_dir("sf0.01"))
    plan = executed(extract_orders(src.orders, src.customers, src.products, [dt.date(2025, 8, 1)]))
    scan = next(line for line in plan.splitlines() if "shop_orders" in line and "FileScan" in line)
    assert "GreaterThanOrEqual(order_date" in scan and "LessThan(order_date" in scan
    assert "loaded_at" not in scan.split("ReadSchema")[1]


def test_latest_version_is_limited_before_the_shuffle(spark):
    plan = executed(orders.run_daily_revenue(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SinglePartition" not in plan


def test_global_order_uses_no_window_over_rows(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/shop_orders.parquet")
    plan = executed(ordinals(df, ["order_date", "order_id", "loaded_at"], ranges=4))
    # The only window runs over one row per range (prefix sums of range sizes),
    # and the only single-partition exchange carries those per-range counts.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_part" in line and "_size" in line for line in windows)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1]


def test_moving_sum_full_has_no_window_over_rows(spark):
    plan = executed(explore.run_moving_sum_full(spark, data_dir("sf0.01")))
    assert all("_part" in line for line in plan.splitlines() if "Window [" in line)


def test_moving_sum_shuffles_no_row_after_the_range_shuffle(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/store_daily.parquet")
    plan = executed(trailing_sum(df, ["date", "entry_id"], F.col("units"), "ma", 3, ranges=4))
    # below the join, the rows' side (the first) has no exchange before the broadcast side begins
    rows_side = plan.split("BroadcastHashJoin", 1)[1].split("BroadcastExchange", 1)[0]
    assert "MapInArrow" in plan and "ExistingRDD" in rows_side and "Exchange" not in rows_side


def test_many_ranges_stay_cheap(spark):
    import time

    df = spark.read.parquet(f"{data_dir('sf0.01')}/shop_orders.parquet")
    start = time.time()
    got = ordinals(df, ["order_date", "order_id", "loaded_at"], ranges=1024).agg(F.max("ordinal"), F.count("*")).first()
    assert tuple(got) == (df.count(), df.count())
    assert time.time() - start < 120


def test_health_check_reads_only_its_day(spark):
    lake = L.full_lake(spark, data_dir("sf0.001"))
    plan = executed(day_health(read_fact(spark, lake), dt.date(2025, 8, 1)))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(order_date" in scan and "2025-08-01" in scan


def test_building_a_report_starts_no_job(spark):
    spark.sparkContext.setJobGroup("building", "no rows are read")
    try:
        orders.run_daily_revenue_by_category(spark, data_dir("sf0.001"))
        started = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # reading the tables' schemas takes a job for each of them
    assert len(started) <= 3
