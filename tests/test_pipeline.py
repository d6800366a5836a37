import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import order_lake as L
from lakeworks.plans.bronze import bronze_partition_counts, load_bronze_days, loaded_days, read_bronze, read_bronze_day
from lakeworks.plans.daily import day_drift, PipelineFailed, Sources, backfill, reload_changed_days, run_daily
from lakeworks.plans.extract import extract_orders, extract_days, read_raw_day, write_csv
from lakeworks.plans.lake import RAW_ORDERS_SCHEMA, Lake
from lakeworks.plans.silver import HealthCheckFailed, build_silver, check_day, day_health, read_fact, read_silver
from lakeworks.sources import storage

from conftest import assert_same_rows, data_dir, duck, rows_of

DAY = dt.date(2025, 8, 1)
ORDER_TYPES = ("order_id bigint, order_date timestamp_ntz, customer_id bigint, product_id bigint, qty bigint, "
               "unit_price double, order_total double, status string, loaded_at timestamp_ntz")


def shop(spark, scale="sf0.001"):
    return L.sources_from_dir(spark, data_dir(scale))


def made_up_shop(spark):
    # Made-up shop rows with awkward text: commas, quotes, line breaks, outer spaces, NA and non-ASCII.
    orders = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 8, 1, 0, 0, 0), 10, 100, 2, 1.5, 3.0, "paid", dt.datetime(2025, 8, 1, 1)),
            (2, dt.datetime(2025, 8, 1, 23, 59, 59, 999999), 11, 100, 1, 1.5, 1.5, " PAID ", dt.datetime(2025, 8, 2)),
            (2, dt.datetime(2025, 8, 1, 23, 59, 59, 999999), 11, 100, 1, 1.5, 1.5, " PAID ", dt.datetime(2025, 8, 2)),
            (3, dt.datetime(2025, 8, 2, 0, 0, 0), 10, 100, 1, 1.5, 1.5, "paid", dt.datetime(2025, 8, 2)),
            (4, dt.datetime(2025, 8, 1, 12), None, 100, 1, 1.5, 1.5, "paid", dt.datetime(2025, 8, 2)),
            (5, dt.datetime(2025, 8, 1, 12), 99, 100, 1, 1.5, 1.5, "paid", dt.datetime(2025, 8, 2)),
            (6, None, 10, 100, 1, 1.5, 1.5, "paid", dt.datetime(2025, 8, 2)),
        ],
        ORDER_TYPES,
    )
    customers = spark.createDataFrame(
        [(10, 'Doe, "Jane"', "  jane@x.io "), (11, "Line\nBreak NA", None)], "customer_id bigint, name string, email string")
    products = spark.createDataFrame([(100, "Mug ☕", "NA", 1.5, True)],
                                     "product_id bigint, product_name string, category string, price double, active boolean")
    return Sources(orders, customers, products)


def test_extract_day_matches_sql(spark, tmp_path):
    folder = data_dir("odd")
    lake = Lake(str(tmp_path))
    src = L.sources_from_dir(spark, folder)
    rows = extract_days(spark, src.orders, src.customers, src.products, lake, [DAY])
    got = read_raw_day(spark, lake, DAY)
    assert_same_rows(got, L.EXTRACT_ORDERS_DAY_SQL, folder)
    assert rows[DAY] == got.count()


def test_raw_csv_round_trip_keeps_text(spark, tmp_path):
    lake = Lake(str(tmp_path))
    src = made_up_shop(spark)
    rows = extract_days(spark, src.orders, src.customers, src.products, lake, [DAY])
    assert rows[DAY] == 3
    got = sorted((r.order_id, r.customer_name, r.customer_email, r.product_name, r.category, r.status)
                 for r in read_raw_day(spark, lake, DAY).collect())
    assert got == [
        (1, 'Doe, "Jane"', "  jane@x.io ", "Mug ☕", "NA", "paid"),
        (2, "Line\nBreak NA", None, "Mug ☕", "NA", " PAID "),
        (2, "Line\nBreak NA", None, "Mug ☕", "NA", " PAID "),
    ]


def test_empty_day_lands_header_only(spark, tmp_path):
    lake = Lake(str(tmp_path))
    src = shop(spark)
    outage = dt.date(2025, 7, 14)
    assert extract_days(spark, src.orders, src.customers, src.products, lake, [outage]) == {outage: 0}
    files = [n for n in storage.list_names(lake.raw_day(outage)) if n.endswith(".csv")]
    assert len(files) == 1
    text = storage.read_bytes(storage.join(lake.raw_day(outage), files[0])).decode()
    assert text == ",".join(f.name for f in RAW_ORDERS_SCHEMA.fields) + "\n"


@pytest.mark.parametrize("bad", ["2025-8-1", "2025-02-30", "yesterday", "2025-08-01; DROP TABLE x", None])
def test_malformed_day_rejected_before_write(spark, tmp_path, bad):
    lake = Lake(str(tmp_path / "lake"))
    src = shop(spark)
    with pytest.raises(ValueError):
        extract_days(spark, src.orders, src.customers, src.products, lake, [bad])
    assert not storage.exists(lake.root)


def test_bronze_reload_replaces_only_that_day(spark, tmp_path):
    lake = Lake(str(tmp_path))
    src = shop(spark, "sf0.01")
    days = [dt.date(2025, 7, 30), DAY, dt.date(2025, 8, 2)]
    extract_days(spark, src.orders, src.customers, src.products, lake, days)
    load_bronze_days(spark, lake, days)
    before = {d: sorted(map(tuple, read_bronze_day(spark, lake, d).collect())) for d in days}
    assert all(before.values())
    # Re-land the middle day with fewer rows, then with none.
    for keep in ("paid", None):
        raw = read_raw_day(spark, lake, DAY)
        raw = raw.where(F.col("status") == keep) if keep else raw.limit(0)
        staged = str(tmp_path / f"staged-{keep}")
        raw.write.parquet(staged)
        expected = spark.read.parquet(staged).count()
        write_csv(spark.read.parquet(staged).coalesce(1), lake.raw_day(DAY))
        load_bronze_days(spark, lake, [DAY])
        mid = read_bronze_day(spark, lake, DAY)
        assert mid.count() == expected
        for d in (days[0], days[2]):
            assert sorted(map(tuple, read_bronze_day(spark, lake, d).collect())) == before[d]
    assert loaded_days(lake) == set(days)
    counts = {(r.year, r.month, r.day): r.rows for r in bronze_partition_counts(spark, lake).collect()}
    assert counts[(2025, 8, 1)] == 0


def test_malformed_raw_row_fails_before_anything_is_written(spark, tmp_path):
    lake = Lake(str(tmp_path))
    src = shop(spark)
    extract_days(spark, src.orders, src.customers, src.products, lake, [DAY])
    load_bronze_days(spark, lake, [DAY])
    before = sorted(map(tuple, read_bronze_day(spark, lake, DAY).collect()))
    part = [n for n in storage.list_names(lake.raw_day(DAY)) if n.endswith(".csv")][0]
    path = storage.join(lake.raw_day(DAY), part)
    text = storage.read_bytes(path).decode()
    # A made-up broken row: a text value where a number belongs.
    storage.write_bytes_atomic(path, (text + "not-a-number,2025-08-01,1,a,b,1,p,c,1,1.0,1.0,paid\n").encode())
    with pytest.raises(Exception):
        load_bronze_days(spark, lake, [DAY])
    assert sorted(map(tuple, read_bronze_day(spark, lake, DAY).collect())) == before


def test_partition_folders_are_zero_padded(spark, tmp_path):
    lake = Lake(str(tmp_path))
    src = shop(spark)
    day = dt.date(2025, 6, 3)
    extract_days(spark, src.orders, src.customers, src.products, lake, [day])
    load_bronze_days(spark, lake, [day])
    assert os.path.isdir(os.path.join(lake.bronze_orders, "year=2025", "month=06", "day=03"))
    row = read_bronze_day(spark, lake, day).select("year", "month", "day").first()
    assert (row.year, row.month, row.day) == (2025, 6, 3)
    assert dict(read_bronze(spark, lake).dtypes)["month"] == "int"


def test_run_daily_twice_changes_nothing(spark, tmp_path):
    lake = Lake(str(tmp_path))
    src = shop(spark)
    first = run_daily(spark, src, lake, DAY).collect()
    n = first[0].rows
    assert [(r.step, r.rows) for r in first] == [("extract", n), ("bronze", n), ("silver", n), ("health", n)]
    again = run_daily(spark, src, lake, DAY).collect()
    assert again == first
    assert read_fact(spark, lake).count() == n


def test_empty_day_runs_every_step_then_fails(spark, tmp_path):
    lake = Lake(str(tmp_path))
    with pytest.raises(PipelineFailed) as failure:
        run_daily(spark, shop(spark), lake, dt.date(2025, 7, 14))
    assert [(r.step, r.rows) for r in failure.value.report.collect()] == [
        ("extract", 0), ("bronze", 0), ("silver", 0), ("health", 0)]
    assert "FAIL: no rows for 2025-07-14" in str(failure.value)


def test_health_gate(spark, tmp_path):
    lake = Lake(str(tmp_path))
    run_daily(spark, shop(spark), lake, DAY)
    fact = read_fact(spark, lake)
    ok = day_health(fact, DAY).first()
    assert ok.status == "OK" and ok.message == f"OK: {ok.rows} rows for 2025-08-01"
    with pytest.raises(HealthCheckFailed, match="FAIL: no rows for 2024-01-01"):
        check_day(fact, "2024-01-01")


def test_backfill_resumes_without_redoing_days(spark, tmp_path):
    folder = data_dir("sf0.001")
    lake = Lake(str(tmp_path))
    src = L.sources_from_dir(spark, folder)
    start, end = dt.date(2025, 7, 10), dt.date(2025, 7, 20)
    # A first run that stops after part of the range.
    with pytest.raises(PipelineFailed):
        backfill(spark, src, lake, start, dt.date(2025, 7, 14))
    stamps = {d: os.stat(lake.bronze_day(d)).st_mtime_ns for d in loaded_days(lake)}
    with pytest.raises(PipelineFailed) as failure:
        backfill(spark, src, lake, start, end)
    assert "2025-07-14" in str(failure.value)
    for d, stamp in stamps.items():
        assert os.stat(lake.bronze_day(d)).st_mtime_ns == stamp
    report = {r.run_day: (r.extract_rows, r.fact_rows, r.status) for r in failure.value.report.collect()}
    fresh = Lake(str(tmp_path / "fresh"))
    with pytest.raises(PipelineFailed) as straight:
        backfill(spark, src, fresh, start, end)
    assert report == {r.run_day: (r.extract_rows, r.fact_rows, r.status) for r in straight.value.report.collect()}
    assert rows_of(read_bronze(spark, lake).toPandas()) == rows_of(read_bronze(spark, fresh).toPandas())


def test_full_lake_tables_match_sql(spark):
    folder = data_dir("sf0.001")
    lake = L.full_lake(spark, folder)
    assert_same_rows(read_bronze(spark, lake), L.BRONZE_ORDERS_SQL, folder)
    assert_same_rows(read_silver(spark, lake, "dim_customer"), L.DIM_CUSTOMER_SQL, folder)
    assert_same_rows(read_silver(spark, lake, "dim_product"), L.DIM_PRODUCT_SQL, folder)
    assert_same_rows(read_silver(spark, lake, "fact_orders"), L.FACT_ORDERS_SQL, folder)
    assert_same_rows(bronze_partition_counts(spark, lake), L.BRONZE_PARTITION_COUNTS_SQL, folder)
    # Silver built twice is the same.
    before = rows_of(read_silver(spark, lake, "dim_customer").toPandas())
    build_silver(spark, lake)
    assert rows_of(read_silver(spark, lake, "dim_customer").toPandas()) == before
    fact_keys = read_silver(spark, lake, "fact_orders").select("customer_id").distinct()
    assert fact_keys.join(read_silver(spark, lake, "dim_customer"), "customer_id", "left_anti").count() == 0


def test_reload_changed_days_equals_full_backfill(spark, tmp_path):
    folder = data_dir("sf0.001")
    src = L.sources_from_dir(spark, folder)
    since = dt.datetime(2025, 8, 20)
    lake = Lake(str(tmp_path))
    snapshot = Sources(src.orders.where(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz")), src.customers, src.products)
    with pytest.raises(PipelineFailed):
        backfill(spark, snapshot, lake, L.SPAN_START, L.SPAN_END)
    untouched = dt.date(2025, 6, 2)
    stamp = os.stat(lake.bronze_day(untouched)).st_mtime_ns
    days = reload_changed_days(spark, src, lake, since)
    assert untouched not in days and days
    assert os.stat(lake.bronze_day(untouched)).st_mtime_ns == stamp
    assert_same_rows(read_bronze(spark, lake), L.BRONZE_ORDERS_SQL, folder)


def test_catalog_extract_replaces_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    src = L.sources_from_dir(spark, folder)
    first = L.save_sources_to_catalog(spark, src, str(tmp_path / "a"))
    second = L.save_sources_to_catalog(spark, src, str(tmp_path / "b"))
    assert first.orders.count() == second.orders.count() == duck(folder).execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    lake = Lake(str(tmp_path / "lake"))
    extract_days(spark, second.orders, second.customers, second.products, lake, [DAY])
    assert_same_rows(read_raw_day(spark, lake, DAY), L.EXTRACT_ORDERS_DAY_SQL, folder)


def test_day_drift_counts_only_rows_an_extract_gives(spark):
    src = made_up_shop(spark)
    now = extract_orders(src.orders, src.customers, src.products, L.days_between(L.SPAN_START, L.SPAN_END))
    assert now.count() and not day_drift(src, now).where("drift <> 0 OR bronze_rows <> source_rows").count()
    gone = {r.order_day: (r.bronze_rows, r.drift) for r in day_drift(src, now.limit(0)).collect()}
    assert gone == {r.order_date: (0, r["count"]) for r in now.groupBy("order_date").count().collect()}
