"""Order history, compaction and erasure, over made-up orders."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeworks.operators import rewrite as R
from lakeworks.operators.dedup import latest_per_key
from lakeworks.plans import compact as C
from lakeworks.plans import order_lake as L
from lakeworks.plans import silver
from lakeworks.plans.bronze import load_bronze_days, read_bronze
from lakeworks.plans.erase import erase_customers
from lakeworks.plans.extract import extract_days, landed_days, read_raw_day, write_csv
from lakeworks.plans.history import ORDER_VERSION_HISTORY_SQL, as_of, run_order_version_history, version_history
from lakeworks.plans.lake import SILVER_TABLES, Lake
from lakeworks.plans.silver import build_silver, read_silver
from lakeworks.sources.tables import read_shop, read_table

from conftest import assert_same_rows, data_dir, rows_of

T = dt.datetime(2025, 8, 1)
HOUR = dt.timedelta(hours=1)


def test_history_periods(spark):
    feed = spark.createDataFrame(
        [(1, "paid", 5.0, T), (1, "paid", 5.0, T), (1, "paid", 5.0, T + HOUR), (1, "PAID", 5.0, T + 2 * HOUR), (1, "paid", 5.0, T + 3 * HOUR),
         (2, None, None, T), (2, None, None, T + HOUR), (2, None, 1.0, T + 2 * HOUR)],
        "order_id long, status string, order_total double, loaded_at timestamp_ntz")
    got = sorted(map(tuple, version_history(feed).collect()), key=lambda r: (r[0], r[3]))
    assert got == [
        (1, "paid", 5.0, T, T + 2 * HOUR, False), (1, "PAID", 5.0, T + 2 * HOUR, T + 3 * HOUR, False), (1, "paid", 5.0, T + 3 * HOUR, None, True),
        (2, None, None, T, T + 2 * HOUR, False), (2, None, 1.0, T + 2 * HOUR, None, True)]


def test_history_shows_every_past_moment(spark):
    folder = data_dir("odd")
    history = run_order_version_history(spark, folder)
    assert_same_rows(history, ORDER_VERSION_HISTORY_SQL, folder)
    orders = read_table(spark, folder, "shop_orders")
    for moment in (dt.datetime(2025, 7, 1), dt.datetime(2025, 8, 15, 12), dt.datetime(2030, 1, 1)):
        then = latest_per_key(orders.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")), "order_id", "loaded_at").drop("loaded_at")
        assert rows_of(as_of(history, moment).select(then.columns).toPandas()) == rows_of(then.toPandas())


def files(root):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def small_files(spark, tmp_path):
    dataset = str(tmp_path / "dataset")
    rows = spark.range(0, 600).select("id", (F.col("id") % 3).alias("v"), F.concat(F.lit("0"), F.col("id") % 4).alias("month"))
    rows = rows.union(rows.where("id < 9"))
    for i in range(3):
        rows.where(F.col("v") == i).repartition(2).write.mode("append").partitionBy("month").parquet(dataset)
    rows.where("id = 1").coalesce(1).write.mode("append").partitionBy("month", ).parquet(dataset)
    spark.createDataFrame([(1, 1, "09")], "id long, v long, month string").coalesce(1).write.mode("append").partitionBy("month").parquet(dataset)
    return dataset


def test_compaction_keeps_rows_and_settles(spark, tmp_path):
    dataset = small_files(spark, tmp_path)
    before, lone = rows_of(spark.read.parquet(dataset).toPandas()), [f for f in files(dataset) if "month=09" in f]
    stamp = files(dataset)[lone[0]]
    report = {r.partition: (r.files_before, r.files_after) for r in C.compact(spark, dataset).collect()}
    assert report["month=09"] == (1, 1) and files(dataset)[lone[0]] == stamp
    assert all(after == 1 and n > 1 for p, (n, after) in report.items() if p != "month=09")
    assert rows_of(spark.read.parquet(dataset).toPandas()) == before
    settled = files(dataset)
    assert {r.files_before for r in C.compact(spark, dataset).collect()} == {1} and files(dataset) == settled


def test_compaction_sizes_files(spark, tmp_path):
    dataset = small_files(spark, tmp_path)
    before = rows_of(spark.read.parquet(dataset).toPandas())
    size = sum(os.path.getsize(f) for f in files(dataset) if "month=00" in f)
    report = {r.partition: r.files_after for r in C.compact(spark, dataset, size // 2 + 1).collect()}
    assert 1 <= report["month=00"] <= 2 and rows_of(spark.read.parquet(dataset).toPandas()) == before


@pytest.mark.parametrize("lost", [False, True])
def test_stopped_compaction_is_finished_by_the_next(spark, tmp_path, monkeypatch, lost):
    dataset = small_files(spark, tmp_path)
    before = rows_of(spark.read.parquet(dataset).toPandas())

    def stop(rows, *_):
        if lost:  # as if the stop came between an old partition's end and the new one's arrival
            os.rename(os.path.join(dataset, "month=00"), str(tmp_path / "gone"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(C, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            C.compact(spark, dataset)
    C.compact(spark, dataset)
    assert rows_of(spark.read.parquet(dataset).toPandas()) == before
    assert len(files(os.path.join(dataset, "month=00"))) == 1


def test_erasure_reaches_every_layer_and_no_other_customer(spark, tmp_path, monkeypatch):
    orders, customers, products = read_shop(spark, data_dir("sf0.001"))
    lake, days = Lake(str(tmp_path / "lake")), L.days_between(dt.date(2025, 7, 12), dt.date(2025, 7, 20))
    name = "Made-Up Name, erased"
    customers = customers.withColumn("name", F.when(F.col("customer_id").isin(1000, 1001), name).otherwise(F.col("name")))
    for _ in range(2):  # days that are loaded twice leave no older copy
        extract_days(spark, orders, customers, products, lake, days)
        load_bronze_days(spark, lake, days)
    build_silver(spark, lake)
    before = read_bronze(spark, lake).toPandas()
    ids = [1000, 1001, 999_999_999]

    def stop(*_):
        raise RuntimeError("stopped")

    from lakeworks.plans import erase
    with monkeypatch.context() as m:
        m.setattr(erase, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erase_customers(spark, lake, ids)
    erase_customers(spark, lake, ids)
    held = before["customer_id"].isin(ids)
    assert held.any() and not held.all()
    want = before.copy()
    want.loc[held, ["customer_name", "customer_email"]] = None
    assert rows_of(read_bronze(spark, lake).toPandas()) == rows_of(want)
    assert landed_days(lake) == days
    gone = read_silver(spark, lake, "dim_customer").where(F.col("customer_id").isin(ids))
    assert {(r.customer_name, r.customer_email) for r in gone.collect()} == {(None, None)}
    for folder, _, names in os.walk(tmp_path):
        for n in names:
            with open(os.path.join(folder, n), "rb") as f:
                assert name.encode() not in f.read(), n
    again = {r.layer: r.rows for r in erase_customers(spark, lake, ids).collect()}
    assert again == {"raw": 0, "bronze": 0, "dim_customer": 0}
    load_bronze_days(spark, lake, days)  # bronze loaded again from raw stays erased
    assert rows_of(read_bronze(spark, lake).toPandas()) == rows_of(want)


def silver_of(spark, lake):
    return {t: rows_of(read_silver(spark, lake, t).toPandas()) for t in SILVER_TABLES}


@pytest.mark.parametrize("step", [None, "save_table", "_put_days"])
def test_silver_of_changed_days_equals_a_full_build(spark, tmp_path, monkeypatch, step):
    orders, customers, products = read_shop(spark, data_dir("sf0.001"))
    lake, days = Lake(str(tmp_path / "lake")), L.days_between(dt.date(2025, 7, 26), dt.date(2025, 8, 2))
    extract_days(spark, orders, customers.withColumn("name", F.lit("0")), products, lake, days)
    load_bronze_days(spark, lake, days)
    build_silver(spark, lake)
    extract_days(spark, orders.where("order_date < '2025-07-29' OR order_date >= '2025-07-30'"), customers, products, lake, days)
    changed = [dt.date(2025, 7, 29), dt.date(2025, 8, 1)]
    load_bronze_days(spark, lake, changed)
    unread = next(n for n in os.listdir(lake.bronze_day(days[1])) if n.endswith(".parquet"))
    os.rename(os.path.join(lake.bronze_day(days[1]), unread), str(tmp_path / "put-by"))  # unchanged days aren't read:
    with open(os.path.join(lake.bronze_day(days[1]), unread), "wb") as f:
        f.write(b"not a Parquet file")
    if step:
        def stop(*_):
            raise RuntimeError("stopped")

        with monkeypatch.context() as m:
            m.setattr(silver, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                build_silver(spark, lake)
    counts = build_silver(spark, lake)
    os.replace(str(tmp_path / "put-by"), os.path.join(lake.bronze_day(days[1]), unread))
    got = silver_of(spark, lake)
    assert counts == {t: len(rows) for t, rows in got.items()}
    assert build_silver(spark, lake) == counts and silver_of(spark, lake) == got
    os.remove(os.path.join(lake.state, "silver.json"))
    build_silver(spark, lake)
    assert silver_of(spark, lake) == got
    assert spark.table("fact_orders").count() == counts["fact_orders"]


def test_silver_with_rows_dated_otherwise_than_their_day(spark, tmp_path):
    orders, customers, products = read_shop(spark, data_dir("sf0.001"))
    lake, days = Lake(str(tmp_path / "lake")), L.days_between(dt.date(2025, 7, 30), dt.date(2025, 8, 1))
    extract_days(spark, orders, customers, products, lake, days)
    astray = str(tmp_path / "astray")
    read_raw_day(spark, lake, days[1]).withColumn("order_date", F.lit(days[0])).write.parquet(astray)
    for again in (False, True):  # first astray from the start, then loaded with the right dates
        if not again:
            write_csv(spark.read.parquet(astray), lake.raw_day(days[1]))
        else:
            extract_days(spark, orders, customers, products, lake, [days[1]])
        load_bronze_days(spark, lake, days if not again else [days[1]])
        build_silver(spark, lake)
        fact = read_silver(spark, lake, "fact_orders")
        assert rows_of(fact.toPandas()) == rows_of(read_bronze(spark, lake).select(fact.columns).toPandas())


def test_days_are_written_as_they_lie(spark, tmp_path, monkeypatch):
    """From raw files on, rows are not moved between tasks, and a day that is there already is written as CSV once."""
    from lakeworks.plans import bronze, extract

    plans, csv = [], []

    def noting(module, name):
        write = getattr(module, name)

        def note(rows, *rest):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return write(rows, *rest)

        monkeypatch.setattr(module, name, note)

    noting(bronze, "overwrite_partitions")
    noting(silver, "_put_days")
    write_files = extract.write_csv
    monkeypatch.setattr(extract, "write_csv", lambda df, path, *by: (csv.append(path), write_files(df, path, *by)))
    orders, customers, products = read_shop(spark, data_dir("sf0.001"))
    lake, days = Lake(str(tmp_path / "lake")), L.days_between(dt.date(2025, 7, 30), dt.date(2025, 8, 1))
    first = extract_days(spark, orders, customers, products, lake, days[:2])
    csv.clear()
    assert extract_days(spark, orders, customers, products, lake, days[:2]) == first and all(first.values())
    assert sorted(csv) == [lake.raw_day(d) for d in days[:2]]
    extract_days(spark, orders, customers, products, lake, days)
    load_bronze_days(spark, lake, days)
    build_silver(spark, lake)
    load_bronze_days(spark, lake, days[:1])
    build_silver(spark, lake)
    assert len(plans) == 2 + 2 + 3 and not any("Exchange" in p for p in plans)


def test_tables_of_the_lake_are_compressed_well(spark, tmp_path):
    lake, days = Lake(str(tmp_path / "lake")), [dt.date(2025, 7, 30), dt.date(2025, 7, 31)]
    extract_days(spark, *read_shop(spark, data_dir("sf0.001")), lake, days)
    for loaded in (days, days[:1]):  # built whole, then for a changed day
        load_bronze_days(spark, lake, loaded)
        build_silver(spark, lake)
        files = [*Path(lake.bronze_orders).rglob("*.parquet"), *Path(lake.silver).rglob("*.parquet")]
        footers = [pq.read_metadata(f) for f in files]
        codecs = {m.row_group(i).column(0).compression for m in footers for i in range(m.num_row_groups)}
        assert codecs == {"ZSTD"}
