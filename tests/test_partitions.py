import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.ordered import ordinals
from lakeworks.plans import partitions as p
from lakeworks.plans.convert import csv_to_parquet
from lakeworks.sources import storage
from lakeworks.sources.tables import read_table

from conftest import assert_same_rows, data_dir

CHECKS = {
    "write_by_date": p.WRITE_BY_DATE_SQL,
    "partition_counts": p.PARTITION_COUNTS_SQL,
    "recursive_parquet_scan": p.RECURSIVE_PARQUET_SCAN_SQL,
    "ensure_date_column": p.ENSURE_DATE_COLUMN_SQL,
    "gap_free_ordinals": p.GAP_FREE_ORDINALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_dataset_jobs_match_sql(spark, name):
    folder = data_dir("odd")
    assert_same_rows(getattr(p, f"run_{name}")(spark, folder), CHECKS[name], folder, ordered=name == "partition_counts")


def test_write_by_date_replaces_dataset_and_quarantines(spark, tmp_path):
    df = read_table(spark, data_dir("odd"), "store_daily")
    root, quarantine = str(tmp_path / "ds"), str(tmp_path / "q")
    first = p.write_by_date(df, root, quarantine)
    assert first["quarantined"] == df.where(F.col("date").isNull()).count() > 0
    assert os.path.isdir(tmp_path / "ds" / "year=2025" / "month=06" / "day=02")
    p.write_by_date(df, root, quarantine)
    assert p.read_dataset(spark, root).count() == df.where(F.col("date").isNotNull()).count()
    assert dict(p.read_dataset(spark, root).dtypes)["day"] == "int"


def test_existing_day_column_is_overwritten(spark, tmp_path):
    # Made-up table whose own 'day' column disagrees with its date.
    df = spark.createDataFrame([(1, dt.date(2024, 3, 9), 99)], "id bigint, date date, day bigint")
    p.write_by_date(df, str(tmp_path / "ds"), str(tmp_path / "q"))
    row = p.read_dataset(spark, str(tmp_path / "ds")).first()
    assert (row.year, row.month, row.day) == (2024, 3, 9)


def test_file_inventory_lists_one_partition_per_date(spark, tmp_path):
    df = read_table(spark, data_dir("odd"), "store_daily")
    root = str(tmp_path / "ds")
    p.write_by_date(df, root, str(tmp_path / "q"))
    inv = p.file_inventory(spark, root)
    parts = {r.partition for r in inv.select("partition").distinct().collect()}
    dates = {d for (d,) in df.where(F.col("date").isNotNull()).select("date").distinct().collect()}
    assert parts == {f"year={d.year:04d}/month={d.month:02d}/day={d.day:02d}" for d in dates}
    assert inv.where(F.col("bytes") <= 0).count() == 0
    assert inv.where(F.col("file_name").startswith("_") | F.col("file_name").startswith(".")).count() == 0


def test_recursive_scan_ignores_other_files_and_folder_columns(spark, tmp_path):
    df = read_table(spark, data_dir("odd"), "store_daily")
    root = str(tmp_path / "ds")
    p.write_by_date(df, root, str(tmp_path / "q"))
    storage.write_bytes_atomic(os.path.join(root, "year=2025", "notes.txt"), b"not parquet")
    got = p.recursive_parquet_scan(spark, root)
    assert got.columns == df.columns
    assert got.count() == df.where(F.col("date").isNotNull()).count()


def test_ensure_date_casts_text_and_rejects_nulls(spark):
    text = spark.createDataFrame([(1, "2024-02-29")], "id bigint, date string")
    row = p.ensure_date_column(text, ["id"]).first()
    assert (row.date, row.year, row.month, row.day) == (dt.date(2024, 2, 29), 2024, 2, 29)
    nulls = spark.createDataFrame([(1, None)], "id bigint, date string")
    with pytest.raises(Exception, match="null value in date column"):
        p.ensure_date_column(nulls, ["id"]).collect()


@pytest.mark.parametrize("ranges", [1, 4, 9])
def test_ordinals_gap_free_for_any_range_count(spark, ranges):
    rng = random.Random(ranges)
    rows = [(rng.choice([None, 1, 2, 3]), rng.randrange(50), f"r{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k int, j bigint, label string").repartition(7)
    got = ordinals(df, ["k", "j", "label"], ranges=ranges).orderBy("ordinal").collect()
    assert [r.ordinal for r in got] == list(range(1, len(rows) + 1))
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    assert [(r.k, r.j, r.label) for r in got] == want


def test_csv_conversion_infers_like_a_dataframe_reader(spark, tmp_path):
    src = tmp_path / "in.csv"
    # Made-up CSV with whole numbers, decimals, dates, text and empty fields.
    src.write_text('id,price,day,name,blank\n1,2.5,2024-01-01,"a, b",\n2,,2024-01-02,NA,\n-3,1e3,2024-01-03,x,\n')
    rows = csv_to_parquet(spark, str(src), str(tmp_path / "out"))
    assert rows == 3
    out = spark.read.parquet(str(tmp_path / "out"))
    assert dict(out.dtypes) == {"id": "bigint", "price": "double", "day": "string", "name": "string", "blank": "double"}
    assert sorted(out.collect())[0].name == "x"
    fallback = spark.createDataFrame([(1, 10)], "day bigint, sales bigint")
    assert csv_to_parquet(spark, str(tmp_path / "missing.csv"), str(tmp_path / "out2"), fallback) == 1
