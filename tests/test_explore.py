import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeworks.operators.ordered import trailing_sum
from lakeworks.operators.roles import Roles, detect_roles
from lakeworks.plans import explore as e

from conftest import assert_same_rows, data_dir

CHECKS = {
    "table_profile": e.TABLE_PROFILE_SQL,
    "detect_column_roles": e.DETECT_COLUMN_ROLES_SQL,
    "preview_rows": e.PREVIEW_ROWS_SQL,
    "value_counts": e.VALUE_COUNTS_SQL,
    "top_days_by_metric": e.TOP_DAYS_BY_METRIC_SQL,
    "top_days_csv": e.TOP_DAYS_BY_METRIC_SQL,
    "explore_table": e.TOP_DAYS_BY_METRIC_SQL,
    "moving_sum_head": e.MOVING_SUM_HEAD_SQL,
    "moving_sum_full": e.MOVING_SUM_FULL_SQL,
}
ORDERED = {"preview_rows", "top_days_by_metric", "moving_sum_head"}

# The demo table of the exploration walkthrough: seven days of sales.
DEMO = [(1, 10), (2, 20), (3, 15), (4, 25), (5, 30), (6, 18), (7, 22)]


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_exploration_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(e, f"run_{name}")(spark, folder), CHECKS[name], folder, ordered=name in ORDERED)


def test_roles_follow_candidate_order_not_column_order():
    assert detect_roles(["revenue", "SALES", "date", "DAY"]) == Roles("day", "sales", "date")
    assert detect_roles(["dt", "amount"]) == Roles("dt", "amount", "dt")
    assert detect_roles(["x", "y"]) == Roles(None, None, None)
    assert detect_roles(["date"]) == Roles("date", None, "date")


def test_demo_table_top_days_and_moving_sum(spark):
    demo = spark.createDataFrame(DEMO, "day bigint, sales bigint")
    top = e.top_by_metric(demo).collect()
    assert [r.day_key for r in top] == [5, 4, 7, 2, 6, 3, 1]
    moving = e.moving_sum(demo, ties=()).collect()
    assert [r.metric_ma3 for r in moving] == [10.0, 30.0, 45.0, 60.0, 70.0, 73.0, 70.0]


def test_missing_role_skips_without_error(spark, tmp_path):
    # Made-up table with a day column but no metric column.
    table = spark.createDataFrame([(1, "x"), (2, "y")], "day bigint, label string")
    assert e.top_by_metric(table) is None
    assert e.moving_sum(table) is None
    result = e.explore(table, str(tmp_path / "export"))
    assert result.top is None and result.moving_head is None and result.row_count == 2


def test_profile_lowercases_names(spark):
    table = spark.createDataFrame([(1, 2.0)], "DAY bigint, Revenue double")
    row = e.table_profile(table).first()
    assert list(row.column_names) == ["day", "revenue"]
    assert (row.key_column, row.metric_column, row.order_column) == ("day", "revenue", "day")


@pytest.mark.parametrize("ranges", [1, 3, 7])
def test_moving_sum_same_for_any_range_count(spark, ranges):
    rng = random.Random(ranges)
    rows = []
    ids = list(range(400))
    rng.shuffle(ids)
    for i in ids:
        day = None if rng.random() < 0.05 else dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(6))
        sales = None if rng.random() < 0.1 else round(rng.uniform(-5, 50), 2)
        rows.append((i, day, sales))
    df = spark.createDataFrame(rows, "entry_id bigint, date date, sales double").repartition(5)
    got = (trailing_sum(df, ["date", "entry_id"], F.col("sales").cast("decimal(38,10)"), "ma", 3, ranges=ranges)
           .select("entry_id", "date", "sales", F.col("ma").cast("double").alias("ma")).toPandas())
    pdf = pd.DataFrame(rows, columns=["entry_id", "date", "sales"])
    pdf["nulls"] = pdf["date"].isna()
    pdf = pdf.sort_values(["nulls", "date", "entry_id", "sales"], na_position="last").reset_index(drop=True)
    want = pdf["sales"].rolling(3, min_periods=1).sum()
    counts = pdf["sales"].notna().astype(int).rolling(3, min_periods=1).sum()
    pdf["ma"] = want.where(counts > 0)

    def key(frame):
        return sorted((r.entry_id, str(r.date), None if pd.isna(r.sales) else r.sales,
                       None if pd.isna(r.ma) else round(r.ma, 6)) for r in frame.itertuples())

    assert key(got) == key(pdf)


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_moving_sum_reaches_over_ranges_shorter_than_its_frame(spark, ranges):
    values = [None if i % 11 in (3, 4) else i * i for i in range(50)]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v int")
    got = trailing_sum(df, ["i"], F.col("v"), "total", 9, ranges=ranges).collect()
    assert sorted(tuple(r) for r in got) == [
        (i, v, sum(x or 0 for x in values[max(0, i - 8):i + 1])) for i, v in enumerate(values)]


def test_moving_sum_of_one_row_of_nulls_and_of_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, 2.5), (3, None)], "i int, v double")
    assert [r.s for r in trailing_sum(df, ["i"], F.col("v"), "s", 1, ranges=2).orderBy("i").collect()] == [None, 2.5, None]
    assert [r.s for r in trailing_sum(df, ["i"], F.col("v"), "s", 2, ranges=2).orderBy("i").collect()] == [None, 2.5, 2.5]
    assert trailing_sum(df.where("i > 9"), ["i"], F.col("v"), "s").count() == 0
