"""Schema-adaptive exploration of any table.

Profile a table, find its key, metric and order columns by name, rank keys by
their summed metric, and compute a trailing three-row moving sum in time
order.  When a role is missing the dependent steps are skipped without error.

Sums may be accumulated exactly in ``decimal(38, exact_scale)`` and returned
as doubles; with ``exact_scale=None`` they are plain double sums, whose last
bits can depend on how the rows are split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.ordered import trailing_sum
from lakeworks.operators.roles import Roles, actual_name, detect_roles
from lakeworks.session import fresh_folder
from lakeworks.sources.tables import SOURCE_TABLES, read_table

# Scale of exact accumulation used by the jobs below (ten decimals).
EXACT_SCALE = 10


def _metric(col: str) -> Column:
    return F.col(col).cast("double")


def _accumulable(col: str, exact_scale: int | None) -> Column:
    return _metric(col) if exact_scale is None else _metric(col).cast(f"decimal(38,{exact_scale})")


def table_roles(df: DataFrame) -> Roles:
    return detect_roles(df.columns)


def table_profile(df: DataFrame) -> DataFrame:
    """One row: row count, lower-cased column names and the detected roles."""
    roles = table_roles(df)
    names = F.array(*[F.lit(c.lower()) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        names.alias("column_names"),
        F.lit(roles.key).cast("string").alias("key_column"),
        F.lit(roles.metric).cast("string").alias("metric_column"),
        F.lit(roles.order).cast("string").alias("order_column"),
    )


ROLES_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("key_column", T.StringType()),
    T.StructField("metric_column", T.StringType()),
    T.StructField("order_column", T.StringType()),
])


def column_roles(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Detected roles of each table, from its schema alone (no data is read)."""
    rows = [(name, *detect_roles(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, ROLES_SCHEMA)


def preview(df: DataFrame, order_cols: list[str], n: int = 5) -> DataFrame:
    """The first n rows in the stated order (nulls last): a distributed top-n, not a sort of everything."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_cols]).limit(n)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per exact value of a column; null is a value of its own."""
    return df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def top_by_metric(df: DataFrame, key: str | None = None, metric: str | None = None, k: int = 10,
                  exact_scale: int | None = None) -> DataFrame | None:
    """The k keys with the largest summed metric (nulls last, ties by key ascending, null key last).

    Roles default to the detected ones; ``None`` when either is missing.
    """
    roles = table_roles(df)
    key = key or actual_name(df.columns, roles.key)
    metric = metric or actual_name(df.columns, roles.metric)
    if key is None or metric is None:
        return None
    return (
        df.groupBy(F.col(key).alias("day_key"))
        .agg(F.sum(_accumulable(metric, exact_scale)).cast("double").alias("total_metric"))
        .orderBy(F.desc_nulls_last("total_metric"), F.asc_nulls_last("day_key"))
        .limit(k)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small, bounded result as one CSV file with a header, replacing the previous export."""
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("mode", "FAILFAST").csv(path)


def moving_sum(df: DataFrame, order: str | None = None, metric: str | None = None, rows: int = 3,
               ties: tuple[str, ...] = (), limit: int | None = 30, exact_scale: int | None = None,
               carry: tuple[str, ...] = ()) -> DataFrame | None:
    """Trailing ``rows``-row sum of the metric in order (``t``, ``metric``, ``metric_ma<rows>``).

    With a limit, only the first ``limit`` rows are needed, and since the
    frame only looks back they are taken first (a top-n) and windowed alone.
    Without a limit the sum runs over every row from range-partitioned ordinals.
    """
    roles = table_roles(df)
    order = order or actual_name(df.columns, roles.order)
    metric = metric or actual_name(df.columns, roles.metric)
    if order is None or metric is None:
        return None
    order_cols = [order, *ties]
    out = f"metric_ma{rows}"
    source = df.select(*carry, *[c for c in order_cols if c not in carry], metric)
    if limit is not None:
        source = preview(source, order_cols, limit).coalesce(1)
    summed = trailing_sum(source, order_cols, _accumulable(metric, exact_scale), out, rows,
                          ranges=1 if limit is not None else None)
    if limit is not None:
        summed = summed.orderBy(*[F.col(c).asc_nulls_last() for c in order_cols], F.col(out).asc_nulls_last())
    return summed.select(*carry, F.col(order).alias("t"), _metric(metric).alias("metric"),
                         F.col(out).cast("double").alias(out))


@dataclass
class Exploration:
    row_count: int
    columns: list[str]
    roles: Roles
    preview: list
    top: DataFrame | None
    moving_head: list | None


def explore(df: DataFrame, export_path: str, exact_scale: int | None = None) -> Exploration:
    """Profile, detect roles, export the top ten as CSV and compute the moving-sum head.

    Only bounded results (counts, five preview rows, thirty moving-sum rows)
    reach the driver.  Steps needing a missing role are skipped.
    """
    roles = table_roles(df)
    profile = table_profile(df).first()
    head = df.limit(5).collect()
    top = top_by_metric(df, exact_scale=exact_scale)
    moving = None
    if top is not None:
        export_csv(top, export_path)
        moving = moving_sum(df, exact_scale=exact_scale).collect()
    return Exploration(profile.row_count, list(profile.column_names), roles, head, top, moving)


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables; exploration runs on store_daily.

EXPLORED_TABLE = "store_daily"


def run_explore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, EXPLORED_TABLE)
    result = explore(df, fresh_folder(spark, "explore-export"), EXACT_SCALE)
    if result.top is None:
        return spark.createDataFrame([], "day_key string, total_metric double")
    return result.top


def run_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(read_table(spark, data_dir, EXPLORED_TABLE))


def run_detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_roles(spark, {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES})


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(read_table(spark, data_dir, EXPLORED_TABLE), ["entry_id"])


def run_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(read_table(spark, data_dir, "shop_orders"), "status")


def run_top_days_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_by_metric(read_table(spark, data_dir, EXPLORED_TABLE), exact_scale=EXACT_SCALE)


def run_top_days_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    top = top_by_metric(read_table(spark, data_dir, EXPLORED_TABLE), exact_scale=EXACT_SCALE)
    path = fresh_folder(spark, "top-days-csv")
    export_csv(top, path)
    return read_export(spark, path, top.schema)


def run_moving_sum_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_sum(read_table(spark, data_dir, EXPLORED_TABLE), ties=("entry_id",), limit=30,
                      exact_scale=EXACT_SCALE)


def run_moving_sum_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_sum(read_table(spark, data_dir, EXPLORED_TABLE), ties=("entry_id",), limit=None,
                      exact_scale=EXACT_SCALE, carry=("entry_id",))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

TABLE_PROFILE_SQL = """
SELECT count(*) AS row_count,
       ['entry_id', 'store_code', 'date', 'sales', 'revenue', 'units'] AS column_names,
       'date' AS key_column, 'sales' AS metric_column, 'date' AS order_column
FROM store_daily
"""

DETECT_COLUMN_ROLES_SQL = """
WITH cols AS (
  SELECT table_name, lower(column_name) AS c FROM information_schema.columns
  WHERE table_name IN ('products', 'shop_customers', 'shop_orders', 'ingest_requests', 'url_responses',
                       'landed_files', 'ingest_history', 'store_daily'))
SELECT table_name,
  CASE WHEN bool_or(c = 'day') THEN 'day' WHEN bool_or(c = 'date') THEN 'date'
       WHEN bool_or(c = 'dt') THEN 'dt' END AS key_column,
  CASE WHEN bool_or(c = 'sales') THEN 'sales' WHEN bool_or(c = 'amount') THEN 'amount'
       WHEN bool_or(c = 'value') THEN 'value' WHEN bool_or(c = 'revenue') THEN 'revenue'
       WHEN bool_or(c = 'example_metric') THEN 'example_metric' END AS metric_column,
  CASE WHEN bool_or(c = 'date') THEN 'date' WHEN bool_or(c = 'day') THEN 'day'
       WHEN bool_or(c = 'dt') THEN 'dt' END AS order_column
FROM cols GROUP BY table_name
"""

PREVIEW_ROWS_SQL = "SELECT * FROM store_daily ORDER BY entry_id LIMIT 5"

VALUE_COUNTS_SQL = "SELECT status AS value, count(*) AS rows FROM shop_orders GROUP BY status"

TOP_DAYS_BY_METRIC_SQL = """
SELECT date AS day_key, CAST(sum(CAST(CAST(sales AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) AS total_metric
FROM store_daily GROUP BY date
ORDER BY total_metric DESC NULLS LAST, day_key ASC NULLS LAST LIMIT 10
"""

MOVING_SUM_HEAD_SQL = """
SELECT date AS t, CAST(sales AS DOUBLE) AS metric,
       CAST(sum(CAST(CAST(sales AS DOUBLE) AS DECIMAL(38,10)))
            OVER (ORDER BY date ASC NULLS LAST, entry_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS metric_ma3
FROM store_daily ORDER BY date ASC NULLS LAST, entry_id LIMIT 30
"""

MOVING_SUM_FULL_SQL = """
SELECT entry_id, date AS t, CAST(sales AS DOUBLE) AS metric,
       CAST(sum(CAST(CAST(sales AS DOUBLE) AS DECIMAL(38,10)))
            OVER (ORDER BY date ASC NULLS LAST, entry_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS metric_ma3
FROM store_daily
"""
