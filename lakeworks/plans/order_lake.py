"""Jobs of the order lake over a folder of source tables.

Each job builds a fresh lake below the shared work folder, runs the pipeline
steps it is about, and returns what it wrote, read back.  The day used for
single-day jobs and the order span used for backfills are constants below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeworks.functions.dates import days_between
from lakeworks.plans.bronze import bronze_partition_counts, load_bronze_days, read_bronze, read_bronze_day
from lakeworks.plans.daily import PipelineFailed, Sources, backfill, run_daily
from lakeworks.plans.erase import erase_customers
from lakeworks.plans.extract import extract_days, read_raw_day
from lakeworks.plans.lake import Lake
from lakeworks.plans.silver import (
    BRONZE_VIEW, check_coverage, create_bronze_view, day_health, fact_dimension_coverage, read_fact, read_silver, silver_table_counts,
)
from lakeworks.session import fresh_folder
from lakeworks.sources import storage
from lakeworks.sources.tables import SHOP_TABLES, read_shop

# The day single-day jobs run for, and the span of the order history.
RUN_DAY = dt.date(2025, 8, 1)
SPAN_START = dt.date(2025, 6, 2)
SPAN_END = dt.date(2025, 8, 31)
# Customers who asked to be forgotten.
ERASED_CUSTOMERS = (1000, 1001, 1017)
# Database the shop tables are saved to when read through the catalog.
SHOP_DATABASE = "shop"


def new_lake(spark: SparkSession) -> Lake:
    return Lake(fresh_folder(spark, "order-lake"))


def sources_from_dir(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(*read_shop(spark, data_dir))


def save_sources_to_catalog(spark: SparkSession, sources: Sources, root: str, database: str = SHOP_DATABASE) -> Sources:
    """Save the shop tables as catalog tables (dropping earlier ones) and return them read by name."""
    location = storage.join(root, f"{database}.db").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    frames = dict(zip(SHOP_TABLES, (sources.orders, sources.customers, sources.products)))
    for name, df in frames.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        df.write.mode("overwrite").format("parquet").option("path", storage.join(root, name)).saveAsTable(f"{database}.{name}")
    return Sources(*(spark.table(f"{database}.{name}") for name in SHOP_TABLES))


def full_lake(spark: SparkSession, data_dir: str) -> Lake:
    """A lake holding every day of the order span, with silver built; failing days are tolerated."""
    lake = new_lake(spark)
    try:
        backfill(spark, sources_from_dir(spark, data_dir), lake, SPAN_START, SPAN_END)
    except PipelineFailed:
        pass
    return lake


def bronze_lake(spark: SparkSession, data_dir: str) -> Lake:
    """A lake whose bronze holds every day of the order span (extract and load only, no silver)."""
    lake = new_lake(spark)
    src = sources_from_dir(spark, data_dir)
    days = days_between(SPAN_START, SPAN_END)
    extract_days(spark, src.orders, src.customers, src.products, lake, days)
    load_bronze_days(spark, lake, days)
    return lake


def run_extract_orders_day(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = new_lake(spark)
    src = sources_from_dir(spark, data_dir)
    extract_days(spark, src.orders, src.customers, src.products, lake, [RUN_DAY])
    return read_raw_day(spark, lake, RUN_DAY)


def run_extract_orders_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = new_lake(spark)
    src = save_sources_to_catalog(spark, sources_from_dir(spark, data_dir), storage.join(lake.root, "catalog"))
    extract_days(spark, src.orders, src.customers, src.products, lake, [RUN_DAY])
    return read_raw_day(spark, lake, RUN_DAY)


def run_load_bronze_day(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = new_lake(spark)
    src = sources_from_dir(spark, data_dir)
    extract_days(spark, src.orders, src.customers, src.products, lake, [RUN_DAY])
    load_bronze_days(spark, lake, [RUN_DAY])
    return read_bronze_day(spark, lake, RUN_DAY)


def run_bronze_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = bronze_lake(spark, data_dir)
    create_bronze_view(spark, lake)
    return spark.table(BRONZE_VIEW)


def run_build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_silver(spark, full_lake(spark, data_dir), "dim_customer")


def run_erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after a full lake has forgotten who a few customers are."""
    lake = full_lake(spark, data_dir)
    erase_customers(spark, lake, ERASED_CUSTOMERS)
    return read_bronze(spark, lake)


def run_build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_silver(spark, full_lake(spark, data_dir), "dim_product")


def run_build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_silver(spark, full_lake(spark, data_dir), "fact_orders")


def run_silver_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_table_counts(spark, full_lake(spark, data_dir))


def run_fact_dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole lake and check that every fact row finds its customer and product."""
    lake = full_lake(spark, data_dir)
    return check_coverage(fact_dimension_coverage(
        read_fact(spark, lake), read_silver(spark, lake, "dim_customer"), read_silver(spark, lake, "dim_product")))


def run_day_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_health(read_fact(spark, full_lake(spark, data_dir)), RUN_DAY)


def run_run_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    try:
        return run_daily(spark, sources_from_dir(spark, data_dir), new_lake(spark), RUN_DAY)
    except PipelineFailed as failed:
        return failed.report


def run_backfill_orders_days(spark: SparkSession, data_dir: str) -> DataFrame:
    try:
        return backfill(spark, sources_from_dir(spark, data_dir), new_lake(spark), SPAN_START, SPAN_END)
    except PipelineFailed as failed:
        return failed.report


def run_bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_partition_counts(spark, bronze_lake(spark, data_dir))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

EXTRACT_SQL = """
WITH extract AS (
  SELECT o.order_id, CAST(o.order_date AS DATE) AS order_date, o.customer_id, c.name AS customer_name,
         c.email AS customer_email, o.product_id, p.product_name, p.category, o.qty, o.unit_price,
         o.order_total, o.status
  FROM shop_orders o JOIN shop_customers c USING (customer_id) JOIN products p USING (product_id)
  WHERE o.order_date IS NOT NULL
    AND CAST(o.order_date AS DATE) BETWEEN DATE '2025-06-02' AND DATE '2025-08-31')
"""

EXTRACT_ORDERS_DAY_SQL = EXTRACT_SQL + "SELECT * FROM extract WHERE order_date = DATE '2025-08-01'"

LOAD_BRONZE_DAY_SQL = EXTRACT_SQL + """
SELECT *, 2025 AS year, 8 AS month, 1 AS day FROM extract WHERE order_date = DATE '2025-08-01'
"""

BRONZE_ORDERS_SQL = EXTRACT_SQL + """
SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day
FROM extract
"""

ERASE_CUSTOMERS_SQL = f"""
SELECT * REPLACE (CASE WHEN customer_id NOT IN {ERASED_CUSTOMERS} THEN customer_name END AS customer_name,
                  CASE WHEN customer_id NOT IN {ERASED_CUSTOMERS} THEN customer_email END AS customer_email)
FROM ({BRONZE_ORDERS_SQL})
"""

DIM_CUSTOMER_SQL = EXTRACT_SQL + """
SELECT customer_id, min(customer_name) AS customer_name, min(customer_email) AS customer_email
FROM extract GROUP BY customer_id
"""

DIM_PRODUCT_SQL = EXTRACT_SQL + """
SELECT product_id, min(product_name) AS product_name, min(category) AS category FROM extract GROUP BY product_id
"""

FACT_ORDERS_SQL = EXTRACT_SQL + """
SELECT order_id, order_date, customer_id, product_id, qty, unit_price, order_total, status FROM extract
"""

SILVER_TABLE_COUNTS_SQL = EXTRACT_SQL + """
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS rows FROM extract
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM extract
UNION ALL SELECT 'fact_orders', count(*) FROM extract
"""

DAY_HEALTH_CHECK_SQL = EXTRACT_SQL + """
SELECT DATE '2025-08-01' AS check_day, count(*) AS rows,
       CASE WHEN count(*) >= 1 THEN 'OK' ELSE 'FAIL' END AS status,
       CASE WHEN count(*) >= 1 THEN 'OK: ' || count(*) || ' rows for 2025-08-01'
            ELSE 'FAIL: no rows for 2025-08-01' END AS message
FROM extract WHERE order_date = DATE '2025-08-01'
"""

RUN_DAILY_ORDERS_SQL = EXTRACT_SQL + """
SELECT s.step, c.n AS rows
FROM (VALUES ('extract'), ('bronze'), ('silver'), ('health')) s(step),
     (SELECT count(*) AS n FROM extract WHERE order_date = DATE '2025-08-01') c
"""

BACKFILL_ORDERS_DAYS_SQL = EXTRACT_SQL + """,
per_day AS (SELECT order_date AS run_day, count(*) AS n FROM extract GROUP BY 1)
SELECT CAST(d AS DATE) AS run_day, coalesce(n, 0) AS extract_rows, coalesce(n, 0) AS fact_rows,
       CASE WHEN coalesce(n, 0) >= 1 THEN 'OK' ELSE 'FAIL' END AS status
FROM generate_series(DATE '2025-06-02', DATE '2025-08-31', INTERVAL 1 DAY) g(d)
LEFT JOIN per_day ON per_day.run_day = CAST(d AS DATE)
"""

BRONZE_PARTITION_COUNTS_SQL = EXTRACT_SQL + """,
per_day AS (SELECT order_date AS run_day, count(*) AS n FROM extract GROUP BY 1)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       coalesce(n, 0) AS rows
FROM generate_series(DATE '2025-06-02', DATE '2025-08-31', INTERVAL 1 DAY) g(d)
LEFT JOIN per_day ON per_day.run_day = CAST(d AS DATE)
ORDER BY 1, 2, 3
"""
