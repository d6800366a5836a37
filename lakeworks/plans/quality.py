"""Data-quality checks on the shop sources.

Validation with a quarantine, extract reconciliation, copies, versions, late
arrivals, changed and missing days, shared e-mail addresses and row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import calendar, ntz_literal, parse_day, parse_timestamp
from lakeworks.functions.text import clean_status, normalize_email
from lakeworks.operators.dedup import exact_copies, latest_per_key
from lakeworks.operators.joins import flag_matching
from lakeworks.operators.observe import observed
from lakeworks.session import fresh_folder
from lakeworks.sources.tables import SOURCE_TABLES, read_shop, read_table

ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "qty", "unit_price",
                 "order_total", "status", "loaded_at"]

# Validation reasons, in the order they are listed.
REASONS = ("null_order_date", "unknown_customer", "unknown_product", "non_positive_qty", "null_price")


def with_key_flags(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``known_customer`` and ``known_product`` flags (false for null or unmatched ids)."""
    flagged = flag_matching(orders, products, "product_id", "known_product")
    flagged = flag_matching(flagged, customers, "customer_id", "known_customer")
    return flagged


def validate_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order row with ``valid`` and the list of ``reasons`` it fails."""
    flagged = with_key_flags(orders, customers, products)
    failing = {
        "null_order_date": F.col("order_date").isNull(),
        "unknown_customer": ~F.col("known_customer"),
        "unknown_product": ~F.col("known_product"),
        "non_positive_qty": F.col("qty") <= 0,
        "null_price": F.col("unit_price").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(failing[name], F.lit(name)) for name in REASONS]))
    return (flagged.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .select(*ORDER_COLUMNS, "valid", "reasons"))


def write_validated(checked: DataFrame, out_root: str) -> dict[str, int]:
    """Write checked rows once, split by validity: ``valid=true`` passes on, ``valid=false`` is the quarantine.

    Returns the counts of valid and quarantined rows, observed during the write.
    """
    obs = Observation("validation")
    watched = checked.observe(
        obs, F.count_if(F.col("valid")).alias("valid"), F.count_if(~F.col("valid")).alias("quarantined")
    )
    watched.write.mode("overwrite").partitionBy("valid").parquet(out_root)
    metrics = observed(obs, ["valid", "quarantined"])
    if metrics is None:
        written = checked.sparkSession.read.parquet(out_root)
        metrics = {"valid": written.where(F.col("valid").cast("boolean")).count(),
                   "quarantined": written.where(~F.col("valid").cast("boolean")).count()}
    return metrics


def read_valid(spark: SparkSession, out_root: str) -> DataFrame:
    """Valid rows, with the source columns unchanged."""
    return spark.read.parquet(out_root).where(F.col("valid").cast("boolean")).select(*ORDER_COLUMNS)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(out_root).where(~F.col("valid").cast("boolean")).select(*ORDER_COLUMNS, "reasons")


def extract_reconciliation_by_day(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    flagged = with_key_flags(orders.where(F.col("order_date").isNotNull()), customers, products)
    return flagged.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("known_customer") & F.col("known_product")).alias("extracted_rows"),
        F.count_if(~F.col("known_customer")).alias("no_customer"),
        F.count_if(~F.col("known_product")).alias("no_product"),
    )


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    return exact_copies(orders, ["order_id", "loaded_at"])


def order_latest_version(orders: DataFrame) -> DataFrame:
    return latest_per_key(orders, "order_id", "loaded_at").select(*ORDER_COLUMNS)


def late_orders_by_day(orders: DataFrame) -> DataFrame:
    """Per order day: orders, those first loaded on a later day, and the largest delay in days."""
    firsts = orders.groupBy("order_id").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.min_by("order_date", "loaded_at").alias("order_date"),
    ).where(F.col("order_date").isNotNull())
    delay = F.datediff(F.to_date("first_loaded"), F.to_date("order_date"))
    return firsts.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delay > 0).alias("late_orders"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def days_to_reprocess(orders: DataFrame, since) -> DataFrame:
    """Order days with rows loaded at or after ``since``, and how many."""
    cutoff = parse_timestamp(since)
    return (
        orders.where((F.col("loaded_at") >= ntz_literal(cutoff)) & F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("changed_rows"))
    )


def missing_order_days(orders: DataFrame, start, end) -> DataFrame:
    first, last = parse_day(start), parse_day(end)
    days = (orders.where(F.col("order_date").isNotNull())
            .select(F.to_date("order_date").alias("missing_day"))
            .where(F.col("missing_day").between(F.lit(first), F.lit(last)))
            .distinct())
    return calendar(orders.sparkSession, first, last, "missing_day").join(days, "missing_day", "left_anti")


def shared_customer_emails(customers: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by two or more customer ids.

    Pairs are made distinct first (partial aggregation inside each task);
    only addresses that are really shared have their ids gathered.
    """
    pairs = (customers.select(normalize_email("email").alias("email"), "customer_id")
             .where(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
             .distinct())
    return (pairs.groupBy("email")
            .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """How many orders moved from each first status to each current status (cleaned spelling).

    First and current status are the versions with the smallest and largest
    ``loaded_at``; orders never changed count under equal statuses.
    """
    status = clean_status("status")
    per_order = orders.groupBy("order_id").agg(
        F.min_by(status, "loaded_at").alias("from_status"),
        F.max_by(status, "loaded_at").alias("to_status"),
    )
    return per_order.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("orders"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

REPROCESS_SINCE = dt.datetime(2025, 8, 20)
ORDER_SPAN = (dt.date(2025, 6, 2), dt.date(2025, 8, 31))


def run_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all order rows, write valid rows and the quarantine, return every row's verdict."""
    out = fresh_folder(spark, "validated-orders")
    write_validated(validate_orders(*read_shop(spark, data_dir)), out)
    return spark.read.parquet(out).select("order_id", "loaded_at", F.col("valid").cast("boolean"), "reasons")


def run_extract_reconciliation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_reconciliation_by_day(*read_shop(spark, data_dir))


def run_duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_order_rows(read_table(spark, data_dir, "shop_orders"))


def run_order_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_latest_version(read_table(spark, data_dir, "shop_orders"))


def run_late_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_orders_by_day(read_table(spark, data_dir, "shop_orders"))


def run_days_to_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_reprocess(read_table(spark, data_dir, "shop_orders"), REPROCESS_SINCE)


def run_missing_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_order_days(read_table(spark, data_dir, "shop_orders"), *ORDER_SPAN)


def run_shared_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_customer_emails(read_table(spark, data_dir, "shop_customers"))


def run_order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_transitions(read_table(spark, data_dir, "shop_orders"))


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts({name: read_table(spark, data_dir, name) for name in SOURCE_TABLES})


# ---------------------------------------------------------------------------
# SQL statements of the same checks (DuckDB dialect).

VALIDATE_ORDERS_SQL = """
SELECT order_id, loaded_at,
       len(r) = 0 AS valid, r AS reasons
FROM (
  SELECT order_id, loaded_at, list_filter([
    CASE WHEN order_date IS NULL THEN 'null_order_date' END,
    CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer' END,
    CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
    CASE WHEN qty <= 0 THEN 'non_positive_qty' END,
    CASE WHEN unit_price IS NULL THEN 'null_price' END], lambda x: x IS NOT NULL) AS r
  FROM shop_orders)
"""

EXTRACT_RECONCILIATION_BY_DAY_SQL = """
WITH f AS (
  SELECT CAST(order_date AS DATE) AS order_day,
         coalesce(customer_id IN (SELECT customer_id FROM shop_customers), false) AS kc,
         coalesce(product_id IN (SELECT product_id FROM products), false) AS kp
  FROM shop_orders WHERE order_date IS NOT NULL)
SELECT order_day, count(*) AS source_rows, count(*) FILTER (WHERE kc AND kp) AS extracted_rows,
       count(*) FILTER (WHERE NOT kc) AS no_customer, count(*) FILTER (WHERE NOT kp) AS no_product
FROM f GROUP BY order_day
"""

DUPLICATE_ORDER_ROWS_SQL = """
SELECT order_id, loaded_at, count(*) AS copies FROM shop_orders
GROUP BY order_id, order_date, customer_id, product_id, qty, unit_price, order_total, status, loaded_at
HAVING count(*) >= 2
"""

ORDER_LATEST_VERSION_SQL = """
SELECT order_id, order_date, customer_id, product_id, qty, unit_price, order_total, status, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM shop_orders)
WHERE rn = 1
"""

LATE_ORDERS_BY_DAY_SQL = """
WITH firsts AS (
  SELECT order_id, loaded_at AS first_loaded, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn FROM shop_orders)
  WHERE rn = 1),
d AS (SELECT CAST(order_date AS DATE) AS order_day,
             CAST(first_loaded AS DATE) - CAST(order_date AS DATE) AS delay
      FROM firsts WHERE order_date IS NOT NULL)
SELECT order_day, count(*) AS orders, count(*) FILTER (WHERE delay > 0) AS late_orders,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INTEGER) AS max_delay_days
FROM d GROUP BY order_day
"""

DAYS_TO_REPROCESS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS changed_rows FROM shop_orders
WHERE loaded_at >= TIMESTAMP '2025-08-20 00:00:00' AND order_date IS NOT NULL GROUP BY 1
"""

MISSING_ORDER_DAYS_SQL = """
SELECT CAST(d AS DATE) AS missing_day
FROM generate_series(DATE '2025-06-02', DATE '2025-08-31', INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT CAST(order_date AS DATE) FROM shop_orders WHERE order_date IS NOT NULL)
"""

SHARED_CUSTOMER_EMAILS_SQL = """
WITH pairs AS (
  SELECT DISTINCT nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email, customer_id
  FROM shop_customers)
SELECT email, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM pairs WHERE email IS NOT NULL AND customer_id IS NOT NULL
GROUP BY email HAVING count(*) >= 2
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in SOURCE_TABLES
)

ORDER_STATUS_TRANSITIONS_SQL = """
WITH ranked AS (
  SELECT order_id, lower(trim(status)) AS s,
         row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS first_rank,
         row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS last_rank
  FROM shop_orders)
SELECT f.s AS from_status, l.s AS to_status, count(*) AS orders
FROM (SELECT order_id, s FROM ranked WHERE first_rank = 1) f
JOIN (SELECT order_id, s FROM ranked WHERE last_rank = 1) l USING (order_id)
GROUP BY 1, 2
"""
