"""Sales analytics over the current paid orders.

"Live" orders are the current version of each order (the latest ``loaded_at``;
copies count once) whose status, trimmed and lower-cased, is ``paid``, whose
order date is known, and whose customer and product both exist.  Every report
here starts from that set.  Money is summed exactly (see
:mod:`lakeworks.functions.money`), so results do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.dates import calendar, parse_day
from lakeworks.functions.money import as_money, money_mean, money_sum, money_sum_or_zero
from lakeworks.functions.text import clean_status
from lakeworks.operators.dedup import latest_per_key
from lakeworks.operators.joins import keep_matching
from lakeworks.sources.tables import read_shop, read_table

# Status values of an order, after trimming and lower-casing.
ORDER_STATUSES = ("paid", "pending", "cancelled", "refunded")


def current_orders(orders: DataFrame) -> DataFrame:
    """The latest loaded version of every order, copies collapsed."""
    return latest_per_key(orders, "order_id", "loaded_at")


def live_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current paid orders with a known day, customer and product, plus ``order_day``."""
    current = current_orders(orders).where(
        (clean_status("status") == "paid") & F.col("order_date").isNotNull()
    )
    known = keep_matching(current, products, "product_id")
    known = keep_matching(known, customers, "customer_id")
    return known.withColumn("order_day", F.to_date("order_date"))


def daily_revenue(live: DataFrame) -> DataFrame:
    return live.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        money_sum("order_total").alias("revenue"),
    )


def daily_revenue_by_category(live: DataFrame, products: DataFrame) -> DataFrame:
    categories = products.select("product_id", "category")
    return (
        live.join(categories, "product_id")
        .groupBy("order_day", "category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("qty").cast("bigint").alias("units"),
            money_sum("order_total").alias("revenue"),
        )
    )


def top_customers_by_revenue(live: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the largest revenue (ties by customer_id), with their names.

    Only the k winners meet the customer table, so the join side that is
    broadcast is bounded by k whatever the data size.
    """
    top = (
        live.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum_or_zero("order_total").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("customer_id"))
        .limit(k)
    )
    names = customers.select("customer_id", "name")
    return names.join(F.broadcast(top), "customer_id").select("customer_id", "name", "orders", "revenue")


def customer_order_summary(live: DataFrame) -> DataFrame:
    return live.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        money_sum_or_zero("order_total").alias("revenue"),
        F.min("order_day").alias("first_order_day"),
        F.max("order_day").alias("last_order_day"),
    )


def product_sales_summary(live: DataFrame) -> DataFrame:
    return live.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        money_sum_or_zero("order_total").alias("revenue"),
        money_mean("unit_price").alias("avg_unit_price"),
    )


def revenue_trailing_days(live: DataFrame, start, end, days: int = 7) -> DataFrame:
    """Daily revenue for every day of [start, end] and its trailing ``days``-day sum.

    Each day's total is copied to the ``days`` days it contributes to and
    summed again per target day, so no window has to see the whole range in
    one task.  Days outside the range contribute nothing.
    """
    first, last = parse_day(start), parse_day(end)
    spark = live.sparkSession
    in_range = live.where(F.col("order_day").between(F.lit(first), F.lit(last)))
    daily = in_range.groupBy("order_day").agg(F.sum(as_money("order_total")).alias("revenue"))
    spread = (
        daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"), "order_day", "revenue")
        .select(F.date_add("order_day", F.col("ahead")).alias("order_day"), "revenue", "ahead")
        .groupBy("order_day")
        .agg(
            F.sum(F.when(F.col("ahead") == 0, F.col("revenue"))).alias("revenue"),
            F.sum("revenue").alias("revenue_window"),
        )
    )
    zero = F.lit(0).cast("decimal(28,4)")
    return (
        calendar(spark, first, last, "order_day")
        .join(spread, "order_day", "left")
        .select(
            "order_day",
            F.coalesce("revenue", zero).cast("double").alias("revenue"),
            F.coalesce("revenue_window", zero).cast("double").alias(f"revenue_{days}d"),
        )
    )


def product_moving_revenue(live: DataFrame, rows: int = 3) -> DataFrame:
    """Per product and order day: revenue and its trailing ``rows``-row sum over the product's days.

    The window runs over daily totals, at most one row per product and day,
    so a popular product adds days, not orders, to its window partition.
    """
    daily = live.groupBy("product_id", "order_day").agg(
        F.coalesce(F.sum(as_money("order_total")), F.lit(0).cast("decimal(28,4)")).alias("revenue")
    )
    w = Window.partitionBy("product_id").orderBy("order_day").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "product_id",
        "order_day",
        F.col("revenue").cast("double").alias("revenue"),
        F.sum("revenue").over(w).cast("double").alias(f"revenue_ma{rows}"),
    )


def status_mix_by_day(orders: DataFrame) -> DataFrame:
    """Per order day, current orders by cleaned status (no key checks)."""
    current = current_orders(orders).where(F.col("order_date").isNotNull())
    status = clean_status("status")
    counts = {s: F.count_if(status == s).alias(s) for s in ORDER_STATUSES}
    return current.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        *counts.values(),
        F.count_if(~status.isin(*ORDER_STATUSES)).alias("other"),
    ).select("order_day", "orders", *ORDER_STATUSES, "other")


def new_customers_by_day(live: DataFrame) -> DataFrame:
    """Customers per first live order day, and the running total of customers.

    The running total is a window over daily counts, one row per day.
    """
    firsts = live.groupBy("customer_id").agg(F.min("order_day").alias("order_day"))
    per_day = firsts.groupBy("order_day").agg(F.count(F.lit(1)).alias("new_customers"))
    w = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "order_day", "new_customers", F.sum("new_customers").over(w).cast("bigint").alias("customers_to_date")
    )


def price_deviation_orders(live: DataFrame, products: DataFrame) -> DataFrame:
    prices = products.select("product_id", F.col("price").alias("list_price"))
    return (
        live.join(prices, "product_id")
        .where(F.col("unit_price").isNotNull() & (F.col("unit_price") != F.col("list_price")))
        .select(
            "order_id",
            "product_id",
            "unit_price",
            "list_price",
            (F.col("unit_price") / F.col("list_price") - F.lit(1.0)).alias("deviation"),
        )
    )


def customer_order_concentration(orders: DataFrame, k: int = 10) -> DataFrame:
    """Share of all order rows held by each of the k busiest customer ids (null is a group).

    Counting is partial-aggregated per task, so a hot customer costs one row
    per task in the shuffle.  The grand total is a scalar subquery.
    """
    total = orders.select(F.count(F.lit(1))).scalar()
    return (
        orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_last("customer_id"))
        .limit(k)
        .select("customer_id", "rows", (F.col("rows") / total).alias("share"))
    )


def products_bought_together(live: DataFrame) -> DataFrame:
    """Pairs of products in one customer's orders of one day, and how much oftener they meet than by chance.

    A basket is a set of products, so the range of products bounds it, not the number
    of its orders.  Pairs are counted in each task before they are shuffled.  A
    product paired with itself gives the number of its baskets.
    """
    baskets = live.groupBy("customer_id", "order_day").agg(F.collect_set("product_id").alias("products"))
    total = baskets.select(F.count(F.lit(1))).scalar()
    pairs = (
        baskets.select("products", F.explode("products").alias("product_id"))
        .select("product_id", F.explode("products").alias("other_product_id"))
        .where("product_id <= other_product_id")
        .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("baskets"))
    )
    own = pairs.where("product_id = other_product_id")
    one = own.select("product_id", F.col("baskets").alias("product_baskets"))
    other = own.select("other_product_id", F.col("baskets").alias("other_product_baskets"))
    lift = F.col("baskets").cast("double") * total / (F.col("product_baskets").cast("double") * F.col("other_product_baskets"))
    return (
        pairs.where("product_id < other_product_id").join(one, "product_id").join(other, "other_product_id")
        .select("product_id", "other_product_id", "baskets", "product_baskets", "other_product_baskets", lift.alias("lift"))
    )


def store_sales_totals(store_daily: DataFrame) -> DataFrame:
    """Per store: distinct entries and dates, total sales and revenue; re-sent copies count once.

    Re-sent rows are exact copies, so they collapse with a hash ``distinct``;
    totals are then built per (store, date) and rolled up per store, each
    step partially aggregated before its shuffle.
    """
    entries = store_daily.select("store_code", "entry_id", "date", "sales", "revenue").distinct()
    per_day = entries.groupBy("store_code", "date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(as_money("sales")).alias("sales"),
        F.sum(as_money("revenue")).alias("revenue"),
    )
    return per_day.groupBy("store_code").agg(
        F.sum("entries").cast("bigint").alias("entries"),
        F.count("date").alias("days"),
        F.sum("sales").cast("double").alias("sales"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables: (spark, data_dir) -> DataFrame.

# Range of the trailing-revenue report: the order span of the shop data.
REPORT_START = dt.date(2025, 6, 2)
REPORT_END = dt.date(2025, 8, 31)


def _live(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    orders, customers, products = read_shop(spark, data_dir)
    return live_orders(orders, customers, products), customers, products


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(_live(spark, data_dir)[0])


def run_daily_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    live, _, products = _live(spark, data_dir)
    return daily_revenue_by_category(live, products)


def run_top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    live, customers, _ = _live(spark, data_dir)
    return top_customers_by_revenue(live, customers)


def run_customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_summary(_live(spark, data_dir)[0])


def run_product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales_summary(_live(spark, data_dir)[0])


def run_revenue_trailing_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_trailing_days(_live(spark, data_dir)[0], REPORT_START, REPORT_END, 7)


def run_product_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_moving_revenue(_live(spark, data_dir)[0])


def run_status_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_mix_by_day(read_table(spark, data_dir, "shop_orders"))


def run_new_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_customers_by_day(_live(spark, data_dir)[0])


def run_price_deviation_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    live, _, products = _live(spark, data_dir)
    return price_deviation_orders(live, products)


def run_customer_order_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_concentration(read_table(spark, data_dir, "shop_orders"))


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_bought_together(_live(spark, data_dir)[0])


def run_store_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_sales_totals(read_table(spark, data_dir, "store_daily"))


# ---------------------------------------------------------------------------
# The same reports in plain SQL (DuckDB dialect) over tables registered under
# their source names; tests compare the jobs with them.

LIVE_ORDERS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM shop_orders)
  WHERE rn = 1),
live AS (
  SELECT *, CAST(order_date AS DATE) AS order_day FROM latest
  WHERE lower(trim(status)) = 'paid' AND order_date IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM shop_customers)
    AND product_id IN (SELECT product_id FROM products))
"""

DAILY_REVENUE_SQL = LIVE_ORDERS_SQL + """
SELECT order_day, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM live GROUP BY order_day
"""

DAILY_REVENUE_BY_CATEGORY_SQL = LIVE_ORDERS_SQL + """
SELECT l.order_day, p.category, count(*) AS orders, CAST(sum(l.qty) AS BIGINT) AS units,
       CAST(sum(CAST(l.order_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM live l JOIN products p USING (product_id) GROUP BY l.order_day, p.category
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = LIVE_ORDERS_SQL + """
SELECT t.customer_id, c.name, t.orders, t.revenue FROM (
  SELECT customer_id, count(*) AS orders,
         coalesce(CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS revenue
  FROM live GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT 20) t
JOIN shop_customers c USING (customer_id)
"""

CUSTOMER_ORDER_SUMMARY_SQL = LIVE_ORDERS_SQL + """
SELECT customer_id, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       coalesce(CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS revenue,
       min(order_day) AS first_order_day, max(order_day) AS last_order_day
FROM live GROUP BY customer_id
"""

PRODUCT_SALES_SUMMARY_SQL = LIVE_ORDERS_SQL + """
SELECT product_id, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       coalesce(CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS revenue,
       CAST(sum(CAST(unit_price AS DECIMAL(18,2))) AS DOUBLE) / count(unit_price) AS avg_unit_price
FROM live GROUP BY product_id
"""

REVENUE_TRAILING_7_DAYS_SQL = LIVE_ORDERS_SQL + """,
days AS (SELECT CAST(d AS DATE) AS order_day
         FROM generate_series(DATE '2025-06-02', DATE '2025-08-31', INTERVAL 1 DAY) g(d)),
daily AS (SELECT order_day, sum(CAST(order_total AS DECIMAL(18,2))) AS revenue FROM live GROUP BY order_day)
SELECT d.order_day, CAST(coalesce(x.revenue, 0) AS DOUBLE) AS revenue,
       CAST(coalesce((SELECT sum(y.revenue) FROM daily y
                      WHERE y.order_day BETWEEN d.order_day - 6 AND d.order_day
                        AND y.order_day >= DATE '2025-06-02'), 0) AS DOUBLE) AS revenue_7d
FROM days d LEFT JOIN daily x USING (order_day)
"""

PRODUCT_MOVING_REVENUE_SQL = LIVE_ORDERS_SQL + """,
daily AS (SELECT product_id, order_day, coalesce(sum(CAST(order_total AS DECIMAL(18,2))), 0) AS revenue
          FROM live GROUP BY product_id, order_day)
SELECT product_id, order_day, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY product_id ORDER BY order_day
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_ma3
FROM daily
"""

STATUS_MIX_BY_DAY_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM shop_orders)
  WHERE rn = 1 AND order_date IS NOT NULL)
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(status)) = 'paid') AS paid,
       count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(trim(status)) = 'refunded') AS refunded,
       count(*) FILTER (WHERE lower(trim(status)) NOT IN ('paid', 'pending', 'cancelled', 'refunded')) AS other
FROM latest GROUP BY 1
"""

NEW_CUSTOMERS_BY_DAY_SQL = LIVE_ORDERS_SQL + """,
firsts AS (SELECT customer_id, min(order_day) AS order_day FROM live GROUP BY customer_id),
per_day AS (SELECT order_day, count(*) AS new_customers FROM firsts GROUP BY order_day)
SELECT order_day, new_customers,
       CAST(sum(new_customers) OVER (ORDER BY order_day) AS BIGINT) AS customers_to_date
FROM per_day
"""

PRICE_DEVIATION_ORDERS_SQL = LIVE_ORDERS_SQL + """
SELECT l.order_id, l.product_id, l.unit_price, p.price AS list_price, l.unit_price / p.price - 1 AS deviation
FROM live l JOIN products p USING (product_id)
WHERE l.unit_price IS NOT NULL AND l.unit_price <> p.price
"""

CUSTOMER_ORDER_CONCENTRATION_SQL = """
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM shop_orders) AS share
FROM shop_orders GROUP BY customer_id ORDER BY rows DESC, customer_id ASC NULLS LAST LIMIT 10
"""

STORE_SALES_TOTALS_SQL = """
WITH entries AS (SELECT DISTINCT * FROM store_daily)
SELECT store_code, count(*) AS entries, count(DISTINCT date) AS days,
       CAST(sum(CAST(sales AS DECIMAL(18,2))) AS DOUBLE) AS sales,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM entries GROUP BY store_code
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = LIVE_ORDERS_SQL + """,
basket AS (SELECT DISTINCT customer_id, order_day, product_id FROM live),
per_product AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets
  FROM basket a JOIN basket b USING (customer_id, order_day) WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT pair.product_id, other_product_id, baskets, p.n AS product_baskets, o.n AS other_product_baskets,
       CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_day FROM basket))
         / (CAST(p.n AS DOUBLE) * o.n) AS lift
FROM pair JOIN per_product p ON p.product_id = pair.product_id JOIN per_product o ON o.product_id = other_product_id
"""
