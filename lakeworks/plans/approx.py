"""Approximate order statistics: distinct counts, quantiles and heavy hitters.

Sketches are merged across tasks, so the cost per group is a sketch, not its
rows.  Heavy hitters use an exact count per product: the partial aggregation
already ships one row per product and task, which is smaller than any
sketch that could list the frequent products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.sketches import distinct_estimate, quantiles
from lakeworks.plans.orders import live_orders
from lakeworks.sources.tables import read_shop, read_table


def approx_distinct_customers_by_day(orders: DataFrame) -> DataFrame:
    rows = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(F.to_date("order_date").alias("order_day")).agg(
        distinct_estimate("customer_id").alias("customers")
    )


def approx_order_total_quantiles(live: DataFrame, products: DataFrame) -> DataFrame:
    categories = products.select("product_id", "category")
    q = quantiles("order_total", [0.5, 0.9, 0.99])
    return (
        live.where(F.col("order_total").isNotNull())
        .join(categories, "product_id")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def frequent_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products in more than ``share`` of all order rows (null product ids are ignored)."""
    total = orders.select(F.count(F.lit(1))).scalar()
    return (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > total * F.lit(share))
    )


def approx_distinct_order_ids(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("rows"), distinct_estimate("order_id", 16).alias("orders"))


def run_approx_distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_day(read_table(spark, data_dir, "shop_orders"))


def run_approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers, products = read_shop(spark, data_dir)
    return approx_order_total_quantiles(live_orders(orders, customers, products), products)


def run_approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_products(read_table(spark, data_dir, "shop_orders"))


def run_approx_distinct_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_order_ids(read_table(spark, data_dir, "shop_orders"))
