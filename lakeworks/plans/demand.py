"""Daily demand per product: a forecast from the orders known so far.

Demand is spiky: a sale day, an outage, a bulk order of hundreds.  So both parts of
the forecast are medians, which single days don't move: how each weekday compares
with the others over all products, and each product's usual day apart from that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import ntz_literal
from lakeworks.plans.orders import current_orders
from lakeworks.sources.tables import read_table

HISTORY_DAYS = 56  # whole weeks
FORECAST_DAYS = 14
CUTOFF = dt.datetime(2025, 8, 18)


def _days(first: dt.date, n: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=n - 1)))).alias("order_day")


def daily_demand(orders: DataFrame) -> DataFrame:
    """Units per product and order day; each order counts once, by its latest version, whatever its status."""
    return (
        current_orders(orders).where("order_date IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("product_id", F.to_date("order_date").alias("order_day")).agg(F.sum("qty").alias("units"))
    )


def forecast_demand(orders: DataFrame, products: DataFrame, cutoff: dt.datetime, days: int = FORECAST_DAYS,
                    history_days: int = HISTORY_DAYS) -> DataFrame:
    """Expected units of every product on each of the ``days`` days from ``cutoff`` on.

    Only rows loaded before ``cutoff`` are used.  A product without orders is expected to
    sell nothing; returns never make a forecast negative.
    """
    known = daily_demand(orders.where(F.col("loaded_at") < ntz_literal(cutoff)))
    ids = products.select("product_id").distinct()
    weekday = F.weekday("order_day").alias("weekday")
    past = (
        ids.select("product_id", _days(cutoff.date() - dt.timedelta(days=history_days), history_days))
        .join(known, ["product_id", "order_day"], "left")
        .select("product_id", "order_day", weekday, F.coalesce("units", F.lit(0)).alias("units"))
    )
    by_weekday = past.groupBy("order_day", "weekday").agg(F.sum("units").alias("units")).groupBy("weekday").agg(
        F.greatest(F.median("units"), F.lit(1.0)).alias("pace"))  # seven rows
    usual = past.join(by_weekday, "weekday").groupBy("product_id").agg(F.median(F.col("units") / F.col("pace")).alias("share"))
    return (
        usual.select("product_id", "share", _days(cutoff.date(), days)).withColumn("weekday", F.weekday("order_day"))
        .join(by_weekday, "weekday")
        .select("product_id", "order_day", F.greatest(F.col("share") * F.col("pace"), F.lit(0.0)).alias("units"))
    )


def run_forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_demand(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "products"), CUTOFF)
