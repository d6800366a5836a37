"""Source tables of the retail platform, read from a folder of Parquet files.

Each source is one Parquet dataset named ``<table>.parquet`` below a data
folder.  Reads are lazy: Catalyst prunes the columns and pushes filters into
the scan, so callers simply select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The operational shop database.
SHOP_TABLES = ("shop_orders", "shop_customers", "products")

# Every source table of the platform, in a stable order.
SOURCE_TABLES = (
    "products",
    "shop_customers",
    "shop_orders",
    "ingest_requests",
    "url_responses",
    "landed_files",
    "ingest_history",
    "store_daily",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table; a missing input is an error."""
    return spark.read.parquet(table_path(data_dir, name))


def read_shop(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(shop_orders, shop_customers, products)."""
    return tuple(read_table(spark, data_dir, name) for name in SHOP_TABLES)


def register_views(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> list[str]:
    """Expose source tables to SQL as temporary views named after them; returns the names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)
