"""Layout of the order lake and the schemas of its layers.

``<root>/raw/db/orders/<YYYY-MM-DD>/``            raw daily extracts (CSV with a header)
``<root>/bronze/orders/year=YYYY/month=MM/day=DD/``  bronze Parquet, one folder per day
``<root>/silver/<table>/``                          star schema tables
``<root>/_state/``                                  small job state files
``<root>/_staging/``                                work folders of running jobs

Folders whose names start with '_' are skipped by Spark's file listing, so
state and staging never show up in table scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from lakeworks.functions.dates import parse_day, partition_dir
from lakeworks.sources import storage

# Columns of a raw daily extract, in file order.
RAW_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("order_total", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
EXTRACT_COLUMNS = [f.name for f in RAW_ORDERS_SCHEMA.fields]
BRONZE_COLUMNS = EXTRACT_COLUMNS + ["year", "month", "day"]
FACT_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "qty", "unit_price", "order_total", "status"]
FACT_SCHEMA = T.StructType([RAW_ORDERS_SCHEMA[c] for c in FACT_COLUMNS])
SILVER_TABLES = ("dim_customer", "dim_product", "fact_orders")

# CSV options that keep text intact both ways: quotes doubled, outer spaces
# kept, records may span lines, empty fields read as null, 'NA' stays text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "maxRecordsPerFile": "1000000",  # a file whose records span lines is read by one task
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "false",
}


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def raw_orders(self) -> str:
        return storage.join(self.root, "raw/db/orders")

    @property
    def bronze_orders(self) -> str:
        return storage.join(self.root, "bronze/orders")

    @property
    def silver(self) -> str:
        return storage.join(self.root, "silver")

    @property
    def state(self) -> str:
        return storage.join(self.root, "_state")

    @property
    def staging(self) -> str:
        return storage.join(self.root, "_staging")

    def raw_day(self, day) -> str:
        return storage.join(self.raw_orders, parse_day(day).isoformat())

    def bronze_day(self, day) -> str:
        return storage.join(self.bronze_orders, partition_dir(day))

    def silver_table(self, name: str) -> str:
        return storage.join(self.silver, name)
