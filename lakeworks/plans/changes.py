"""Keep a current-orders table up to date from the order change feed.

Each load day's rows are merged into the table by ``order_id``: new orders
are inserted, and a stored order is replaced only by a row with a later
``loaded_at``.  Latest-wins is commutative and idempotent, so re-applying a
merged day, or merging days in another order, leaves the table unchanged.

The table is a :class:`~lakeworks.operators.upsert.KeyedTable`, which notes how
many rows of each load day it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.upsert import KeyedTable
from lakeworks.plans.quality import ORDER_COLUMNS
from lakeworks.session import fresh_folder
from lakeworks.sources.tables import read_table


def current_orders_table(spark: SparkSession, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, ["order_id"], "loaded_at")


def load_days(orders: DataFrame) -> dict[str, int]:
    """Rows per calendar day of ``loaded_at``, days ascending."""
    rows = orders.groupBy(F.to_date("loaded_at").alias("day")).count().orderBy("day").collect()  # one row a day
    return {r["day"].isoformat(): r["count"] for r in rows}


def merge_load_days(spark: SparkSession, orders: DataFrame, table_root: str) -> KeyedTable:
    """Merge every load day that has other rows in the feed than the table at ``table_root`` has seen.

    Load days are merged one by one, in ascending order, each committed with its
    number of rows.  So rows that arrive later for any day are merged too, whichever
    days came before, and applying a row twice changes nothing.
    """
    table = current_orders_table(spark, table_root)
    seen = table.marks()
    new = {day: rows for day, rows in load_days(orders).items() if seen.get(day) != rows}
    if new:
        day = F.date_format("loaded_at", "yyyy-MM-dd")
        table.upsert_in_turn(orders.where(day.isin(list(new))).select(*ORDER_COLUMNS), day, {d: {d: rows} for d, rows in new.items()})
    return table


def run_merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed, load day by load day, into a new current-orders table."""
    return merge_load_days(spark, read_table(spark, data_dir, "shop_orders"), fresh_folder(spark, "current-orders")).read()
