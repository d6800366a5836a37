"""Silver layer: a star schema over all of bronze, and the day health gate.

``bronze_orders`` is a view over the whole bronze dataset.  The customer and
product dimensions hold one row per key seen in an order, with the smallest
non-null value of each attribute (a repeatable pick; strings compare by code
point).  The fact table copies every bronze row, partitioned by order day so
a day's health check reads one folder.  Each table is written with an
explicit path and registered in the catalog, replacing earlier versions.

Only bronze days that changed since the last build are read.  The columns of a
dimension are stored by day, and the dimensions are built from that; the fact's
partitions of changed days are replaced.  The result equals a build from nothing.
Bronze lies by day, so what is kept by day is written without moving any rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import parse_day
from lakeworks.operators.observe import observed
from lakeworks.operators.rewrite import COMPACT, clear_partitions, overwrite_partitions
from lakeworks.plans.bronze import loaded_days
from lakeworks.plans.lake import FACT_COLUMNS, FACT_SCHEMA, SILVER_TABLES, Lake
from lakeworks.plans.partitions import with_int_parts
from lakeworks.sources import storage

BRONZE_VIEW = "bronze_orders"
BRONZE_DAY = "bronze_day"
# Folder below silver with the dimensions' columns of each bronze day.
BY_DAY = "_by_day"


class HealthCheckFailed(RuntimeError):
    """A day has no fact rows."""


def create_bronze_view(spark: SparkSession, lake: Lake, name: str = BRONZE_VIEW) -> DataFrame:
    """Create or replace the view over every bronze partition, with integer partition columns."""
    path = lake.bronze_orders.replace("`", "``")
    spark.sql(
        f"""CREATE OR REPLACE VIEW {name} AS
        SELECT order_id, order_date, customer_id, customer_name, customer_email, product_id, product_name,
               category, qty, unit_price, order_total, status,
               CAST(year AS INT) AS year, CAST(month AS INT) AS month, CAST(day AS INT) AS day
        FROM parquet.`{path}`"""
    )
    return spark.table(name)


def _dimension(rows: DataFrame, key: str, attributes: tuple[str, str]) -> DataFrame:
    seen = rows.select(key, *attributes).distinct()  # few rows are left to compare
    return seen.groupBy(key).agg(*[F.min(a).alias(a) for a in attributes])


def dim_customer(rows: DataFrame) -> DataFrame:
    """One row per customer with the smallest name and address."""
    return _dimension(rows, "customer_id", ("customer_name", "customer_email"))


def dim_product(rows: DataFrame) -> DataFrame:
    return _dimension(rows, "product_id", ("product_name", "category"))


def fact_orders(bronze: DataFrame) -> DataFrame:
    return bronze.select("order_id", F.col("order_date").cast("date").alias("order_date"), *FACT_COLUMNS[2:])


def fact_dimension_coverage(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per dimension: the fact rows, and those among them whose key is null or missing from it."""
    out = None
    for name, key, dimension in (("dim_customer", "customer_id", customers), ("dim_product", "product_id", products)):
        known = dimension.where(F.col(key).isNotNull()).select(key, F.lit(True).alias("known")).distinct()
        keys = fact.groupBy(key).agg(F.count("*").alias("n"))  # one row for a hot key
        counts = keys.join(known, key, "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_rows"),
        ).select(F.lit(name).alias("dimension"), "fact_rows", "missing_rows")
        out = counts if out is None else out.union(counts)
    return out


class MissingKeys(RuntimeError):
    """Fact rows point at keys that a dimension lacks."""


def check_coverage(coverage: DataFrame) -> DataFrame:
    """Raise :class:`MissingKeys` naming each dimension that lacks keys; returns the two rows otherwise."""
    lacking = [f"{r.dimension} lacks the keys of {r.missing_rows} fact rows" for r in coverage.collect() if r.missing_rows]  # two rows
    if lacking:
        raise MissingKeys("; ".join(lacking))
    return coverage


def save_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to ``path``, register it as catalog table ``name`` (replacing it); returns its rows."""
    obs = Observation(f"save_{name}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet").options(path=path, **COMPACT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    metrics = observed(obs, ["rows"])
    return metrics["rows"] if metrics is not None else df.sparkSession.read.parquet(path).count()


def build_silver(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Bring the view, both dimensions and the fact up to date with bronze; returns each table's rows.

    Only bronze days whose files changed since the last build are read.  What was
    built is noted last, so a build that was stopped is done again for the same days.
    """
    bronze = create_bronze_view(spark, lake)
    note = storage.join(lake.state, "silver.json")
    built = storage.read_json(note, default={"days": {}, "astray": False})
    # Spark never writes a file name twice, so a replaced day has other names.
    files = {d.isoformat(): [n for n in storage.list_names(lake.bronze_day(d)) if n.endswith(".parquet")] for d in loaded_days(lake)}
    changed = [d for d in sorted(files.keys() | built["days"].keys()) if files.get(d) != built["days"].get(d)]
    everything = not built["days"] or len(changed) >= len(files)
    if everything:
        rows = bronze
    elif changed:
        rows = with_int_parts(spark.read.option("basePath", lake.bronze_orders).parquet(*[lake.bronze_day(d) for d in changed if d in files] or [lake.bronze_orders]))
        rows = rows.where(F.make_date("year", "month", "day").isin([parse_day(d) for d in changed]))
    else:
        rows = bronze.limit(0)
    rows = rows.withColumn(BRONZE_DAY, F.make_date("year", "month", "day"))
    found = rows.groupBy(BRONZE_DAY).agg(F.count_if(~F.col("order_date").eqNullSafe(F.col(BRONZE_DAY))).alias("astray")).collect()
    emptied = sorted(set(changed) - {r[BRONZE_DAY].isoformat() for r in found})
    # Rows dated otherwise than their bronze day share fact partitions with other days; such a fact is written whole.
    astray = any(r.astray for r in found) or (built["astray"] and not everything)

    def dimension(name: str, of: Callable[..., DataFrame]) -> int:
        by_day = storage.join(lake.silver, BY_DAY, name)
        shares = rows.select(BRONZE_DAY, *of(rows).columns)
        _put_days(shares, by_day, BRONZE_DAY, everything, emptied)
        return save_table(of(spark.read.schema(shares.schema).parquet(by_day)), name, lake.silver_table(name))

    def fact() -> int:
        path = lake.silver_table("fact_orders")
        if everything or astray:
            whole = fact_orders(bronze)
            return save_table(whole.hint("rebalance", "order_date") if astray else whole, "fact_orders", path, ["order_date"])
        _put_days(fact_orders(rows), path, "order_date", False, emptied)
        register(spark, "fact_orders", path)
        return read_fact(spark, lake).count()

    jobs = {"dim_customer": lambda: dimension("dim_customer", dim_customer), "dim_product": lambda: dimension("dim_product", dim_product), "fact_orders": fact}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:  # the tables are independent: together they fill the cluster
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        counts = {name: future.result() for name, future in futures.items()}
    storage.write_json(note, {"days": files, "astray": astray})
    return counts


def _put_days(rows: DataFrame, path: str, by: str, everything: bool, emptied: list[str]) -> None:
    """Replace the days of ``rows`` in the table kept by day at ``path`` (or all of it), and clear the ``emptied`` ones."""
    if everything:
        rows.write.mode("overwrite").options(**COMPACT).partitionBy(by).parquet(path)
        return
    overwrite_partitions(rows, path, [by])
    clear_partitions(rows.sparkSession, rows.drop(by).schema, [storage.join(path, f"{by}={day}") for day in emptied])


def register(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at the Parquet files in ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, "parquet")


def read_fact(spark: SparkSession, lake: Lake) -> DataFrame:
    """The fact table; its schema is declared, so a table without rows (and files) reads as empty."""
    return spark.read.schema(FACT_SCHEMA).parquet(lake.silver_table("fact_orders")).select(*FACT_COLUMNS)


def read_silver(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    if name == "fact_orders":
        return read_fact(spark, lake)
    return spark.read.parquet(lake.silver_table(name))


def silver_table_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of each silver table, counted by Spark from the written tables."""
    counts = [read_silver(spark, lake, t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for t in SILVER_TABLES]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def day_health(fact: DataFrame, day) -> DataFrame:
    """One row: the day, its fact rows, ``OK`` or ``FAIL``, and the message."""
    d = parse_day(day)
    rows = F.count(F.lit(1))
    return fact.where(F.col("order_date") == F.lit(d)).agg(rows.alias("rows")).select(
        F.lit(d).alias("check_day"),
        "rows",
        F.when(F.col("rows") >= 1, "OK").otherwise("FAIL").alias("status"),
        F.when(F.col("rows") >= 1, F.format_string("OK: %d rows for %s", F.col("rows"), F.lit(d.isoformat())))
        .otherwise(F.lit(f"FAIL: no rows for {d.isoformat()}")).alias("message"),
    )


def check_day(fact: DataFrame, day) -> int:
    """Raise :class:`HealthCheckFailed` when the day has no fact rows; returns the row count."""
    row = day_health(fact, day).first()
    if row.status != "OK":
        raise HealthCheckFailed(row.message)
    return int(row.rows)
