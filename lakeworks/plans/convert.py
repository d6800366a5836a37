"""Format conversion: a CSV file with a header -> Parquet.

Column types are inferred the way a dataframe library reads CSV: a column
whose values are all whole numbers becomes ``bigint``, one whose values are
all numbers becomes ``double``, anything else stays text (so ISO dates stay
``YYYY-MM-DD`` strings); empty fields are null.  The inference is one
aggregation over the file, run by Spark, followed by casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.observe import observed
from lakeworks.sources import storage

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
# Spark's own cast also takes type suffixes, as in 12D, which are codes here.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).csv(path))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to bigint or double where every non-null value allows it."""
    if not df.columns:
        return df
    checks = []
    for i, c in enumerate(df.columns):
        v = F.col(c)
        whole = v.isNull() | (v.rlike(WHOLE_NUMBER) & F.expr(f"try_cast(`{c}` AS BIGINT)").isNotNull())
        number = v.isNull() | v.rlike(NUMBER) & F.expr(f"try_cast(`{c}` AS DOUBLE)").isNotNull()
        checks += [F.bool_and(whole).alias(f"w{i}"), F.bool_and(number).alias(f"n{i}"),
                   F.count(v).alias(f"c{i}")]
    facts = df.agg(*checks).first()
    casts = []
    for i, c in enumerate(df.columns):
        if facts[f"c{i}"] == 0:
            casts.append(F.col(c).cast("double").alias(c))
        elif facts[f"w{i}"]:
            casts.append(F.trim(F.col(c)).cast("bigint").alias(c))
        elif facts[f"n{i}"]:
            casts.append(F.col(c).cast("double").alias(c))
        else:
            casts.append(F.col(c))
    return df.select(*casts)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, fallback: DataFrame | None = None) -> int:
    """Convert ``src`` (or ``fallback`` when ``src`` is missing) to Parquet at ``dst``; returns the rows written."""
    if storage.exists(src):
        df = infer_types(read_csv_text(spark, src))
    elif fallback is not None:
        df = fallback
    else:
        raise FileNotFoundError(src)
    obs = Observation("converted")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(dst)
    metrics = observed(obs, ["rows"])
    return metrics["rows"] if metrics is not None else spark.read.parquet(dst).count()
