"""Merging the many small files that appending leaves in a partitioned dataset."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.rewrite import finish_rewrite, overwrite_partitions, rewrite
from lakeworks.plans.partitions import file_inventory
from lakeworks.sources import storage

FILE_BYTES = 256 << 20
PART = "_part"


def _files(spark: SparkSession, dataset: str) -> dict[str, tuple[int, int]]:
    """Number and bytes of each partition's files."""
    per_partition = file_inventory(spark, dataset).groupBy("partition").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    return {r.partition: (r.n, r.bytes) for r in per_partition.collect()}


def compact(spark: SparkSession, dataset: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Leave each partition of ``dataset`` only as many files as its size calls for; rows stay as they are.

    Returns partition, files_before and files_after.  Partitions that have no file
    too many are neither read nor written.  A run that was stopped is finished by
    the next one.
    """
    def put(rows: DataFrame) -> None:
        by = [c for c in rows.columns if c.startswith(PART + ".")]
        names = [c.removeprefix(PART + ".") for c in by]
        dealt = rows.repartition(*[f"`{c}`" for c in by], PART).drop(PART)  # one task, and so one file, for each part
        overwrite_partitions(dealt.withColumnsRenamed(dict(zip(by, names))), dataset, names)

    finish_rewrite(spark, dataset, put)
    before = _files(spark, dataset)
    parts = {p: math.ceil(size / file_bytes) or 1 for p, (n, size) in before.items()}
    crowded = [p for p, (n, _) in before.items() if n > parts[p]]
    after = before
    if crowded:
        rows = spark.read.option("mergeSchema", True).parquet(*[storage.join(dataset, p) for p in crowded])
        path = F.col("_metadata.file_path")
        # Folder names as text, so that they are written again just as they were.
        keys = {f"{PART}.{k}": F.regexp_extract(path, rf"/{k}=([^/]*)/", 1) for k in (f.split("=")[0] for f in crowded[0].split("/"))}
        several = [x for p in crowded if parts[p] > 1 for x in (F.lit(p), F.lit(parts[p]))]
        folder = F.concat_ws("/", *[F.concat(F.lit(k.removeprefix(PART + ".") + "="), v) for k, v in keys.items()])
        n = F.coalesce(F.create_map(*several)[folder], F.lit(1)) if several else F.lit(1)
        rewrite(rows.withColumns(keys | {PART: F.pmod(F.xxhash64(*rows.columns), n).cast("int")}), dataset, put)
        after = _files(spark, dataset)
    return spark.createDataFrame([(p, n, after[p][0]) for p, (n, _) in sorted(before.items())], "partition string, files_before bigint, files_after bigint")
