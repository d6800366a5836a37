"""The landing area: files kept by their exact path, whatever the path looks like.

File systems limit the length of names and some ignore case, so paths are data
here, not file names.  Two Parquet tables below one root hold them:

``paths/run_id=<run>/``   out_path, bytes, sha256 and landed_at of every file a run landed
``bodies/run_id=<run>/``  sha256 and body; equal contents are stored once

A run writes its bodies first, then its paths, so a path never leads to half a
file; the same run done again replaces what it wrote before.  A path's content is
what the latest run landed there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import ntz_literal
from lakeworks.operators.dedup import latest_per_key
from lakeworks.sources import storage

PATHS_SCHEMA = "out_path string, bytes bigint, sha256 string, landed_at timestamp_ntz, run_id string"
BODIES_SCHEMA = "sha256 string, body binary, run_id string"


class LandingStore:
    def __init__(self, root: str):
        self.root = root

    def _table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = storage.join(self.root, name)
        return spark.read.schema(schema).parquet(path) if storage.exists(path) else spark.createDataFrame([], schema)

    def paths(self, spark: SparkSession, before_run: str | None = None) -> DataFrame:
        """out_path, bytes and sha256 of every landed file; optionally only of runs whose id sorts before ``before_run``."""
        rows = self._table(spark, "paths", PATHS_SCHEMA)
        if before_run is not None:
            rows = rows.where(F.col("run_id") < before_run)
        return latest_per_key(rows, "out_path", "landed_at", "run_id").select("out_path", "bytes", "sha256")

    def read(self, spark: SparkSession, paths: DataFrame | None = None) -> DataFrame:
        """``paths`` (default: all) with sha256 and body; paths that never landed are left out."""
        files = self.paths(spark)
        if paths is not None:
            files = paths.join(files.select("out_path", "sha256"), "out_path")
        return files.join(self._table(spark, "bodies", BODIES_SCHEMA).select("sha256", "body"), "sha256")

    def add(self, files: DataFrame, bodies: Callable[[DataFrame], DataFrame], run_id: str, landed_at: dt.datetime) -> None:
        """Land ``files`` (out_path, bytes, sha256 and what ``bodies`` needs, one row per path).

        ``bodies`` turns those rows whose content is new to the store into sha256 and body.
        """
        spark = files.sparkSession
        known = self._table(spark, "bodies", BODIES_SCHEMA).where(F.col("run_id") != run_id).select("sha256")
        new = files.dropDuplicates(["sha256"]).join(known, "sha256", "left_anti")
        target = lambda table: storage.join(self.root, table, f"run_id={run_id}")
        bodies(new).select("sha256", "body").write.mode("overwrite").parquet(target("bodies"))
        files.select("out_path", "bytes", "sha256", ntz_literal(landed_at).alias("landed_at")).write.mode("overwrite").parquet(target("paths"))
