"""Replacing parts of a stored table by rows computed from the table itself.

Spark can't overwrite what it is reading, and a stop while old files make room for
new ones would lose rows.  So the new rows are written down in full first, and a
small state file says that they are waiting; whoever comes next puts them in place
again from that copy, which changes nothing where it was done already.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeworks.sources import storage

STATE = "_rewrite.json"
PARALLEL_FOLDERS = 8
# Names and addresses take much less room with it than with Spark's usual compression.
COMPACT = {"compression": "zstd"}


def finish_rewrite(spark: SparkSession, folder: str, put: Callable[[DataFrame], None]) -> None:
    """Put in place what a stopped rewrite of ``folder`` left waiting, if anything."""
    state = storage.read_json(storage.join(folder, STATE), default={})
    if state.get("waiting"):
        put(spark.read.parquet(storage.join(folder, state["waiting"])))
        storage.write_json(storage.join(folder, STATE), {})


def rewrite(rows: DataFrame, folder: str, put: Callable[[DataFrame], None], by: Iterable[str] = ()) -> None:
    """Write ``rows`` down below ``folder``, then ``put`` them in place; ``rows`` may read what ``put`` overwrites.

    With ``by``, the copy is partitioned, so that ``put`` can pick rows by these columns without reading all.

    Nothing else may write those parts before it has ended or been finished.
    """
    name = f"_rewrite-{uuid.uuid4().hex[:12]}"
    copy = storage.join(folder, name)
    rows.write.partitionBy(*by).parquet(copy)
    storage.write_json(storage.join(folder, STATE), {"waiting": name})
    finish_rewrite(rows.sparkSession, folder, put)
    storage.remove_tree(copy)


def overwrite_partitions(rows: DataFrame, dataset: str, by: Iterable[str]) -> None:
    """Replace exactly the partitions that ``rows`` have; all other folders stay untouched."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**COMPACT).partitionBy(*by).parquet(dataset))


def overwrite_folders(folders: dict[str, DataFrame], write: Callable[[DataFrame, str], None]) -> None:
    """``write`` small folders side by side, each replaced as a whole."""
    with ThreadPoolExecutor(PARALLEL_FOLDERS) as pool:
        list(pool.map(lambda path: write(folders[path], path), folders))


def clear_partitions(spark: SparkSession, schema: StructType, folders: Iterable[str]) -> None:
    """Leave only an empty Parquet file in each of ``folders``."""
    nothing = spark.createDataFrame([], schema).coalesce(1)
    overwrite_folders(dict.fromkeys(folders, nothing), lambda df, path: df.write.mode("overwrite").parquet(path))
