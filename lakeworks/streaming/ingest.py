"""Ingestion of URL requests arriving on a stream.

Each micro-batch of requests is ingested as one run (see
:mod:`lakeworks.plans.ingest`): its files are landed and its manifest rows
appended.  A batch sees the landing area as the earlier batches left it:
the files listed at the start plus every file that the landing store has from
previous batches.  A replayed batch whose manifest rows already exist is skipped; one that stopped before that is
done again from the start, as if it had landed nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeworks.plans.ingest import ingest, read_manifest
from lakeworks.sources import storage
from lakeworks.sources.landing import LandingStore


def _run_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def landing_area(spark: SparkSession, initial: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Files present before a batch: the initial listing, replaced by the latest write of each path by earlier batches."""
    latest = LandingStore(root).paths(spark, before_run=_run_name(batch_id)).select("out_path", "bytes")
    return initial.join(latest.select("out_path"), "out_path", "left_anti").select("out_path", "bytes").unionByName(latest)


def ingest_stream(requests: DataFrame, responses: DataFrame, initial_landed: DataFrame, root: str, manifest: str,
                  checkpoint: str, clock: Callable[[], dt.datetime] = dt.datetime.now, once: bool = True) -> StreamingQuery:
    """Ingest every micro-batch of ``requests``; returns the streaming query."""
    spark = requests.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_id = _run_name(batch_id)
        if storage.exists(manifest) and not read_manifest(spark, manifest, run_id).isEmpty():
            return
        batch = batch.persist()
        try:
            ingest(spark, batch, responses, landing_area(spark, initial_landed, root, batch_id), root, manifest, clock(),
                   raise_on_failure=False, run_id=run_id)
        finally:
            batch.unpersist()

    query = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True).start() if once else query.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
