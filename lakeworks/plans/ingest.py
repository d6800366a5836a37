"""Idempotent, audited file ingestion for a table of URL requests.

Each request lands a URL's body at ``raw/files/<source_id>/<run_date>/<file
name>`` unless a file is already there, and writes one manifest row.  The
requests of a run act one at a time in (requested_at, request_id) order, so
per landing path:

* a path exists before a request if it was in the landing area, or an
  earlier request of the run got a 200 (that request was fetched, since
  nothing existed before it, or it was forced);
* an unforced request on an existing path is ``SKIP`` with the current size;
* otherwise the URL is fetched: 200 is ``OK`` and replaces the file, any other
  code (or no answer) is ``FAIL`` and lands nothing.

These rules need only running flags over the requests of one path, so they
are computed with window functions over request metadata and the responses'
codes, sizes and checksums.  Bodies are read only for the file each path finally
holds, and go to a :class:`~lakeworks.sources.landing.LandingStore`, which keeps
them by their exact path.

Responses come from a table with one row per URL (:func:`ingest`), or from the
network (:func:`ingest_over_http`).  Every answer from the network is logged before
anything else happens to it: a task or a run that is started again goes on with
the answers it already has.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.dates import ntz_literal, parse_timestamp
from lakeworks.functions.text import escapes_root, landing_path
from lakeworks.session import shared_root
from lakeworks.sources import storage
from lakeworks.sources.landing import LandingStore

SOURCE_TYPE = "http-file"
MANIFEST_COLUMNS = ["request_id", "run_ts", "source_type", "source_id", "input_url", "out_path", "rows", "bytes",
                    "checksum", "status", "note"]
MANIFEST_SCHEMA = ("request_id bigint, run_ts timestamp_ntz, source_type string, source_id string, input_url string, "
                   "out_path string, rows bigint, bytes bigint, checksum string, status string, note string, run_id string")
FETCHED_SCHEMA = "request_id bigint, status_code int, body_bytes bigint, sha256 string"
FETCH_TIMEOUT_SECONDS = 30
# Folder below the landing root with each run's answers from the network, one file per GET.
FETCHED_DIR = "_fetched"


class IngestFailed(RuntimeError):
    """Some requests failed; the manifest rows were written first and are in ``rows``."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def with_targets(requests: DataFrame) -> DataFrame:
    """Add ``out_path`` (exact, case kept) and ``bad_path`` (would leave the raw root)."""
    path = landing_path("source_id", "run_date", "url")
    return requests.withColumn("out_path", path).withColumn(
        "bad_path", escapes_root(F.col("source_id")) | escapes_root(F.substring_index(path, "/", -1))
        | F.col("source_id").contains("/")
    )


def response_facts(responses: DataFrame) -> DataFrame:
    """Per URL: status code, body size and SHA-256 (64 lower-case hex digits), computed once per body."""
    return responses.select(
        "url", "status_code", F.octet_length("body").cast("bigint").alias("body_bytes"), F.sha2("body", 256).alias("sha256")
    )


def decide(requests: DataFrame, facts: DataFrame, landed: DataFrame) -> DataFrame:
    """Outcome of every request (status, bytes, checksum, note) and whether it is its path's final OK.

    ``facts`` has status_code, body_bytes and sha256 per url, or per request_id where each request got its own answer.
    """
    key = "request_id" if "request_id" in facts.columns else "url"
    existing = landed.select("out_path", F.col("bytes").alias("landed_bytes"), F.lit(True).alias("pre_exists"))
    reqs = with_targets(requests)
    joined = reqs.join(facts, key, "left").join(existing, "out_path", "left")
    w = Window.partitionBy("out_path").orderBy("requested_at", "request_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("out_path")
    position = F.struct("requested_at", "request_id")
    got_200 = F.coalesce(F.col("status_code") == 200, F.lit(False)) & ~F.col("bad_path")
    exists_before = F.coalesce(F.col("pre_exists"), F.lit(False)) | F.coalesce(F.max(got_200).over(before), F.lit(False))
    staged = (
        joined.withColumn("exists_before", exists_before)
        .withColumn("fetched", (F.col("force") | ~F.col("exists_before")) & ~F.col("bad_path"))
        .withColumn("ok", F.col("fetched") & got_200)
    )
    size_before = F.coalesce(F.last(F.when(F.col("ok"), F.col("body_bytes")), ignorenulls=True).over(before),
                             F.col("landed_bytes"))
    status = (F.when(F.col("bad_path"), "FAIL").when(~F.col("fetched"), "SKIP")
              .when(F.col("ok"), "OK").otherwise("FAIL"))
    note = (F.when(F.col("bad_path"), "path leaves the raw root")
            .when(~F.col("fetched"), "already exists")
            .when(F.col("ok"), F.lit(None))
            .when(F.col("status_code").isNull(), "no response")
            .otherwise(F.format_string("HTTP %d", F.col("status_code"))))
    return staged.select(
        "request_id", "requested_at", "source_id", "url", "out_path",
        status.alias("status"),
        F.when(status == "SKIP", size_before).when(status == "OK", F.col("body_bytes")).cast("bigint").alias("bytes"),
        F.when(status == "OK", F.col("sha256")).alias("checksum"),
        note.cast("string").alias("note"),
        (F.col("ok") & (position == F.max(F.when(F.col("ok"), position)).over(whole))).alias("final_ok"),
    )


def manifest_rows(decisions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return decisions.select(
        "request_id",
        ntz_literal(run_ts).alias("run_ts"),
        F.lit(SOURCE_TYPE).alias("source_type"),
        "source_id",
        F.col("url").alias("input_url"),
        "out_path",
        F.lit(None).cast("bigint").alias("rows"),
        "bytes",
        "checksum",
        "status",
        "note",
    )


def read_manifest(spark: SparkSession, manifest: str, run_id: str) -> DataFrame:
    """The manifest rows of one run; only that run's files are read."""
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)
    return rows.where(F.col("run_id") == run_id).select(*MANIFEST_COLUMNS)


class IngestRun:
    """What one ingestion run did: its manifest rows and the files it landed."""

    def __init__(self, rows: DataFrame, landed: DataFrame, fetched: DataFrame | None = None):
        self.rows = rows
        self.landed = landed
        self.fetched = fetched


def ingest(spark: SparkSession, requests: DataFrame, responses: DataFrame, landed: DataFrame, root: str,
           manifest: str, run_ts, raise_on_failure: bool = True, run_id: str | None = None) -> IngestRun:
    """Run one ingestion: land files under ``root``, append manifest rows to ``manifest``.

    ``responses`` stands for the network (url, status_code, body); ``landed`` lists
    the files already present (out_path, bytes).  The decisions are checkpointed
    once (to the shared checkpoint folder), so landing and the manifest see the
    same outcomes.  With failures and ``raise_on_failure``, raises
    :class:`IngestFailed` after the manifest is written.
    """
    def bodies(files: DataFrame) -> DataFrame:
        return responses.select("url", "body").join(files.select("url", "sha256"), "url")

    return _land_and_log(spark, requests, response_facts(responses), bodies, landed, root, manifest, run_ts, raise_on_failure,
                         run_id or f"run-{uuid.uuid4().hex}")


def _land_and_log(spark: SparkSession, requests: DataFrame, facts: DataFrame, bodies: Callable[[DataFrame], DataFrame], landed: DataFrame,
                  root: str, manifest: str, run_ts, raise_on_failure: bool, run_id: str) -> IngestRun:
    ts = parse_timestamp(run_ts)
    shared_root(spark)
    decisions = decide(requests, facts, landed).checkpoint(eager=True)
    files = decisions.where("final_ok").select("out_path", "bytes", F.col("checksum").alias("sha256"), "request_id", "url")
    LandingStore(root).add(files, bodies, run_id, ts)
    manifest_rows(decisions, ts).withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(manifest)
    rows = read_manifest(spark, manifest, run_id)
    if raise_on_failure and rows.where(F.col("status") == "FAIL").limit(1).count():
        raise IngestFailed("some requests failed; see the manifest", rows)
    return IngestRun(rows, files.select("out_path", "bytes", "sha256"))


def landed_after(landed: DataFrame, run: IngestRun) -> DataFrame:
    """The landing area after a run (out_path, bytes, sha256): earlier files, with the run's files replacing theirs."""
    old = landed.join(run.landed.select("out_path"), "out_path", "left_anti").select(
        "out_path", "bytes", F.lit(None).cast("string").alias("sha256"))
    return old.unionByName(run.landed)


def fetch_needed(requests: DataFrame, landed: DataFrame, log: str, fetch: Callable[[str], tuple[int, bytes]] | None = None) -> DataFrame:
    """Fetch what has to be fetched, on the executors; one row of status code, size and checksum per GET.

    The requests of a landing path act one after another: one is fetched if it is
    forced or if its file is neither landed nor fetched successfully before it.
    ``fetch(url) -> (status_code, body)`` is by default an HTTP GET with a 30 s
    timeout; a URL that can't be reached gets no status code.  Each answer is
    written to the folder ``log`` first, and a request that has one there is not
    fetched again: evaluating the result twice, or after a lost executor, repeats
    no GET but one that was still under way.  No task holds more than one body.
    """
    get = fetch or _http_get

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, exists = None, False
        for batch in batches:
            got = []
            for r in batch.itertuples():
                if r.out_path != path:
                    path, exists = r.out_path, r.landed
                if exists and not r.force:
                    continue
                answer = _fetched(log, r.request_id) or _fetch(log, r.request_id, r.url, get)
                exists = exists or answer["status_code"] == 200
                got.append((r.request_id, answer["status_code"], answer["body_bytes"], answer["sha256"]))
            yield pd.DataFrame(got, columns=["request_id", "status_code", "body_bytes", "sha256"]).astype(
                {"status_code": "Int32", "body_bytes": "Int64"})

    there = landed.select("out_path", F.lit(True).alias("landed")).distinct()
    todo = with_targets(requests).where(~F.col("bad_path")).join(there, "out_path", "left").withColumn("landed", F.coalesce("landed", F.lit(False)))
    in_turn = todo.repartition("out_path").sortWithinPartitions("out_path", "requested_at", "request_id")
    return in_turn.select("out_path", "request_id", "url", "force", "landed").mapInPandas(run, FETCHED_SCHEMA)


def _fetched(log: str, request_id: int) -> dict | None:
    return storage.read_json(storage.join(log, f"{request_id}.json"))


def _fetch(log: str, request_id: int, url: str, get: Callable[[str], tuple[int, bytes]]) -> dict:
    try:
        code, body = get(url)
    except Exception:  # unreachable, timed out or refused
        code, body = None, None
    answer = {"status_code": code, "body_bytes": None, "sha256": None}
    if code == 200:
        answer |= {"body_bytes": len(body), "sha256": hashlib.sha256(body).hexdigest()}
        storage.write_bytes_atomic(storage.join(log, f"{request_id}.body"), body)
    storage.write_json(storage.join(log, f"{request_id}.json"), answer)  # last: it says that the answer is complete
    return answer


def ingest_over_http(spark: SparkSession, requests: DataFrame, landed: DataFrame, root: str, manifest: str, run_ts,
                     fetch: Callable[[str], tuple[int, bytes]] | None = None, raise_on_failure: bool = True,
                     run_id: str | None = None) -> IngestRun:
    """Ingest from the requests alone: decide what to skip, fetch the rest once, land and log what came.

    Files and manifest come from the logged answers, so they agree even if a URL
    returns something else each time.  Pass the ``run_id`` of a run that was stopped
    before its manifest rows to finish it with the answers it has.  The run's
    ``fetched`` has one row per GET.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    log = storage.join(root, FETCHED_DIR, run_id)
    facts = fetch_needed(requests, landed, log, fetch).checkpoint(eager=True)

    def bodies(files: DataFrame) -> DataFrame:
        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for r in batch.itertuples():
                    yield pd.DataFrame({"sha256": [r.sha256], "body": [storage.read_bytes(storage.join(log, f"{r.request_id}.body"))]})

        return files.select("request_id", "sha256").mapInPandas(read, "sha256 string, body binary")

    run = _land_and_log(spark, requests, facts, bodies, landed, root, manifest, run_ts, raise_on_failure, run_id)
    return IngestRun(run.rows, run.landed, facts)


def _http_get(url: str) -> tuple[int, bytes]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=FETCH_TIMEOUT_SECONDS) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, b""
