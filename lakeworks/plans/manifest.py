"""Reports over the ingestion audit manifest and the landing area.

Also the ingestion jobs over a folder of source tables: the requests, the
response table standing in for the network, and the listing of files
already landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.plans.ingest import IngestRun, ingest, landed_after, with_targets
from lakeworks.plans.landed_csv import load_landed_files
from lakeworks.session import fresh_folder
from lakeworks.sources import storage
from lakeworks.sources.landing import LandingStore
from lakeworks.sources.tables import read_table

# Rank of a status when manifest rows tie on run_ts: OK first, then SKIP, then FAIL.
STATUS_RANK = {"OK": 0, "SKIP": 1, "FAIL": 2}
HISTORY_COLUMNS = ["out_path", "run_ts", "source_id", "input_url", "status", "bytes", "checksum", "note"]


def _status_rank(col: str = "status") -> Column:
    rank = F.lit(len(STATUS_RANK))
    for status, value in reversed(list(STATUS_RANK.items())):
        rank = F.when(F.col(col) == status, value).otherwise(rank)
    return rank


def _latest_per_path(rows: DataFrame) -> DataFrame:
    """Per out_path: latest run_ts, then OK/SKIP/FAIL, then smallest input_url; remaining ties by the other columns."""
    ties = [F.asc_nulls_last(c) for c in ("source_id", "bytes", "checksum", "note", "source_type", "rows")]
    w = Window.partitionBy("out_path").orderBy(F.desc("run_ts"), _status_rank(), F.asc("input_url"), *ties)
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def manifest_latest_per_path(history: DataFrame) -> DataFrame:
    """Latest distinct manifest row per out_path, with the number of distinct rows of the path."""
    distinct = history.distinct()
    counts = distinct.groupBy("out_path").agg(F.count(F.lit(1)).alias("history_rows"))
    return _latest_per_path(distinct).join(counts, "out_path").select(*HISTORY_COLUMNS, "history_rows")


def manifest_landed_reconciliation(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare the latest OK/SKIP manifest row of each path with the files present."""
    logged = _latest_per_path(history.where(F.col("status").isin("OK", "SKIP")).distinct()).select(
        "out_path", F.col("bytes").alias("manifest_bytes"), F.lit(True).alias("_in_manifest"))
    present = landed.select("out_path", F.col("bytes").alias("landed_bytes"), F.lit(True).alias("_on_disk"))
    both = logged.join(present, "out_path", "full")
    state = (F.when(F.col("_in_manifest").isNull(), "unlogged_file")
             .when(F.col("_on_disk").isNull(), "missing_file")
             .when(F.col("manifest_bytes").isNotNull() & (F.col("manifest_bytes") == F.col("landed_bytes")), "match")
             .otherwise("size_mismatch"))
    return both.select("out_path", "manifest_bytes", "landed_bytes", state.alias("state"))


def ingest_outcomes_by_source_day(history: DataFrame) -> DataFrame:
    rows = history.distinct()
    return rows.groupBy("source_id", F.to_date("run_ts").alias("run_day")).agg(
        F.count_if(F.col("status") == "OK").alias("ok_rows"),
        F.count_if(F.col("status") == "SKIP").alias("skip_rows"),
        F.count_if(F.col("status") == "FAIL").alias("fail_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == "OK", F.col("bytes"))), F.lit(0)).cast("bigint").alias("ok_bytes"),
    )


def landed_file_inventory(landed: DataFrame) -> DataFrame:
    """Files, bytes, empty and marker files per (source_id, landed_day) of ``raw/files/<source>/<day>/<name>``."""
    parts = F.split("out_path", "/")
    name = F.substring_index("out_path", "/", -1)
    return landed.groupBy(
        parts.getItem(2).alias("source_id"), F.to_date(parts.getItem(3)).alias("landed_day")
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("bytes") == 0).alias("empty_files"),
        F.count_if(name.startswith("_")).alias("marker_files"),
    )


def ingest_retry_candidates(history: DataFrame) -> DataFrame:
    """Paths whose latest manifest row is a failure: what to request again, with how often it failed."""
    distinct = history.distinct()
    failures = (distinct.where(F.col("status") == "FAIL").groupBy("out_path")
                .agg(F.count(F.lit(1)).alias("fail_rows")))
    latest = _latest_per_path(distinct).where(F.col("status") == "FAIL")
    return latest.join(failures, "out_path").select(
        "out_path", "source_id", "input_url", F.col("run_ts").alias("last_run_ts"), "note", "fail_rows")


def url_target_collisions(requests: DataFrame) -> DataFrame:
    """Landing paths reached by two or more distinct URLs, with the URLs (sorted by code point)."""
    targets = with_targets(requests).groupBy("out_path", "url").agg(F.count(F.lit(1)).alias("_n"))
    return (targets.groupBy("out_path")
            .agg(F.count(F.lit(1)).alias("url_count"), F.sum("_n").cast("bigint").alias("request_count"),
                 F.array_sort(F.collect_list("url")).alias("urls"))
            .where(F.col("url_count") >= 2))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

FIRST_RUN_TS = dt.datetime(2025, 9, 1, 6, 10)
SECOND_RUN_TS = dt.datetime(2025, 9, 2, 6, 10)


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "ingest_requests"), read_table(spark, data_dir, "url_responses"),
            read_table(spark, data_dir, "landed_files").select("out_path", "bytes"))


def _first_run(spark: SparkSession, data_dir: str) -> tuple[IngestRun, str, DataFrame]:
    requests, responses, landed = _inputs(spark, data_dir)
    root = fresh_folder(spark, "ingest")
    run = ingest(spark, requests, responses, landed, root, storage.join(root, "manifest"), FIRST_RUN_TS,
                 raise_on_failure=False)
    return run, root, landed


def run_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first_run(spark, data_dir)[0].rows


def run_ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    first, root, landed = _first_run(spark, data_dir)
    requests, responses, _ = _inputs(spark, data_dir)
    area = landed_after(landed, first).select("out_path", "bytes")
    second = ingest(spark, requests, responses, area, root, storage.join(root, "manifest"), SECOND_RUN_TS,
                    raise_on_failure=False)
    return second.rows


def run_ingest_landed_area(spark: SparkSession, data_dir: str) -> DataFrame:
    first, _, landed = _first_run(spark, data_dir)
    return landed_after(landed, first)


def run_bronze_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all requested files, then load their CSV records into one typed table."""
    root = _first_run(spark, data_dir)[1]
    return load_landed_files(spark, LandingStore(root), storage.join(root, "bronze"), storage.join(root, "quarantine"))


def run_url_target_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_target_collisions(read_table(spark, data_dir, "ingest_requests"))


def run_manifest_latest_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_latest_per_path(read_table(spark, data_dir, "ingest_history"))


def run_manifest_landed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_landed_reconciliation(read_table(spark, data_dir, "ingest_history"),
                                          read_table(spark, data_dir, "landed_files"))


def run_ingest_outcomes_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_outcomes_by_source_day(read_table(spark, data_dir, "ingest_history"))


def run_ingest_retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_retry_candidates(read_table(spark, data_dir, "ingest_history"))


def run_landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_file_inventory(read_table(spark, data_dir, "landed_files"))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

_TARGETS_SQL = """
targets AS (
  SELECT *, 'raw/files/' || source_id || '/' || strftime(run_date, '%Y-%m-%d') || '/'
            || coalesce(nullif(regexp_extract(url, '[^/]*$'), ''), 'download.bin') AS out_path
  FROM ingest_requests)"""

_DECISIONS_SQL = """
WITH """ + _TARGETS_SQL + """,
facts AS (SELECT url, status_code, CAST(octet_length(body) AS BIGINT) AS body_bytes, sha256(body) AS sha FROM url_responses),
j AS (
  SELECT t.*, f.status_code, f.body_bytes, f.sha, l.bytes AS landed_bytes, l.out_path IS NOT NULL AS pre_exists,
         coalesce(f.status_code = 200, false) AS got_200
  FROM targets t LEFT JOIN facts f USING (url) LEFT JOIN {landed} l USING (out_path)),
e AS (
  SELECT *, pre_exists OR coalesce(max(got_200) OVER (PARTITION BY out_path ORDER BY requested_at, request_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS exists_before
  FROM j),
o AS (SELECT *, force OR NOT exists_before AS fetched, (force OR NOT exists_before) AND got_200 AS ok FROM e),
d AS (
  SELECT *, coalesce(last(CASE WHEN ok THEN body_bytes END IGNORE NULLS) OVER (
                       PARTITION BY out_path ORDER BY requested_at, request_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), landed_bytes) AS size_before,
            ok AND NOT coalesce(max(ok) OVER (PARTITION BY out_path ORDER BY requested_at, request_id
                                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS final_ok
  FROM o)"""

_MANIFEST_SELECT = """
SELECT request_id, TIMESTAMP '{ts}' AS run_ts, 'http-file' AS source_type, source_id, url AS input_url, out_path,
       CAST(NULL AS BIGINT) AS rows,
       CASE WHEN NOT fetched THEN size_before WHEN ok THEN body_bytes END AS bytes,
       CASE WHEN ok THEN sha END AS checksum,
       CASE WHEN NOT fetched THEN 'SKIP' WHEN ok THEN 'OK' ELSE 'FAIL' END AS status,
       CASE WHEN NOT fetched THEN 'already exists' WHEN ok THEN NULL
            WHEN status_code IS NULL THEN 'no response' ELSE 'HTTP ' || status_code END AS note
FROM d"""

INGEST_FILES_SQL = _DECISIONS_SQL.format(landed="landed_files") + _MANIFEST_SELECT.format(ts="2025-09-01 06:10:00")

INGEST_LANDED_AREA_SQL = _DECISIONS_SQL.format(landed="landed_files") + """
SELECT out_path, body_bytes AS bytes, sha AS sha256 FROM d WHERE final_ok
UNION ALL
SELECT out_path, bytes, CAST(NULL AS VARCHAR) FROM landed_files WHERE out_path NOT IN (SELECT out_path FROM d WHERE final_ok)
"""

INGEST_RERUN_SQL = (
    "WITH area AS (" + INGEST_LANDED_AREA_SQL + "), second AS (" + _DECISIONS_SQL.format(landed="area") + "\n"
    + _MANIFEST_SELECT.format(ts="2025-09-02 06:10:00") + ") SELECT * FROM second"
)

URL_TARGET_COLLISIONS_SQL = "WITH " + _TARGETS_SQL + """,
pairs AS (SELECT out_path, url, count(*) AS n FROM targets GROUP BY out_path, url)
SELECT out_path, count(*) AS url_count, CAST(sum(n) AS BIGINT) AS request_count, list_sort(list(url)) AS urls
FROM pairs GROUP BY out_path HAVING count(*) >= 2
"""

_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY out_path ORDER BY run_ts DESC,
           CASE status WHEN 'OK' THEN 0 WHEN 'SKIP' THEN 1 WHEN 'FAIL' THEN 2 ELSE 3 END, input_url,
           source_id NULLS LAST, bytes NULLS LAST, checksum NULLS LAST, note NULLS LAST, source_type NULLS LAST,
           rows NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM ingest_history {where})) WHERE rn = 1"""

MANIFEST_LATEST_PER_PATH_SQL = """
WITH latest AS (""" + _LATEST_SQL.format(where="") + """),
counts AS (SELECT out_path, count(*) AS history_rows FROM (SELECT DISTINCT * FROM ingest_history) GROUP BY out_path)
SELECT out_path, run_ts, source_id, input_url, status, bytes, checksum, note, history_rows
FROM latest JOIN counts USING (out_path)
"""

MANIFEST_LANDED_RECONCILIATION_SQL = """
WITH logged AS (""" + _LATEST_SQL.format(where="WHERE status IN ('OK', 'SKIP')") + """)
SELECT coalesce(m.out_path, l.out_path) AS out_path, m.bytes AS manifest_bytes, l.bytes AS landed_bytes,
       CASE WHEN m.out_path IS NULL THEN 'unlogged_file' WHEN l.out_path IS NULL THEN 'missing_file'
            WHEN m.bytes IS NOT NULL AND m.bytes = l.bytes THEN 'match' ELSE 'size_mismatch' END AS state
FROM logged m FULL OUTER JOIN landed_files l ON m.out_path = l.out_path
"""

INGEST_OUTCOMES_BY_SOURCE_DAY_SQL = """
SELECT source_id, CAST(run_ts AS DATE) AS run_day,
       count(*) FILTER (WHERE status = 'OK') AS ok_rows, count(*) FILTER (WHERE status = 'SKIP') AS skip_rows,
       count(*) FILTER (WHERE status = 'FAIL') AS fail_rows,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 'OK'), 0) AS BIGINT) AS ok_bytes
FROM (SELECT DISTINCT * FROM ingest_history) GROUP BY 1, 2
"""

LANDED_FILE_INVENTORY_SQL = """
SELECT split_part(out_path, '/', 3) AS source_id, CAST(split_part(out_path, '/', 4) AS DATE) AS landed_day,
       count(*) AS files, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) FILTER (WHERE bytes = 0) AS empty_files,
       count(*) FILTER (WHERE starts_with(regexp_extract(out_path, '[^/]*$'), '_')) AS marker_files
FROM landed_files GROUP BY 1, 2
"""

INGEST_RETRY_CANDIDATES_SQL = """
WITH latest AS (""" + _LATEST_SQL.format(where="") + """),
failures AS (SELECT out_path, count(*) AS fail_rows FROM (SELECT DISTINCT * FROM ingest_history)
             WHERE status = 'FAIL' GROUP BY out_path)
SELECT out_path, source_id, input_url, run_ts AS last_run_ts, note, fail_rows
FROM latest JOIN failures USING (out_path) WHERE status = 'FAIL'
"""
