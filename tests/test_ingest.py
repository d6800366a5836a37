import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import manifest as M
from lakeworks.plans.ingest import IngestFailed, ingest, ingest_over_http, landed_after
from lakeworks.plans.landed_csv import load_landed_files
from lakeworks.sources.landing import LandingStore
from lakeworks.sources.tables import read_table

from conftest import assert_same_rows, data_dir

RUN_TS = dt.datetime(2025, 9, 1, 6, 10)
REQUEST_TYPES = "request_id bigint, source_id string, url string, run_date date, force boolean, requested_at timestamp_ntz"


def file_name(url):
    return url.rsplit("/", 1)[-1] or "download.bin"


def simulate(requests, responses, landed):
    """Process requests one at a time, exactly as written in the rules, with a dict as the file system."""
    files = dict(landed)
    answers = {r["url"]: r for r in responses}
    out = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        path = f"raw/files/{r['source_id']}/{r['run_date'].isoformat()}/{file_name(r['url'])}"
        if path in files and not r["force"]:
            out[r["request_id"]] = (path, "SKIP", files[path][0], None, "already exists")
            continue
        answer = answers.get(r["url"])
        if answer is None:
            out[r["request_id"]] = (path, "FAIL", None, None, "no response")
        elif answer["status_code"] != 200:
            out[r["request_id"]] = (path, "FAIL", None, None, f"HTTP {answer['status_code']}")
        else:
            body = bytes(answer["body"])
            digest = hashlib.sha256(body).hexdigest()
            files[path] = (len(body), digest)
            out[r["request_id"]] = (path, "OK", len(body), digest, None)
    return out, files


def run_and_compare(spark, tmp_path, requests_df, responses_df, landed_df):
    root = str(tmp_path / "lake")
    run = ingest(spark, requests_df, responses_df, landed_df, root, str(tmp_path / "manifest"), RUN_TS,
                 raise_on_failure=False)
    got = {r.request_id: (r.out_path, r.status, r.bytes, r.checksum, r.note) for r in run.rows.collect()}
    want, files = simulate(
        [r.asDict() for r in requests_df.collect()],
        [r.asDict() for r in responses_df.collect()],
        {r.out_path: (r.bytes, None) for r in landed_df.collect()},
    )
    assert got == want
    return run, root, files


def test_matches_one_at_a_time_simulation_on_the_tables(spark, tmp_path):
    folder = data_dir("odd")
    requests = read_table(spark, folder, "ingest_requests")
    responses = read_table(spark, folder, "url_responses")
    landed = read_table(spark, folder, "landed_files").select("out_path", "bytes")
    run, root, files = run_and_compare(spark, tmp_path, requests, responses, landed)
    # Every file the run landed holds the last OK body, unchanged.
    landed = {r.out_path: (r.bytes, r.sha256) for r in run.landed.collect()}
    stored = {r.out_path: bytes(r.body) for r in LandingStore(root).read(spark).collect()}
    assert stored.keys() == landed.keys()
    for path, data in stored.items():
        assert (len(data), hashlib.sha256(data).hexdigest()) == files[path] == landed[path]


def test_edge_cases(spark, tmp_path):
    day = dt.date(2025, 8, 1)
    t = dt.datetime(2025, 8, 1, 9)
    # Made-up requests and responses.
    requests = spark.createDataFrame(
        [
            (1, "s1", "https://h/a/file.csv", day, False, t),
            (2, "s1", "https://h/b/file.csv", day, False, t + dt.timedelta(minutes=1)),
            (3, "s1", "https://h/c/file.csv", day, True, t + dt.timedelta(minutes=2)),
            (4, "s1", "https://h/gone.csv", day, False, t),
            (5, "s1", "https://h/down.csv", day, False, t),
            (6, "s1", "https://h/dir/", day, False, t),
            (7, "s1", "https://h/_marker", day, False, t),
            (8, "s1", "https://h/empty.txt", day, False, t),
            (9, "s1", "https://h/q.csv?v=1&x=2", day, False, t),
            (10, "s1", "https://h/File.CSV", day, False, t),
            (11, "s1", "https://h/b/file.csv", day, False, t + dt.timedelta(minutes=3)),
        ],
        REQUEST_TYPES,
    )
    responses = spark.createDataFrame(
        [
            ("https://h/a/file.csv", 503, b""),
            ("https://h/b/file.csv", 200, b"b,1\n"),
            ("https://h/c/file.csv", 200, b'c,"x, y"\n'),
            ("https://h/down.csv", 404, b"missing"),
            ("https://h/dir/", 200, b"index"),
            ("https://h/_marker", 200, b"m"),
            ("https://h/empty.txt", 200, b"new"),
            ("https://h/q.csv?v=1&x=2", 200, b""),
            ("https://h/File.CSV", 200, b"upper"),
        ],
        "url string, status_code int, body binary",
    )
    landed = spark.createDataFrame(
        [("raw/files/s1/2025-08-01/_marker", 0), ("raw/files/s1/2025-08-01/empty.txt", 0),
         ("raw/files/s1/2025-08-01/file.CSV", 7)],
        "out_path string, bytes bigint",
    )
    run, root, _ = run_and_compare(spark, tmp_path, requests, responses, landed)
    got = {r.request_id: r.status for r in run.rows.collect()}
    assert got == {1: "FAIL", 2: "OK", 3: "OK", 4: "FAIL", 5: "FAIL", 6: "OK", 7: "SKIP", 8: "SKIP", 9: "OK",
                   10: "OK", 11: "SKIP"}
    stored = {r.out_path: bytes(r.body) for r in LandingStore(root).read(spark).collect()}
    assert stored["raw/files/s1/2025-08-01/file.csv"] == b'c,"x, y"\n'
    assert stored["raw/files/s1/2025-08-01/download.bin"] == b"index"
    assert stored["raw/files/s1/2025-08-01/q.csv?v=1&x=2"] == b""
    # A run with failures writes its manifest rows, then raises.
    with pytest.raises(IngestFailed) as failure:
        ingest(spark, requests, responses, landed_after(landed, run).select("out_path", "bytes"), root,
               str(tmp_path / "manifest"), RUN_TS + dt.timedelta(days=1))
    assert failure.value.rows.count() == 11
    assert spark.read.parquet(str(tmp_path / "manifest")).count() == 22


def test_path_leaving_the_root_is_rejected(spark, tmp_path):
    day = dt.date(2025, 8, 1)
    # Made-up hostile requests.
    requests = spark.createDataFrame(
        [(1, "../etc", "https://h/x.csv", day, False, dt.datetime(2025, 8, 1)),
         (2, "s1", "https://h/..", day, False, dt.datetime(2025, 8, 1))],
        REQUEST_TYPES,
    )
    responses = spark.createDataFrame([("https://h/x.csv", 200, b"x"), ("https://h/..", 200, b"y")],
                                      "url string, status_code int, body binary")
    landed = spark.createDataFrame([], "out_path string, bytes bigint")
    run = ingest(spark, requests, responses, landed, str(tmp_path / "lake"), str(tmp_path / "manifest"), RUN_TS,
                 raise_on_failure=False)
    assert {r.status for r in run.rows.collect()} == {"FAIL"}
    assert LandingStore(str(tmp_path / "lake")).paths(spark).count() == 0


def test_rerun_skips_what_the_first_run_landed(spark):
    folder = data_dir("odd")
    second = {r.request_id: r for r in M.run_ingest_rerun(spark, folder).collect()}
    first = {r.request_id: r for r in M.run_ingest_files(spark, folder).collect()}
    for rid, r in second.items():
        if first[rid].status == "OK" and not r.status == "OK":
            assert r.status == "SKIP"
    assert_same_rows(M.run_ingest_rerun(spark, folder), M.INGEST_RERUN_SQL, folder)


def files_of(spark, rows):
    """Made-up files as a store gets them: (out_path, body)."""
    files = spark.createDataFrame([(p, len(b), hashlib.sha256(b).hexdigest(), b) for p, b in rows],
                                  "out_path string, bytes bigint, sha256 string, body binary")
    return files, lambda new: new.select("sha256", "body")


def test_store_keeps_long_names_equal_contents_and_the_latest_run(spark, tmp_path):
    store = LandingStore(str(tmp_path / "store"))
    long = "raw/files/s/2025-08-01/" + "x" * 700
    store.add(*files_of(spark, [(long + "a", b"1"), (long + "b", b"1"), ("raw/files/s/2025-08-01/F", b"2"), ("raw/files/s/2025-08-01/f", b"")]),
              "run-1", RUN_TS)
    store.add(*files_of(spark, [(long + "a", b"2"), ("new", b"1")]), "run-2", RUN_TS + dt.timedelta(hours=1))
    want = {long + "a": b"2", long + "b": b"1", "raw/files/s/2025-08-01/F": b"2", "raw/files/s/2025-08-01/f": b"", "new": b"1"}
    for _ in range(2):  # a run that is done again changes nothing
        assert {r.out_path: bytes(r.body) for r in store.read(spark).collect()} == want
        assert spark.read.parquet(str(tmp_path / "store" / "bodies")).count() == 3
        store.add(*files_of(spark, [(long + "a", b"2"), ("new", b"1")]), "run-2", RUN_TS + dt.timedelta(hours=1))
    asked = spark.createDataFrame([(long + "b",), ("never landed",)], "out_path string")
    assert [(r.out_path, bytes(r.body)) for r in store.read(spark, asked).collect()] == [(long + "b", b"1")]
    assert store.paths(spark, before_run="run-2").count() == 4


def test_csv_records_of_landed_files(spark, tmp_path):
    """Made-up files with quotes, line breaks, byte-order marks, wrong headers and broken records."""
    head = b"sku,store,qty,unit_price,note\n"
    path = lambda name: f"raw/files/s/2025-08-01/{name}"
    bodies = {
        "good.csv": b"\xef\xbb\xbf" + head + b'A1,3,2,1.5," a ""b"", c\nd "\r\nNA,,, ,\nA1,3,2,1.5,\n',
        "faults": head + b'A,1,2\nB,1.5,2,3,x\nC,1,99999999999999999999,3,x\nD,1,2,NaN,x\n\n"E"x,1,2,3,y\nF,1,-2,1e2,NA\n"G,1,2,3,x\n',
        "no-end.txt": head + b"Z,1,2,3,last",
        "only-header": head, "empty": b"", "other": b"a,b\n1,2\n", "upper": head.upper(), "latin": head + b"\xe9,1,2,3,x\n",
    }
    store = LandingStore(str(tmp_path / "store"))
    store.add(*files_of(spark, [(path(n), b) for n, b in bodies.items()]), "run-1", RUN_TS)
    for _ in range(2):
        got = load_landed_files(spark, store, str(tmp_path / "table"), str(tmp_path / "quarantine"))
        assert got.columns == ["source_id", "run_date", "out_path", "record", "sku", "store", "qty", "unit_price", "note"]
        assert sorted(tuple(r)[2:] for r in got.collect()) == sorted([
            (path("good.csv"), 1, "A1", 3, 2, 1.5, ' a "b", c\nd '), (path("good.csv"), 3, "A1", 3, 2, 1.5, None),
            (path("faults"), 7, "F", 1, -2, 100.0, "NA"), (path("no-end.txt"), 1, "Z", 1, 2, 3.0, "last")])
        bad = {(r.out_path.rsplit("/", 1)[-1], r.record): r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
        assert bad[("faults", 1)] == "3 fields, not 5" and bad[("faults", 5)] == "0 fields, not 5"
        assert bad[("faults", 2)] == "store is no whole number" and bad[("faults", 3)] == "qty is no whole number"
        assert bad[("faults", 4)] == bad[("good.csv", 2)] == "unit_price is no number"
        assert bad[("faults", 6)].startswith("not CSV") and bad[("faults", 8)].startswith("not CSV")
        assert (bad[("empty", None)], bad[("latin", None)]) == ("empty file", "not UTF-8")
        assert bad[("other", None)] == bad[("upper", None)] == "another header" and len(bad) == 12


def test_stopped_http_run_goes_on_with_the_answers_it_has(spark, tmp_path):
    """A made-up server; the first run's worker dies at the fourth GET."""
    calls = tmp_path / "calls"
    calls.mkdir()

    def fetch(url):
        n = len(list(calls.iterdir()))
        (calls / f"{n}").write_text(url)
        if n == 3:
            raise SystemExit("the machine is gone")
        return 200, f"answer {n}".encode()

    day, t = dt.date(2025, 9, 1), dt.datetime(2025, 9, 1)
    requests = spark.createDataFrame([(i, "s", "http://x/a.csv", day, True, t + dt.timedelta(minutes=i)) for i in range(6)], REQUEST_TYPES)
    landed = spark.createDataFrame([], "out_path string, bytes bigint")
    run = lambda: ingest_over_http(spark, requests, landed, str(tmp_path / "lake"), str(tmp_path / "manifest"), RUN_TS, fetch, run_id="run-1")
    with pytest.raises(Exception):
        run()
    done = run()
    assert len(list(calls.iterdir())) == 7  # the GET under way is the only one repeated
    assert done.fetched.count() == done.rows.count() == 6
    [file] = LandingStore(str(tmp_path / "lake")).read(spark).collect()
    assert bytes(file.body) == b"answer 6"
    assert done.rows.where("request_id = 5").first().checksum == file.sha256
    assert done.rows.where("request_id = 0").first().checksum == hashlib.sha256(b"answer 0").hexdigest()


MANIFEST_REPORTS = {
    "ingest_files": M.INGEST_FILES_SQL,
    "ingest_landed_area": M.INGEST_LANDED_AREA_SQL,
    "url_target_collisions": M.URL_TARGET_COLLISIONS_SQL,
    "manifest_latest_per_path": M.MANIFEST_LATEST_PER_PATH_SQL,
    "manifest_landed_reconciliation": M.MANIFEST_LANDED_RECONCILIATION_SQL,
    "ingest_outcomes_by_source_day": M.INGEST_OUTCOMES_BY_SOURCE_DAY_SQL,
    "landed_file_inventory": M.LANDED_FILE_INVENTORY_SQL,
    "ingest_retry_candidates": M.INGEST_RETRY_CANDIDATES_SQL,
}


@pytest.mark.parametrize("name", sorted(MANIFEST_REPORTS))
def test_manifest_reports_match_sql(spark, name):
    folder = data_dir("odd")
    assert_same_rows(getattr(M, f"run_{name}")(spark, folder), MANIFEST_REPORTS[name], folder)


def test_collisions_list_distinct_urls(spark):
    day = dt.date(2025, 8, 1)
    t = dt.datetime(2025, 8, 1)
    requests = spark.createDataFrame(
        [(1, "s", "https://h/a/f.csv", day, False, t), (2, "s", "https://h/b/f.csv", day, False, t),
         (3, "s", "https://h/a/f.csv", day, False, t), (4, "s", "https://h/a/F.csv", day, False, t)],
        REQUEST_TYPES,
    )
    rows = M.url_target_collisions(requests).collect()
    assert [(r.out_path, r.url_count, r.request_count, list(r.urls)) for r in rows] == [
        ("raw/files/s/2025-08-01/f.csv", 2, 3, ["https://h/a/f.csv", "https://h/b/f.csv"])]
    assert M.url_target_collisions(requests.where(F.col("request_id") != 2)).count() == 0


def test_http_ingestion_fetches_only_what_it_needs_once(spark, tmp_path):
    """A made-up server that returns another body each time and counts its calls in files."""
    calls = tmp_path / "calls"
    calls.mkdir()

    def fetch(url):
        import uuid

        name = uuid.uuid4().hex
        (calls / name).write_text(url)
        if "gone" in url:
            raise OSError("unreachable")
        return (503 if "busy" in url else 200), name.encode()

    day, at = dt.date(2025, 9, 1), lambda n: dt.datetime(2025, 9, 1, 0, n)
    requests = [
        (1, "s", "http://x/there.csv", day, False, at(1)),  # landed before
        (2, "s", "http://x/new.csv", day, False, at(2)),
        (3, "s", "http://x/new.csv", day, False, at(3)),  # landed by request 2
        (4, "s", "http://x/new.csv", day, True, at(4)),  # forced
        (5, "s", "http://busy/a.csv", day, False, at(5)),
        (6, "s", "http://x/a.csv", day, False, at(6)),  # after a failure on its path
        (7, "s", "http://gone/b.csv", day, False, at(7)),
    ]
    landed = spark.createDataFrame([("raw/files/s/2025-09-01/there.csv", 5)], "out_path string, bytes bigint")
    root = str(tmp_path / "lake")
    run = ingest_over_http(spark, spark.createDataFrame(requests, REQUEST_TYPES), landed, root, str(tmp_path / "manifest"), RUN_TS,
                           fetch, raise_on_failure=False)
    rows = {r.request_id: r for r in run.rows.collect()}
    assert [rows[i].status for i in range(1, 8)] == ["SKIP", "OK", "SKIP", "OK", "FAIL", "OK", "FAIL"]
    assert sorted(p.read_text() for p in calls.iterdir()) == sorted(requests[i - 1][2] for i in (2, 4, 5, 6, 7))
    stored = {r.out_path: bytes(r.body) for r in LandingStore(root).read(spark).collect()}
    for i in (4, 6):
        assert hashlib.sha256(stored[rows[i].out_path]).hexdigest() == rows[i].checksum
