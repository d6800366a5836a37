import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeworks.plans import ingest as ingest_plan
from lakeworks.plans.quality import ORDER_COLUMNS, ORDER_LATEST_VERSION_SQL
from lakeworks.sources.tables import read_table
from lakeworks.streaming import ingest as si
from lakeworks.streaming import orders as so

from conftest import assert_same_rows, data_dir, duck, rows_of
from test_ingest import simulate


def split_feed(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (a feed arriving file by file)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed_dir(tmp_path):
    return str(tmp_path / "feed")


def move_in(paths, feed):
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.makedirs(feed, exist_ok=True)
                os.rename(os.path.join(path, name), os.path.join(feed, f"{os.path.basename(path)}-{name}"))


def test_bronze_stream_survives_restarts(spark, tmp_path):
    folder = data_dir("odd")
    orders = read_table(spark, folder, "shop_orders")
    parts = split_feed(spark, orders, "loaded_at", str(tmp_path / "staged"), 4)
    feed, bronze, quarantine, cp = feed_dir(tmp_path), str(tmp_path / "bronze"), str(tmp_path / "q"), str(tmp_path / "cp")
    move_in(parts[:2], feed)
    so.orders_to_bronze(so.order_feed(spark, feed, files_per_batch=1, schema=orders.schema), bronze, quarantine, cp)
    move_in(parts[2:], feed)
    for _ in range(2):
        so.orders_to_bronze(so.order_feed(spark, feed, files_per_batch=1, schema=orders.schema), bronze, quarantine, cp)
    assert_same_rows(so.read_stream_bronze(spark, bronze),
                     "SELECT *, CAST(order_date AS DATE) AS order_day FROM shop_orders WHERE order_date IS NOT NULL", folder)
    assert spark.read.parquet(quarantine).count() == orders.where(F.col("order_date").isNull()).count()


def test_state_and_counts_streams_match_batch(spark, tmp_path):
    folder = data_dir("odd")
    orders = read_table(spark, folder, "shop_orders")
    parts = split_feed(spark, orders, "loaded_at", str(tmp_path / "staged"), 3)
    feed = feed_dir(tmp_path)
    state = so.order_state_table(spark, str(tmp_path / "state"))
    counts = so.order_counts_table(spark, str(tmp_path / "counts"))
    for i in range(3):
        move_in(parts[i:i + 1], feed)
        so.order_state(so.order_feed(spark, feed, files_per_batch=1, schema=orders.schema), state, str(tmp_path / "cp1"))
        so.daily_order_counts(so.order_feed(spark, feed, files_per_batch=1, schema=orders.schema), counts,
                              str(tmp_path / "cp2"))
    assert_same_rows(state.read().select(*ORDER_COLUMNS), ORDER_LATEST_VERSION_SQL, folder)
    assert_same_rows(so.read_daily_order_counts(counts),
                     "SELECT CAST(order_date AS DATE) AS order_day, count(*) AS rows, count(DISTINCT order_id) AS "
                     "distinct_orders FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1", folder)


def test_watermarked_revenue_emits_each_day_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    orders = read_table(spark, folder, "shop_orders")
    feed = feed_dir(tmp_path)
    move_in(split_feed(spark, orders, "loaded_at", str(tmp_path / "staged"), 1), feed)
    out = str(tmp_path / "daily")
    so.write_finalised(so.daily_revenue_watermarked(so.order_feed(spark, feed, schema=orders.schema), "2 days"),
                       out, str(tmp_path / "cp"))
    got = {r.order_day: (r.orders, round(r.revenue, 2)) for r in spark.read.parquet(out).collect()}
    want = {d: (n, round(v, 2)) for d, n, v in duck(folder).execute(
        "SELECT day, count(*), sum(total) FROM (SELECT DISTINCT CAST(order_date AS DATE) AS day, order_id, "
        "CAST(order_total AS DECIMAL(18,2)) AS total FROM shop_orders "
        "WHERE order_date IS NOT NULL AND lower(trim(status)) = 'paid') GROUP BY 1").fetchall()}
    last = max(want)
    assert got and all(d <= last - dt.timedelta(days=2) for d in got)
    for d, value in got.items():
        assert value == (want[d][0], float(want[d][1]))


def test_ingest_stream_matches_one_run(spark, tmp_path):
    folder = data_dir("odd")
    requests = read_table(spark, folder, "ingest_requests")
    responses = read_table(spark, folder, "url_responses")
    landed = read_table(spark, folder, "landed_files").select("out_path", "bytes")
    feed = feed_dir(tmp_path)
    move_in(split_feed(spark, requests, "requested_at", str(tmp_path / "staged"), 3), feed)
    root, manifest = str(tmp_path / "lake"), str(tmp_path / "manifest")
    stream = so.order_feed(spark, feed, files_per_batch=1, schema=requests.schema)
    si.ingest_stream(stream, responses, landed, root, manifest, str(tmp_path / "cp"),
                     clock=lambda: dt.datetime(2025, 9, 1))
    got = {r.request_id: (r.out_path, r.status, r.bytes, r.checksum, r.note) for r in spark.read.parquet(manifest).collect()}
    want, _ = simulate([r.asDict() for r in requests.collect()], [r.asDict() for r in responses.collect()],
                       {r.out_path: (r.bytes, None) for r in landed.collect()})
    assert got == want
    assert rows_of(spark.read.parquet(manifest).select("run_id").distinct().toPandas()) == \
        [("batch-000000000000",), ("batch-000000000001",), ("batch-000000000002",)]


def test_table_folder_jobs_match_batch(spark):
    from lakeworks.streaming import jobs

    folder = data_dir("sf0.001")
    assert_same_rows(jobs.run_stream_orders_to_bronze(spark, folder), jobs.STREAM_ORDERS_TO_BRONZE_SQL, folder)
    assert_same_rows(jobs.run_stream_order_state(spark, folder), jobs.STREAM_ORDER_STATE_SQL, folder)
    assert_same_rows(jobs.run_stream_daily_order_counts(spark, folder), jobs.STREAM_DAILY_ORDER_COUNTS_SQL, folder)
    assert jobs.run_stream_daily_revenue_watermarked(spark, folder).count() > 0
    assert jobs.run_stream_ingest_requests(spark, folder).count() == \
        spark.read.parquet(f"{folder}/ingest_requests.parquet").count()


@pytest.mark.parametrize("step", ["LandingStore", "manifest_rows"])
def test_ingest_stream_stopped_part_way_ends_like_an_unbroken_run(spark, tmp_path, monkeypatch, step):
    folder = data_dir("odd")
    requests = read_table(spark, folder, "ingest_requests")
    responses = read_table(spark, folder, "url_responses")
    landed = read_table(spark, folder, "landed_files").select("out_path", "bytes")
    feed = feed_dir(tmp_path)
    move_in(split_feed(spark, requests, "requested_at", str(tmp_path / "staged"), 2), feed)
    root, manifest = str(tmp_path / "lake"), str(tmp_path / "manifest")

    def run():
        si.ingest_stream(so.order_feed(spark, feed, files_per_batch=1, schema=requests.schema), responses, landed, root,
                         manifest, str(tmp_path / "cp"), clock=lambda: dt.datetime(2025, 9, 1))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ingest_plan, step, stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    got = {r.request_id: (r.out_path, r.status, r.bytes, r.checksum, r.note) for r in spark.read.parquet(manifest).collect()}
    want, _ = simulate([r.asDict() for r in requests.collect()], [r.asDict() for r in responses.collect()],
                       {r.out_path: (r.bytes, None) for r in landed.collect()})
    assert got == want


def test_order_counts_keep_no_state_in_memory(spark, tmp_path):
    orders = read_table(spark, data_dir("odd"), "shop_orders")
    feed = feed_dir(tmp_path)
    move_in(split_feed(spark, orders, "loaded_at", str(tmp_path / "staged"), 1), feed)
    query = so.daily_order_counts(so.order_feed(spark, feed, schema=orders.schema), so.order_counts_table(spark, str(tmp_path / "counts")), str(tmp_path / "cp"))
    assert not any(p["stateOperators"] for p in query.recentProgress)


def test_watermarked_revenue_keeps_no_more_state_parts_than_cores(spark, tmp_path):
    orders = read_table(spark, data_dir("sf0.001"), "shop_orders")
    feed = feed_dir(tmp_path)
    move_in(split_feed(spark, orders, "loaded_at", str(tmp_path / "staged"), 1), feed)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = so.write_finalised(so.daily_revenue_watermarked(so.order_feed(spark, feed, schema=orders.schema)), str(tmp_path / "daily"), str(tmp_path / "cp"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]}
    assert parts == {spark.sparkContext.defaultParallelism}
