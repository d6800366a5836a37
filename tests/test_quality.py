import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import upsert
from lakeworks.plans import approx, changes, quality as q
from lakeworks.sources.tables import read_table

from conftest import assert_same_rows, data_dir, duck, rows_of

CHECKS = {
    "validate_orders": q.VALIDATE_ORDERS_SQL,
    "extract_reconciliation_by_day": q.EXTRACT_RECONCILIATION_BY_DAY_SQL,
    "duplicate_order_rows": q.DUPLICATE_ORDER_ROWS_SQL,
    "order_latest_version": q.ORDER_LATEST_VERSION_SQL,
    "late_orders_by_day": q.LATE_ORDERS_BY_DAY_SQL,
    "days_to_reprocess": q.DAYS_TO_REPROCESS_SQL,
    "missing_order_days": q.MISSING_ORDER_DAYS_SQL,
    "shared_customer_emails": q.SHARED_CUSTOMER_EMAILS_SQL,
    "table_row_counts": q.TABLE_ROW_COUNTS_SQL,
    "order_status_transitions": q.ORDER_STATUS_TRANSITIONS_SQL,
}


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_check_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(q, f"run_{name}")(spark, folder), CHECKS[name], folder)


def test_missing_days_finds_the_outage(spark):
    days = q.run_missing_order_days(spark, data_dir("sf0.01")).collect()
    assert [r.missing_day for r in days] == [dt.date(2025, 7, 14)]


def test_validation_reasons_in_order(spark):
    # Made-up rows covering every reason, alone and together.
    orders = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 6, 2, 10), 10, 100, 1, 2.0, 2.0, "paid", dt.datetime(2025, 6, 2, 11)),
            (2, None, None, None, 0, None, None, "PAID", dt.datetime(2025, 6, 2, 11)),
            (3, dt.datetime(2025, 6, 2, 10), 99, 100, -1, 2.0, -2.0, " paid", dt.datetime(2025, 6, 2, 11)),
            (4, dt.datetime(2025, 6, 2, 10), 10, 999, 1, None, None, "odd status", dt.datetime(2025, 6, 2, 11)),
        ],
        "order_id bigint, order_date timestamp_ntz, customer_id bigint, product_id bigint, qty bigint, "
        "unit_price double, order_total double, status string, loaded_at timestamp_ntz",
    )
    customers = spark.createDataFrame([(10,), (10,)], "customer_id bigint")
    products = spark.createDataFrame([(100,)], "product_id bigint")
    got = {r.order_id: (r.valid, list(r.reasons)) for r in q.validate_orders(orders, customers, products).collect()}
    assert got == {
        1: (True, []),
        2: (False, ["null_order_date", "unknown_customer", "unknown_product", "non_positive_qty", "null_price"]),
        3: (False, ["unknown_customer", "non_positive_qty"]),
        4: (False, ["unknown_product", "null_price"]),
    }


def test_validated_rows_are_split_and_counted(spark, tmp_path):
    orders, customers, products = (read_table(spark, data_dir("odd"), t) for t in ("shop_orders", "shop_customers", "products"))
    out = str(tmp_path / "checked")
    counts = q.write_validated(q.validate_orders(orders, customers, products), out)
    assert counts["valid"] + counts["quarantined"] == orders.count()
    assert q.read_valid(spark, out).count() == counts["valid"]
    assert q.read_valid(spark, out).columns == orders.columns
    quarantine = q.read_quarantine(spark, out)
    assert quarantine.count() == counts["quarantined"]
    assert quarantine.where(F.size("reasons") == 0).count() == 0


def test_shared_emails_ignore_case_and_outer_space(spark):
    # Made-up customers.
    customers = spark.createDataFrame(
        [(1, " A@x.io"), (2, "a@x.io "), (3, "A@X.IO"), (4, "b@x.io"), (5, None), (6, "  "), (7, "\tb@x.io"), (4, "b@x.io")],
        "customer_id bigint, email string",
    )
    got = {r.email: (r.customers, list(r.customer_ids)) for r in q.shared_customer_emails(customers).collect()}
    assert got == {"a@x.io": (3, [1, 2, 3]), "b@x.io": (2, [4, 7])}


def test_distinct_customers_estimate_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r.order_day: r.customers for r in approx.run_approx_distinct_customers_by_day(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT CAST(order_date AS DATE), count(DISTINCT customer_id) FROM shop_orders "
        "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.1 * n


def test_distinct_order_ids_within_two_percent(spark):
    folder = data_dir("odd")
    row = approx.run_approx_distinct_order_ids(spark, folder).first()
    rows, orders = duck(folder).execute("SELECT count(*), count(DISTINCT order_id) FROM shop_orders").fetchone()
    assert row.rows == rows
    assert abs(row.orders - orders) <= 0.02 * orders


def test_quantiles_are_group_values_with_small_rank_error(spark):
    folder = data_dir("sf0.01")
    from lakeworks.plans.orders import LIVE_ORDERS_SQL

    con = duck(folder)
    values = con.execute(LIVE_ORDERS_SQL + """
        SELECT p.category, list(l.order_total ORDER BY l.order_total) FROM live l JOIN products p USING (product_id)
        WHERE l.order_total IS NOT NULL GROUP BY 1""").fetchall()
    groups = {c: v for c, v in values}
    for r in approx.run_approx_order_total_quantiles(spark, folder).collect():
        vals = groups[r.category]
        assert r.n == len(vals)
        for quantile, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            target = quantile * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_heavy_hitters_meet_bounds(spark):
    folder = data_dir("odd")
    got = {r.product_id: r.rows for r in approx.run_approx_top_products(spark, folder).collect()}
    con = duck(folder)
    total = con.execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM shop_orders WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    for pid, n in exact.items():
        if n >= 0.011 * total:
            assert pid in got
        if n < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total


def test_merge_in_any_order_and_replay_gives_latest(spark, tmp_path):
    folder = data_dir("sf0.001")
    orders = read_table(spark, folder, "shop_orders")
    table = changes.merge_load_days(spark, orders, str(tmp_path / "a"))
    assert_same_rows(table.read().select(*q.ORDER_COLUMNS), q.ORDER_LATEST_VERSION_SQL, folder)
    state = table.state()
    # Replaying an already merged day is a no-op: the committed state does not move.
    again = changes.merge_load_days(spark, orders, str(tmp_path / "a"))
    assert again.state()["commit"] == state["commit"]
    # Merging the days newest first gives the same table.
    reverse = changes.current_orders_table(spark, str(tmp_path / "b"))
    for day in reversed(changes.load_days(orders)):
        reverse.upsert(orders.where(F.to_date("loaded_at") == F.lit(day).cast("date")).select(*q.ORDER_COLUMNS))
    assert_same_rows(reverse.read().select(*q.ORDER_COLUMNS), q.ORDER_LATEST_VERSION_SQL, folder)


def test_rows_arriving_later_on_a_merged_day_are_merged(spark, tmp_path):
    source = read_table(spark, data_dir(), "shop_orders")
    day = source.where("to_date(loaded_at) = DATE'2025-07-01'")
    morning = day.where("hour(loaded_at) < 12")
    root = str(tmp_path / "late")
    changes.merge_load_days(spark, morning, root)
    table = changes.merge_load_days(spark, day, root)
    assert morning.count() < day.count()
    assert table.read().count() == day.select("order_id").distinct().count()


def test_days_merged_in_another_order_give_the_same_table(spark, tmp_path):
    source = read_table(spark, data_dir("odd"), "shop_orders").where("to_date(loaded_at) BETWEEN DATE'2025-07-01' AND DATE'2025-07-02'")
    root = str(tmp_path / "late")
    changes.merge_load_days(spark, source.where("to_date(loaded_at) = DATE'2025-07-02'"), root)
    table = changes.merge_load_days(spark, source, root)
    straight = changes.merge_load_days(spark, source, str(tmp_path / "straight"))
    assert source.where("to_date(loaded_at) = DATE'2025-07-01'").count()
    assert rows_of(table.read().toPandas()) == rows_of(straight.read().toPandas())
    assert table.read().count() == source.select("order_id").distinct().count()


def test_long_list_of_upserts_is_written_anew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "FOLDERS", 3)
    table = upsert.KeyedTable(spark, str(tmp_path / "t"), ["k"], "v")
    for i in range(8):
        table.upsert(spark.createDataFrame([(i % 3, i), (9, -i)], "k long, v long"))
        assert len(table.state()["folders"]) <= 3
    assert sorted(map(tuple, table.read().collect())) == [(0, 6), (1, 7), (2, 5), (9, 0)]
