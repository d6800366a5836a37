import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import demand, join_keys
from lakeworks.sources.tables import read_table

from conftest import data_dir, duck

DEMAND_SQL = """
SELECT product_id, CAST(order_date AS DATE) AS day, sum(qty) AS units FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM shop_orders WHERE loaded_at < '{until}')
WHERE rn = 1 AND order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    got = {(r.product_id, r.order_day): r.units for r in demand.run_forecast_product_demand(spark, folder).collect()}
    days = [dt.date(2025, 8, 18) + dt.timedelta(days=i) for i in range(14)]
    assert set(got) == {(p, d) for (p,) in con.execute("SELECT product_id FROM products").fetchall() for d in days}
    assert all(0 <= u < float("inf") for u in got.values())
    real, known = (defaultdict(int, {(p, d): u for p, d, u in con.execute(DEMAND_SQL.format(until=until)).fetchall()})
                   for until in ("2100-01-01", "2025-08-18"))
    error = sum(abs(u - real[k]) for k, u in got.items())
    last_week = sum(abs(known[p, dt.date(2025, 8, 11) + dt.timedelta(days=d.weekday())] - real[p, d]) for p, d in got)
    assert error <= 0.9 * last_week


def test_forecast_uses_no_later_row(spark):
    folder = data_dir("odd")
    orders, products = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "products")
    before = demand.forecast_demand(orders, products, demand.CUTOFF)
    changed = orders.withColumn("qty", F.when(F.col("loaded_at") >= F.lit("2025-08-18"), 10_000).otherwise(F.col("qty")))
    assert sorted(before.collect()) == sorted(demand.forecast_demand(changed, products, demand.CUTOFF).collect())


def plain_search(tables, types, min_share):
    """The same result from plain loops over rows."""
    columns = {(t, c): [r[i] for r in rows] for t, (names, rows) in tables.items() for i, c in enumerate(names) if types[t][i]}
    kind = {(t, c): types[t][i] for t, (names, _) in tables.items() for i, c in enumerate(names)}
    keys = {}
    for (t, c), _ in columns.items():
        at = tables[t][0].index(c)
        unique = [r[at] for r in set(tables[t][1])]
        if unique and None not in unique and len(set(unique)) == len(unique):
            keys[t, c] = set(unique)
    out = set()
    for col, values in columns.items():
        filled = Counter(v for v in values if v is not None)
        for key, known in keys.items():
            used = [v for v in filled if v in known]
            n = sum(filled[v] for v in used)
            if key[0] != col[0] and kind[key] == kind[col] and filled and n and n >= min_share * filled.total():
                out.add((*col, *key, filled.total(), n, len(known), len(used)))
    return out


def test_join_keys_like_plain_search(spark):
    tables = {  # customer 7 is unknown; a row of shops is repeated; no value of empty is a key
        "shops": (("id", "code", "note"), [(1, "a", None), (2, "b", "x"), (2, "b", "x"), (3, "A ", "")]),
        "sales": (("n", "shop", "code", "price"), [(i, 1 + i % 3 if i else 7, "ab"[i % 2], 1.5) for i in range(10)] + [(10, None, None, 0.0)]),
        "swapped": (("p", "q"), [(1, None), (None, 1)]),
        "empty": (("id", "code"), []),
    }
    schemas = {"shops": "id long, code string, note string", "sales": "n long, shop long, code string, price double",
               "swapped": "p long, q long", "empty": "id long, code string"}
    types = {t: [x.split()[1] if "double" not in x else None for x in s.split(", ")] for t, s in schemas.items()}
    frames = {t: spark.createDataFrame(rows, schemas[t]) for t, (_, rows) in tables.items()}
    for share in (0.9, 1.0, 0.1):
        got = [tuple(r) for r in join_keys.find_join_keys(spark, frames, share).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_search(tables, types, share)
    assert ("sales", "shop", "shops", "id", 10, 9, 3, 3) in {tuple(r) for r in join_keys.find_join_keys(spark, frames).collect()}


def test_orders_refer_to_customers_and_products(spark):
    got = {tuple(r)[:4] for r in join_keys.run_find_join_keys(spark, data_dir("sf0.001")).collect()}
    assert {("shop_orders", "customer_id", "shop_customers", "customer_id"), ("shop_orders", "product_id", "products", "product_id"),
            ("ingest_requests", "url", "url_responses", "url")} <= got
