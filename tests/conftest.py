import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from lakeworks.session import build_session
from lakeworks.sources.tables import SOURCE_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeworks-tests-")
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str, tables=SOURCE_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False):
    """The Spark result equals the DuckDB result of ``sql`` (as a multiset, or in order)."""
    got = df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.astype(object).where(pd.notna(got), None).itertuples(index=False)]
        w = [tuple(_norm(v) for v in r) for r in want.astype(object).where(pd.notna(want), None).itertuples(index=False)]
        assert g == w
    else:
        assert len(got) == len(want)
        assert rows_of(got) == rows_of(want)
