"""Shared fixtures: one local Spark session, the table folders, and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "stocks", "index_pages", "macro_series", "stock_metrics",
    "fundamentals_payloads", "price_batches", "price_bars", "watchlists",
)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("regimelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="regimelens-ckpt-"))
        session.conf.set("spark.checkpoint.dir", session.sparkContext.getCheckpointDir())
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Order-insensitive comparison; doubles compare with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


SCHEMAS = {
    "stocks": "symbol string, name string, sector string, industry string, market_index string",
    "index_pages": "page_id bigint, index_code string, fetched_at timestamp_ntz, page_no int, url string, http_status int, html string",
    "macro_series": "vintage_id bigint, series_code string, downloaded_at timestamp_ntz, date_header string, obs_date date, value string",
    "stock_metrics": "symbol string, date date, revenue_growth double, earnings_growth double, forward_pe double, debt_to_ebitda double, market_cap double",
    "fundamentals_payloads": "symbol string, requested_on date, fetched_at timestamp_ntz, http_status int, payload string",
    "price_batches": "batch_id bigint, universe string, requested_at timestamp_ntz, force_refresh boolean, symbols array<string>",
    "price_bars": "symbol string, bar_date date, close double, volume bigint, batch_id bigint",
    "watchlists": "list_id bigint, created_at timestamp_ntz, title string, tickers string",
}


def write_tables(spark, folder: str, **tables) -> str:
    """Write small hand-built tables (lists of tuples) under ``folder``; absent tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture()
def tables_dir(tmp_path):
    """A fresh folder for one test's hand-built tables."""
    return str(tmp_path / "tables")


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
