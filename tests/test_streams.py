"""Streaming loads: the same result as the batch rules whatever the arrival order,
over several micro-batches, after a restart, and when a micro-batch is retried."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regimelens import jobs
from regimelens.plans import macro
from regimelens.streaming.loads import (
    FundamentalsStream,
    ListingReplay,
    MacroReplay,
    PriceStore,
    file_stream,
    run_to_completion,
)
from tests.conftest import assert_same_rows, rows_of
from tests.test_sources_bruteforce import py_members, py_metrics, py_parse


def split_table(src: str, dest: str, parts: int, seed: int) -> list[str]:
    """Shuffle a table's rows and write them as ``parts`` files; returns their paths in arrival order."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for k in range(parts):
        chunk = table.take(idx[k::parts])
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(path)
    return paths


def stream_files(spark, handler, folder, schema, checkpoint):
    run_to_completion(file_stream(spark, folder, "*.parquet", schema, max_files=1), handler, checkpoint)


def _setup(spark, data_dir, tmp_path, table, parts=5, seed=7, folder="odd"):
    root = os.path.join(data_dir, folder)
    schema = spark.read.parquet(os.path.join(root, f"{table}.parquet")).schema
    landing = str(tmp_path / "landing")
    paths = split_table(os.path.join(root, f"{table}.parquet"), landing, parts, seed)
    return root, schema, landing, paths


def test_price_store(spark, data_dir, tmp_path):
    root, schema, landing, _ = _setup(spark, data_dir, tmp_path, "price_bars")
    store = str(tmp_path / "store")
    handler = PriceStore(spark, store, spark.read.parquet(os.path.join(root, "price_batches.parquet")))
    stream_files(spark, handler, landing, schema, f"{store}/_checkpoint")
    expected = rows_of(jobs.prices_refresh(spark, root))
    assert_same_rows(rows_of(handler.result()), expected)
    assert len(handler.bars.log.committed()) == 5

    # A retried micro-batch (same epoch, same rows) changes nothing.
    again = spark.read.schema(schema).parquet(os.path.join(landing, "part-004.parquet"))
    handler(again, 4)
    assert_same_rows(rows_of(handler.result()), expected)


def test_price_store_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    schema = spark.read.parquet(os.path.join(root, "price_bars.parquet")).schema
    staged = split_table(os.path.join(root, "price_bars.parquet"), str(tmp_path / "staged"), 6, 11)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for p in staged[:3]:
        shutil.copy2(p, landing)
    store = str(tmp_path / "store")
    batches = spark.read.parquet(os.path.join(root, "price_batches.parquet"))
    stream_files(spark, PriceStore(spark, store, batches), landing, schema, f"{store}/_checkpoint")
    for p in staged[3:]:
        shutil.copy2(p, landing)
    handler = PriceStore(spark, store, batches)
    stream_files(spark, handler, landing, schema, f"{store}/_checkpoint")
    assert len(handler.bars.log.committed()) == 6
    assert_same_rows(rows_of(handler.result()), rows_of(jobs.prices_refresh(spark, root)))


def test_fundamentals_stream(spark, data_dir, tmp_path):
    root, schema, landing, _ = _setup(spark, data_dir, tmp_path, "fundamentals_payloads", parts=4)
    store = str(tmp_path / "store")
    base = spark.read.parquet(os.path.join(root, "stock_metrics.parquet"))
    handler = FundamentalsStream(spark, store, base, compact_every=2)
    stream_files(spark, handler, landing, schema, f"{store}/_checkpoint")

    # Brute force: per (symbol, run day) the usable row with the latest arrival, ties by payload text.
    winners = {}
    for r in spark.read.parquet(os.path.join(root, "fundamentals_payloads.parquet")).collect():
        obj = py_parse(r.payload)
        if r.http_status != 200 or obj is None:
            continue
        key = (r.symbol, r.requested_on)
        if key not in winners or (r.fetched_at, r.payload) > winners[key][0]:
            winners[key] = ((r.fetched_at, r.payload), obj)
    table = {}
    for r in base.collect():
        table[(r.symbol, r.date)] = tuple(None if v is not None and v != v else v for v in r[2:])
    for key, (_, obj) in winners.items():
        table[key] = py_metrics(obj)
    expected = [(*k, *v) for k, v in table.items()]
    assert_same_rows(rows_of(handler.result()), expected)
    assert handler.quarantine().count() == jobs.payload_rejects(spark, root).count()


def test_macro_replay(spark, data_dir, tmp_path):
    root, schema, landing, _ = _setup(spark, data_dir, tmp_path, "macro_series", parts=5)
    store = str(tmp_path / "store")
    handler = MacroReplay(spark, store)
    stream_files(spark, handler, landing, schema, f"{store}/_checkpoint")

    raw = spark.read.parquet(os.path.join(root, "macro_series.parquet"))
    table = {}
    for v in sorted(r[0] for r in raw.select("vintage_id").distinct().collect()):
        for r in macro.macro_regimes(raw.where(F.col("vintage_id") == v)).collect():
            table[r.date] = tuple(r)
    assert_same_rows(rows_of(handler.result()), list(table.values()))


def test_listing_replay(spark, data_dir, tmp_path):
    root, schema, landing, _ = _setup(spark, data_dir, tmp_path, "index_pages", parts=4)
    store = str(tmp_path / "store")
    stocks = spark.read.parquet(os.path.join(root, "stocks.parquet"))
    handler = ListingReplay(spark, store, stocks)
    stream_files(spark, handler, landing, schema, f"{store}/_checkpoint")

    dim = {r.symbol: tuple(r) for r in jobs.stocks_conform(spark, root).collect()}
    pages = spark.read.parquet(os.path.join(root, "index_pages.parquet")).where("http_status = 200").collect()
    members = sorted((m for p in pages for m in py_members(p)), key=lambda m: (m[3], m[0], m[1]))
    for m in members:
        if m[4] is not None:
            dim[m[4]] = (m[4], m[5], m[6], m[7], m[2])
    assert_same_rows(rows_of(handler.result()), list(dim.values()))


STREAM_AND_BATCH = {
    "macro_regimes_replay": None,
    "fundamentals_stream": None,
    "price_store_stream": jobs.prices_refresh,
    "constituents_replay_stream": None,
}


@pytest.mark.parametrize("name", STREAM_AND_BATCH)
def test_stream_jobs_read_files_and_folders(spark, data_dir, tmp_path, name):
    """A table in three part files gives the rows of the same table in one file; a rerun changes nothing."""
    from regimelens.streaming import jobs as sj

    root, parted = os.path.join(data_dir, "sf0.001"), tmp_path / "parted"
    for table in ("macro_series", "fundamentals_payloads", "price_bars", "index_pages"):
        split_table(os.path.join(root, f"{table}.parquet"), str(parted / f"{table}.parquet"), 3, 5)
    for table in ("stock_metrics", "price_batches", "stocks"):
        os.symlink(os.path.join(root, f"{table}.parquet"), parted / f"{table}.parquet")
    store = str(tmp_path / name)
    first = rows_of(getattr(sj, name)(spark, root, store))
    assert first
    assert_same_rows(rows_of(getattr(sj, name)(spark, root, store)), first)
    assert_same_rows(rows_of(getattr(sj, name)(spark, str(parted))), first)
    if STREAM_AND_BATCH[name]:
        assert_same_rows(first, rows_of(STREAM_AND_BATCH[name](spark, root)))


def test_price_store_survives_a_stop_between_writes(spark, data_dir, tmp_path, monkeypatch):
    """A load that fails after its first write and is retried gives the batch result."""
    root = os.path.join(data_dir, "sf0.001")
    handler = PriceStore(spark, str(tmp_path / "store"), spark.read.parquet(os.path.join(root, "price_batches.parquet")))
    bars = spark.read.parquet(os.path.join(root, "price_bars.parquet"))
    early, late = bars.where("batch_id % 2 = 0"), bars.where("batch_id % 2 = 1")
    handler(early, 0)
    before = rows_of(handler.result())
    with monkeypatch.context() as patch:
        patch.setattr(handler.requests, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handler(late, 1)
    assert_same_rows(rows_of(handler.result()), before)
    handler(late, 1)
    assert_same_rows(rows_of(handler.result()), rows_of(jobs.prices_refresh(spark, root)))
