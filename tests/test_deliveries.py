"""Storing queries: what they write is on disk and equals what the plain query returns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from regimelens import jobs, runs
from tests.conftest import assert_same_rows, rows_of


def test_second_backtest_writes_no_prices(spark, sf0001, tmp_path):
    store = str(tmp_path)
    first = rows_of(runs.run_backtest(spark, sf0001, store, "sp500"))
    written = sorted(os.listdir(f"{store}/historical_prices"))
    assert_same_rows(rows_of(runs.run_backtest(spark, sf0001, store, "sp500")), first)
    assert sorted(os.listdir(f"{store}/historical_prices")) == written


def test_new_symbol_leaves_other_buckets_alone(spark, sf0001, tmp_path):
    """Loading one more symbol writes its bucket of the price history, and no file of the others."""
    store = str(tmp_path)
    prices = jobs.prices_refresh(spark, sf0001)
    new, *others = [r[0] for r in prices.select("symbol").distinct().orderBy("symbol").collect()]
    universe = lambda symbols: spark.createDataFrame([(s,) for s in symbols], "symbol string")
    files = lambda df: {r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect()}

    runs._with_missing_prices(spark, sf0001, store, universe(others))
    table = runs._price_history(spark, store)
    bucket = table.buckets_of(universe([new]))
    rest = [b for b in range(table.buckets) if b not in bucket]
    before = files(table.read(rest))
    loaded = runs._with_missing_prices(spark, sf0001, store, universe([new, *others]))
    assert_same_rows(rows_of(loaded), rows_of(prices))
    assert files(table.read(rest)) == before and len(files(table.read(bucket)) - before) > 0

    # A bucket whose rows all go is empty afterwards.
    table.write(prices.where("false"), bucket)
    assert table.read(bucket).isEmpty() and files(table.read()) == before
