"""The nightly run over all indexes against plain Python over the parsed listings and payloads."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F

from regimelens import jobs, runs
from regimelens.session import new_work_dir
from regimelens.sources import payloads as pl

CODES = ("sp500", "nasdaq100", "smi", "eurostoxx50")
METRICS = ("revenue_growth", "earnings_growth", "forward_pe", "debt_to_ebitda", "market_cap")


def clean(row):
    return tuple(None if v is None or v != v else v for v in (row[m] for m in METRICS))


def expected_screens(spark, root):
    members = jobs.constituent_members(spark, root).where("symbol is not null").collect()
    pages = spark.read.parquet(os.path.join(root, "index_pages.parquet")).where("http_status = 200").collect()
    stocks = jobs.stocks_conform(spark, root).collect()
    universes = {}
    for code in CODES:
        newest = max((p.fetched_at.date() for p in pages if p.index_code == code), default=None)
        rows = [m for m in members if m.index_code == code and m.fetched_at.date() == newest]
        rows.sort(key=lambda m: (m.fetched_at, m.page_id, m.row_no))
        universes[code] = {m.symbol: (m.name, m.sector, m.industry) for m in rows or [s for s in stocks if s.market_index == code]}

    metrics = {(r.symbol, r.date): clean(r) for r in spark.read.parquet(os.path.join(root, "stock_metrics.parquet")).collect()}
    raw = spark.read.parquet(os.path.join(root, "fundamentals_payloads.parquet"))
    day = raw.agg(F.max("requested_on")).first()[0]
    winners = pl.newest_usable(raw.where(F.col("requested_on") == F.lit(day))).select("symbol", *pl.metrics_from_parsed(F.col("_p"))).collect()
    for r in winners:
        if any(r.symbol in universe for universe in universes.values()):
            metrics.setdefault((r.symbol, day), clean(r))
    last = max(date for _, date in metrics)

    found = {}
    for code, universe in universes.items():
        rows = {s: metrics[s, last] for s in universe if (s, last) in metrics}
        pe = statistics.median([r[2] for r in rows.values() if r[2] is not None and r[2] > 0] or [15.0])
        debt = statistics.median([r[3] for r in rows.values() if r[3] is not None] or [2.0])
        for symbol, r in rows.items():
            label = {(True, False): "Q1", (True, True): "Q2", (False, True): "Q3", (False, False): "Q4"}
            profile = "Un" if None in r[2:4] else label[r[2] > pe, r[3] > debt]
            found[code, symbol] = (*universe[symbol], *r, profile)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_run(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    store = new_work_dir(spark, "daily-test")
    found = {(r[0], r[1]): (*r[2:10], r[10][:2]) for r in runs.run_daily_screens(spark, root, store).collect()}
    assert found == expected_screens(spark, root)
    first = runs.VersionedTable(spark, f"{store}/loads/daily").read().first()
    assert first.fetched + first.failed == first.to_fetch

    # A second run finds what the first one stored, writes one day only, and returns the same rows.
    again = {(r[0], r[1]): (*r[2:10], r[10][:2]) for r in runs.run_daily_screens(spark, root, store).collect()}
    second = runs.VersionedTable(spark, f"{store}/loads/daily").read().first()
    assert again == found and second.cached == first.cached + first.fetched and second.fetched == 0
    assert runs._loaded_days(spark, store).read().select("date").distinct().count() == 1
    screens = spark.read.option("recursiveFileLookup", True).csv(f"{store}/index_screens", header=True)
    assert screens.count() == 2 * len(found)


def test_loads_leave_other_days_alone(spark, data_dir):
    """Each day's files stay as they are when another day is loaded."""
    root = os.path.join(data_dir, "odd")
    store = new_work_dir(spark, "days-test")
    days = [r[0] for r in spark.read.parquet(os.path.join(root, "fundamentals_payloads.parquet")).select("requested_on").distinct().orderBy("requested_on").collect()][-2:]
    files = lambda: {r[0] for r in runs._loaded_days(spark, store).read().select("_metadata.file_path").distinct().collect()}
    runs.load_fundamentals(spark, root, store, "sp500", days[0])
    before = files()
    runs.load_fundamentals(spark, root, store, "sp500", days[1])
    assert before < files()
