"""Writing runs (resume, no overwrite), exports, approximations and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regimelens import jobs, runs
from regimelens.sources.sinks import read_screen_csv, write_screen_csv
from regimelens.sources.store import VersionedTable
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_fundamentals_load_resumes(spark, root, tmp_path):
    store = str(tmp_path / "store")
    day = spark.read.parquet(os.path.join(root, "fundamentals_payloads.parquet")).agg(F.max("requested_on")).first()[0]
    first = runs.load_fundamentals(spark, root, store, "sp500", day)
    s1 = first["ingest_summary"].first()
    assert s1.universe == s1.cached + s1.to_fetch and s1.to_fetch == s1.fetched + s1.failed
    assert first["stock_metrics"].count() == jobs.fundamentals_refresh(spark, root, day=day).count()
    # A second run of the same day fetches only what failed before.
    second = runs.load_fundamentals(spark, root, store, "sp500", day)
    s2 = second["ingest_summary"].first()
    assert s2.to_fetch == s1.failed and s2.fetched == 0
    assert_same_rows(rows_of(second["stock_metrics"]), rows_of(first["stock_metrics"]))
    assert [r[0] for r in runs._loaded_days(spark, store).read().select("date").distinct().collect()] == [day]


def test_backtest_run_loads_missing_prices_once(spark, root, tmp_path):
    store = str(tmp_path / "store")
    summary = runs.run_backtest(spark, root, store, "sp500")
    assert_same_rows(rows_of(summary), rows_of(jobs.backtest_run(spark, root)))
    stored = rows_of(runs.stored(spark, root, store, "historical_prices"))
    members = {r.symbol for r in jobs.stocks_conform(spark, root).collect() if r.market_index == "sp500"}
    expected = [r for r in rows_of(jobs.prices_refresh(spark, root)) if r[0] in members]
    assert_same_rows(stored, expected)
    # Every member is cached now (or has no history anywhere): nothing more to load.
    runs.run_backtest(spark, root, store, "sp500")
    assert_same_rows(rows_of(runs.stored(spark, root, store, "historical_prices")), expected)


def test_screener_run_writes_screen_and_report(spark, root, tmp_path):
    store = str(tmp_path / "store")
    out = runs.run_screener(spark, root, store, "sp500")
    runs.run_screener(spark, root, store, "smi")
    assert_same_rows(rows_of(out["screen"]), rows_of(jobs.screener_run(spark, root)))
    assert_same_rows(rows_of(out["top_candidates"]), rows_of(jobs.top_candidates(spark, root)))
    assert_same_rows(rows_of(out["sector_matrix"]), rows_of(jobs.sector_profile_matrix(spark, root)))
    assert_same_rows(rows_of(out["current_regime"]), rows_of(jobs.current_regime(spark, root)))
    back = read_screen_csv(spark, f"{store}/screens", "sp500")
    assert_same_rows(rows_of(back.drop("universe")), rows_of(jobs.screener_run(spark, root)))
    assert read_screen_csv(spark, f"{store}/screens", "smi").count() == jobs.screener_run(spark, root, "smi").count()


def test_export_replaces_only_its_universe(spark, root, tmp_path):
    out = str(tmp_path / "exports")
    # Made-up rows with odd text: spaces, quotes, commas, empty strings and NULL numbers.
    odd = spark.createDataFrame(
        [(" A ", 'Q "x", inc', "", None, None, None, None, None, None, "Unclassified")],
        "symbol string, name string, sector string, industry string, revenue_growth double, earnings_growth double, "
        "forward_pe double, debt_to_ebitda double, market_cap double, profile string",
    )
    write_screen_csv(odd, out, "smi")
    write_screen_csv(odd.withColumn("symbol", F.lit("OLD")), out, "sp500")
    exported = jobs.screen_export(spark, root, "sp500", out)
    expected = [("sp500", *r) for r in rows_of(jobs.screener_run(spark, root))]
    assert_same_rows(rows_of(exported), expected)
    assert rows_of(read_screen_csv(spark, out, "smi")) == [("smi", " A ", 'Q "x", inc', "", None, None, None, None, None, None, "Unclassified")]


def test_stored_versions_never_overwrite(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.write(spark.createDataFrame([(1,)], "x int"))
    t.write(spark.createDataFrame([(2,)], "x int"))
    assert rows_of(t.read()) == [(2,)] and rows_of(t.read(before=1)) == [(1,)]
    folders = sorted(os.listdir(str(tmp_path / "t")))
    assert len([f for f in folders if f.startswith("v=")]) == 2


def _rank_ok(value, population):
    pop = sorted(population)
    n = len(pop)
    mid = (n + 1) / 2
    tol = max(1, 0.01 * n)
    return any(v == value and abs((i + 1) - mid) <= tol for i, v in enumerate(pop))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rates = [r.rate for r in jobs.macro_align(spark, root).collect() if r.date >= dt.date(2000, 1, 1)]
    approx = jobs.approx_rate_threshold(spark, root).first().threshold
    assert approx == 2.5 if not rates else _rank_ok(approx, rates)

    snap = jobs.latest_snapshot(spark, root).collect()
    for r in jobs.approx_screen_thresholds(spark, root).collect():
        rows = [s for s in snap if s.market_index == r.market_index]
        pe = [s.forward_pe for s in rows if s.forward_pe is not None and s.forward_pe > 0]
        debt = [s.debt_to_ebitda for s in rows if s.debt_to_ebitda is not None]
        assert r.pe_median == 15.0 if not pe else _rank_ok(r.pe_median, pe)
        assert r.debt_median == 2.0 if not debt else _rank_ok(r.debt_median, debt)

    bars = spark.read.parquet(os.path.join(root, "price_bars.parquet")).where(F.col("close").isNotNull() & ~F.isnan("close"))
    batches = spark.read.parquet(os.path.join(root, "price_batches.parquet"))
    exact = dict(rows_of(bars.join(batches, "batch_id").groupBy("universe").agg(F.count_distinct("symbol"))))
    got = dict(rows_of(jobs.approx_price_coverage(spark, root)))
    assert set(got) == set(exact)
    for u, n in exact.items():
        assert abs(got[u] - n) <= 0.05 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backtest_plan_stays_in_the_jvm(spark, root):
    plan = _plan(jobs.backtest_run(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan
    bars = _plan(jobs.prices_refresh(spark, root))
    assert "PushedFilters: [IsNotNull(bar_date), GreaterThanOrEqual(bar_date,2015-01-01)" in bars
    assert "ReadSchema: struct<symbol:string,bar_date:date,close:double,batch_id:bigint>" in bars


def test_top_k_and_medians_plan_without_hot_tasks(spark, root):
    # The top five of a profile are cut per partition before the shuffle.
    top = _plan(jobs.top_candidates(spark, root))
    assert "WindowGroupLimit" in top and "Partial" in top
    # The split points come from a sketch band; the exact median aggregate only
    # appears in the fallback branch for groups the band misses.
    screen = _plan(jobs.screener_run(spark, root))
    assert "percentile_approx" in screen


def test_by_index_equals_single_index(spark, root):
    by = rows_of(jobs.screen_by_index(spark, root))
    for index in {r[0] for r in by}:
        single = jobs.screener_run(spark, root, index).select(
            "symbol", "forward_pe", "debt_to_ebitda", "revenue_growth", "earnings_growth", "market_cap", "profile"
        )
        assert_same_rows([r[1:] for r in by if r[0] == index], rows_of(single))
