"""The backtest against a plain-Python date-by-date simulation of the same method.

The simulation walks the macro observations one by one, as a single-machine
backtest would: entry on the latest calendar date at or before the observation,
exit on the latest calendar date at or before entry + floor(months x 30.5)
days, member returns on exact dates, cohort means, complete observations only,
and per regime the mean of the per-observation cohort means in percent.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from regimelens import jobs
from tests.conftest import rows_of

COHORTS = ("Q1", "Q2", "Q3", "Q4")


def simulate(prices, members, cohorts, regimes, months=12, start_year=2015):
    """prices: {(symbol, date): close}; members: universe symbols; cohorts: {symbol: Q-code};
    regimes: [(date, regime)].  Returns {regime: (observations, [q1..q4 percent or None])}."""
    cal = sorted({d for (s, d) in prices if s in members})
    if not cal:
        return {}
    last = cal[-1]
    by_cohort = defaultdict(list)
    for s, c in cohorts.items():
        if s in members:
            by_cohort[c].append(s)
    kept = defaultdict(list)
    for date, regime in sorted(regimes):
        if date < dt.date(start_year, 1, 1):
            continue
        i = bisect.bisect_right(cal, date) - 1
        if i < 0:
            continue
        entry = cal[i]
        target = entry + dt.timedelta(days=math.floor(months * 30.5))
        exit_ = cal[bisect.bisect_right(cal, target) - 1]
        if not (exit_ > entry and exit_ <= last - dt.timedelta(days=7)):
            continue
        means = []
        complete = True
        for c in COHORTS:
            if not by_cohort[c]:
                means.append(None)
                continue
            rets = []
            for s in by_cohort[c]:
                a, b = prices.get((s, entry)), prices.get((s, exit_))
                if a is None or b is None or a == 0:
                    continue
                rets.append((b - a) / a)
            if not rets:
                complete = False
                break
            means.append(sum(rets) / len(rets))
        if complete and any(by_cohort[c] for c in COHORTS):
            kept[regime].append(means)
    out = {}
    for regime, obs in kept.items():
        qs = []
        for k in range(4):
            vals = [o[k] for o in obs if o[k] is not None]
            qs.append(None if not vals else 100.0 * sum(vals) / len(vals))
        out[regime] = (len(obs), qs)
    return out


def _inputs(spark, root):
    prices = {(r.symbol, r.date): r.close for r in jobs.prices_refresh(spark, root).collect()}
    regimes = [(r.date, r.regime) for r in jobs.macro_regimes(spark, root).collect()]
    return prices, regimes


def _compare(actual_rows, expected):
    got = {r[0]: (r[1], list(r[2:6])) for r in actual_rows}
    assert set(got) == set(expected)
    for regime, (n, qs) in expected.items():
        gn, gq = got[regime]
        assert gn == n, regime
        for x, y in zip(gq, qs):
            if y is None:
                assert x is None
            else:
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (regime, gq, qs)


def _screen_codes(rows):
    code = {
        "Q1 Profile (Aggressive)": "Q1",
        "Q2 Profile (Moderate)": "Q2",
        "Q3 Profile (Value)": "Q3",
        "Q4 Profile (Defensive)": "Q4",
    }
    return {s: code[p] for s, p in rows if p in code}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_run_and_by_index(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    prices, regimes = _inputs(spark, root)
    stocks = jobs.stocks_conform(spark, root).collect()
    by_index = rows_of(jobs.backtest_by_index(spark, root))
    for index in sorted({r.market_index for r in stocks}):
        members = {r.symbol for r in stocks if r.market_index == index}
        screen = jobs.screener_run(spark, root, index).select("symbol", "profile").collect()
        expected = simulate(prices, members, _screen_codes(screen), regimes)
        _compare([r[1:] for r in by_index if r[0] == index], expected)
        if index == "sp500":
            _compare(rows_of(jobs.backtest_run(spark, root)), expected)


def test_holding_grid(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    prices, regimes = _inputs(spark, root)
    members = {r.symbol for r in jobs.stocks_conform(spark, root).collect() if r.market_index == "sp500"}
    codes = _screen_codes(jobs.screener_run(spark, root).select("symbol", "profile").collect())
    grid = rows_of(jobs.backtest_holding_grid(spark, root))
    assert {r[0] for r in grid} <= set(range(1, 25))
    for m in (1, 6, 12, 24):
        _compare([r[1:] for r in grid if r[0] == m], simulate(prices, members, codes, regimes, months=m))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watchlist_backtest(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    prices, regimes = _inputs(spark, root)
    first = spark.read.parquet(os.path.join(root, "watchlists.parquet")).orderBy("list_id").first()
    members = {t.strip().upper() for t in first.tickers.split(",") if t.strip()}
    screen = jobs.watchlist_screens(spark, root).where(f"list_id = {first.list_id}").select("symbol", "profile").collect()
    expected = simulate(prices, members, _screen_codes(screen), regimes)
    _compare(rows_of(jobs.watchlist_backtest(spark, root)), expected)
