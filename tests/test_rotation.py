"""The regime rotation against a plain-Python walk through the regimes."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
from itertools import groupby

import pytest

from regimelens import jobs
from regimelens.plans.rotation import regime_rotation


def walk(prices, members, codes, regimes):
    """Trades of one universe: prices {(symbol, date): close}, codes {symbol: Q1..Q4}, regimes [(date, label)] from the start year."""
    cal = sorted({d for s, d in prices if s in members})
    runs = [(label, next(rows)[0]) for label, rows in groupby(sorted(regimes), key=lambda r: r[1])]
    before = lambda day: bisect.bisect_right(cal, day) - 1
    trades, growth, whole = [], 1.0, 1.0
    for (label, first), (_, end) in zip(runs, runs[1:]):
        if not cal or before(end) < 0:
            continue
        enter, leave = cal[max(before(first), 0)], cal[before(end)]
        if not enter < leave <= cal[-1] - dt.timedelta(days=7):
            continue

        def mean(symbols):
            ends = [(prices.get((s, enter)), prices.get((s, leave))) for s in symbols]
            rets = [(b - a) / a for a, b in ends if a and b is not None]
            return len(rets), sum(rets) / len(rets) if rets else None

        n, ret = mean([s for s in members if codes.get(s) == label[:2]])
        universe = mean(members)[1]
        growth *= 1 + (ret or 0)
        whole *= 1 + (universe or 0)
        trades.append((label, enter, leave, n, ret, universe, growth, whole))
    return trades


def assert_equal(found, expected):
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a[:4] == b[:4]
        for x, y in zip(a[4:], b[4:]):
            assert x is y is None or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rotation_of_every_index(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    prices = {(r.symbol, r.date): r.close for r in jobs.prices_refresh(spark, root).collect()}
    regimes = [(r.date, r.regime) for r in jobs.macro_regimes(spark, root).collect() if r.date.year >= 2015]
    codes = {(r.market_index, r.symbol): r.profile[:2] for r in jobs.screen_by_index(spark, root).collect()}
    stocks = jobs.stocks_conform(spark, root).collect()
    found = jobs.regime_rotation(spark, root).orderBy("market_index", "entry_date").collect()
    for index in {r.market_index for r in stocks}:
        members = {r.symbol for r in stocks if r.market_index == index}
        own = [r for r in found if r.market_index == index]
        expected = walk(prices, members, {s: codes.get((index, s)) for s in members}, regimes)
        assert_equal([(r.regime, r.entry_date, r.exit_date, r.priced, r.ret, r.universe_ret, r.growth, r.universe_growth) for r in own], expected)
        assert all(r.cohort[:2] == r.regime[:2] for r in own)
        assert all(a.exit_date == b.entry_date for a, b in zip(own, own[1:]))
    assert len(found) > 5


def test_first_run_starts_with_the_calendar(spark):
    """A run from before the first price, a cohort without members, and a total loss."""
    monday = dt.date(2020, 1, 6)
    weeks = [monday + dt.timedelta(days=7 * i) for i in range(12)]
    rows = [("A", "Q1", d, 10.0 + i) for i, d in enumerate(weeks)] + [("B", None, d, 0.0 if i > 4 else 5.0) for i, d in enumerate(weeks)]
    prices = spark.createDataFrame(rows, "symbol string, code string, date date, close double")
    runs = [("Q1: x", dt.date(2019, 11, 1)), ("Q2: x", weeks[3] + dt.timedelta(days=1)), ("Q1: x", weeks[6]), ("Q4: x", weeks[11])]
    regimes = spark.createDataFrame([(d, r) for r, d in runs], "date date, regime string")
    found = regime_rotation(regimes, prices, 2019).orderBy("entry_date").collect()
    assert [(r.entry_date, r.exit_date, r.priced) for r in found] == [(weeks[0], weeks[3], 1), (weeks[3], weeks[6], 0)]
    assert found[1].ret is None and found[1].growth == found[0].growth == 1.3
    assert regime_rotation(regimes.where("false"), prices, 2019).count() == 0
    assert regime_rotation(regimes, prices.where("false"), 2019).count() == 0
