"""Edge cases of the screening, macro and price rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from regimelens import jobs
from regimelens.functions.labels import REGIME_LABELS
from tests.conftest import rows_of, write_tables

NAN = float("nan")
L = dt.date(2026, 6, 1)

# Made-up securities and fundamentals.  Medians: positive P/E {5, 10, 20, 20, 25, 30} -> 20;
# debt {0.5, 1, 1, 2, 2, 2, 3, 5} -> 2.
STOCKS = [
    ("A", "Alpha", "Tech", "Soft", "sp500"),
    ("B", "Beta", "Tech", "Hard", "sp500"),
    ("C", "Gamma", "Energy", "Oil", None),  # stored before the index column: reads sp500
    ("D", "Delta", "Energy", "Gas", "sp500"),
    ("E", "Eps", None, "x", "sp500"),
    ("F", "Phi", "Tech", "Soft", "sp500"),
    ("G", "Gee", "Util", "Water", "sp500"),
    ("H", "Aitch", "Util", "Power", "sp500"),
    ("I", "Iota", "Tech", "Soft", "sp500"),
    ("OLD", "Old Co", "Tech", "Soft", "sp500"),
    ("X", "Ex", "Tech", "Soft", "smi"),
]
# symbol, date, revenue_growth, earnings_growth, forward_pe, debt_to_ebitda, market_cap
METRICS = [
    ("A", L, 0.05, 0.1, 10.0, 1.0, 2.5e9),
    ("B", L, 0.10, 0.3, 20.0, 3.0, 1e9),  # P/E equal to the median: low
    ("C", L, 0.20, 0.2, 30.0, 2.0, None),  # debt equal to the median: low
    ("D", L, None, 0.1, -5.0, 5.0, 1e9),  # negative P/E: left out of the median, low
    ("E", L, 0.30, 0.3, NAN, 2.0, 1e9),  # NaN P/E: unclassified, still feeds the debt median
    ("F", L, 0.30, 0.3, 20.0, None, 1e9),  # no debt: unclassified, still feeds the P/E median
    ("G", L, 0.01, 0.0, 5.0, 0.5, 1e9),
    ("H", L, 0.01, 0.0, 0.0, 1.0, 1e9),  # P/E 0: low, and dropped from the Q4 ranking
    ("I", L, 0.20, 0.1, 25.0, 2.0, 1e9),  # ties C on revenue growth: symbol breaks the tie
    ("OLD", L - dt.timedelta(days=30), 0.9, 0.9, 50.0, 9.0, 1e9),  # only an older snapshot: vanishes
    ("ORPHAN", L, 0.9, 0.9, 50.0, 9.0, 1e9),  # not in stocks: vanishes
    ("X", L, 0.1, 0.1, 8.0, 1.0, 1e9),
]


@pytest.fixture()
def screen_dir(spark, tables_dir):
    return write_tables(spark, tables_dir, stocks=STOCKS, stock_metrics=METRICS)


def test_profiles_and_medians(spark, screen_dir):
    prof = dict(rows_of(jobs.screener_run(spark, screen_dir).select("symbol", "profile")))
    assert prof == {
        "A": "Q4 Profile (Defensive)",
        "B": "Q3 Profile (Value)",
        "C": "Q1 Profile (Aggressive)",
        "D": "Q3 Profile (Value)",
        "E": "Unclassified",
        "F": "Unclassified",
        "G": "Q4 Profile (Defensive)",
        "H": "Q4 Profile (Defensive)",
        "I": "Q1 Profile (Aggressive)",
    }
    thr = {r.market_index: tuple(r)[1:] for r in jobs.screen_thresholds(spark, screen_dir).collect()}
    assert thr == {"sp500": (20.0, 2.0, 6, 8), "smi": (8.0, 1.0, 1, 1)}
    approx = {r.market_index: tuple(r)[1:] for r in jobs.approx_screen_thresholds(spark, screen_dir).collect()}
    assert approx["sp500"][0] in (20.0,) and approx["sp500"][1] == 2.0


def test_top_candidates(spark, screen_dir):
    top = [(r.profile, r.rank, r.symbol) for r in jobs.top_candidates(spark, screen_dir).orderBy("profile", "rank").collect()]
    assert top == [
        ("Q1 Profile (Aggressive)", 1, "C"),
        ("Q1 Profile (Aggressive)", 2, "I"),
        ("Q3 Profile (Value)", 1, "B"),
        ("Q3 Profile (Value)", 2, "D"),  # missing revenue growth sorts last but still ranks
        ("Q4 Profile (Defensive)", 1, "G"),
        ("Q4 Profile (Defensive)", 2, "A"),
    ]


def test_sector_matrix_and_cohorts(spark, screen_dir):
    matrix = {r.sector: tuple(r)[1:] for r in jobs.sector_profile_matrix(spark, screen_dir).collect()}
    assert matrix == {
        "Tech": (1, 0, 1, 1, 1),
        "Energy": (1, 0, 1, 0, 0),
        "Util": (0, 0, 0, 2, 0),
    }
    cohorts = {r.cohort: (r.members, list(r.symbols)) for r in jobs.profile_cohorts(spark, screen_dir).collect()}
    assert cohorts == {
        "Q1: Aggressive": (2, ["C", "I"]),
        "Q2: Moderate": (0, []),
        "Q3: Value": (2, ["B", "D"]),
        "Q4: Defensive": (3, ["A", "G", "H"]),
    }


def test_display_text(spark, screen_dir):
    text = {r.symbol: tuple(r)[2:] for r in jobs.screen_display(spark, screen_dir).collect()}
    assert text["A"] == ("$2.5B", "10.0", "1.00", "5.0%", "10.0%")
    assert text["C"][0] == "N/A"
    assert text["D"][1:4] == ("-5.0", "5.00", "N/A")
    assert text["E"][1] == "N/A"


def test_limited_and_watchlists(spark, tables_dir):
    lists = [
        (1, dt.datetime(2026, 1, 1), "mine", " a, b ,,B;, zz "),  # made-up typed list
        (2, dt.datetime(2026, 1, 2), None, "x,orphan"),
    ]
    root = write_tables(spark, tables_dir, stocks=STOCKS, stock_metrics=METRICS, watchlists=lists)
    limited = dict(rows_of(jobs.screen_limited(spark, root, n=3).select("symbol", "profile")))
    # First three sp500 symbols: A, B, C; medians P/E (10+20)/2... of {10, 20, 30} = 20, debt {1, 3, 2} = 2.
    assert limited == {"A": "Q4 Profile (Defensive)", "B": "Q3 Profile (Value)", "C": "Q1 Profile (Aggressive)"}
    parsed = rows_of(jobs.ticker_list_parse(spark, root).orderBy("list_id", "position"))
    assert parsed == [(1, 1, "A"), (1, 2, "B"), (1, 3, "B;"), (1, 4, "ZZ"), (2, 1, "X"), (2, 2, "ORPHAN")]
    screens = {(r.list_id, r.symbol): r.profile for r in jobs.watchlist_screens(spark, root).collect()}
    assert screens == {
        (1, "A"): "Q4 Profile (Defensive)",  # medians of {10, 20} = 15 and {1, 3} = 2
        (1, "B"): "Q2 Profile (Moderate)",
        (2, "X"): "Q4 Profile (Defensive)",
        (2, "ORPHAN"): "Q2 Profile (Moderate)",  # no stocks row needed; medians of {8, 50}, {1, 9}
    }
    custom = {r.symbol: tuple(r) for r in jobs.custom_universe_load(spark, root).collect()}
    assert custom["A"] == ("A", "Alpha", "Tech", "Soft", "sp500")
    assert custom["ZZ"] == ("ZZ", "Custom Stock ZZ", "Custom", "Custom", "custom")
    assert custom["B;"][4] == "custom" and custom["C"][4] is None  # existing rows stay as stored
    assert len(custom) == len(STOCKS) + 3


def _series(rows):
    return [
        (v, code, dt.datetime(2000, 1, 1), "DATE", d, val) for (v, code, d, val) in rows
    ]


def test_macro_rules(spark, tables_dir):
    weeks = [dt.date(1990, 1, 3) + dt.timedelta(days=7 * k) for k in range(20)]
    bal = [(1, "balance_sheet", d, "100") for d in weeks]
    bal[15] = (1, "balance_sheet", weeks[15], ".")  # missing: filled forward
    bal.append((1, "balance_sheet", weeks[19], " 150 "))  # repeated date keeps the largest value
    months = [dt.date(1990, m, 1) for m in range(1, 6)]
    rate = [(1, "policy_rate", d, v) for d, v in zip(months, ["1.0", "2.5", "NaN", "3.0", "2.0"])]
    stale = [(0, "balance_sheet", weeks[0], "999")]  # an older download is ignored
    root = write_tables(spark, tables_dir, macro_series=_series(bal + rate + stale))
    regimes = {r.date: r for r in jobs.macro_regimes(spark, root).collect()}
    # Aligned calendar: weekly dates plus month starts from the first balance value on (Jan 1 has no balance yet).
    aligned = sorted(set(weeks) | set(months[1:]))
    assert sorted(regimes) == aligned
    thr = jobs.rate_threshold(spark, root).first()
    assert (thr.threshold, thr.rows) == (2.5, 0)  # no row since 2000: the default
    trend = {r.date: (r.lagged, r.trend) for r in jobs.balance_trend(spark, root).collect()}
    for i, d in enumerate(aligned):
        lagged, t = trend[d]
        if i < 13:
            assert (lagged, t) == (None, "QE")
        else:
            assert lagged == 100.0
            assert t == ("QE" if d == weeks[19] else "QT")  # unchanged balance is QT
    for d, r in regimes.items():
        high = r.fedfunds >= 2.5  # a rate equal to the threshold is high
        qe = trend[d][1] == "QE"
        code = {(False, True): "Q1", (True, True): "Q2", (False, False): "Q3", (True, False): "Q4"}[(high, qe)]
        assert r.regime == REGIME_LABELS[code]
    assert regimes[weeks[19]].walcl == 150.0
    assert regimes[dt.date(1990, 3, 7)].fedfunds == 2.5  # 'NaN' on Mar 1 is filled from Feb
    spans = rows_of(jobs.regime_spans(spark, root))
    assert sum(r[4] for r in spans) == len(aligned)
    assert [r[0] for r in spans] == list(range(1, len(spans) + 1))


def test_price_rules(spark, tables_dir):
    t0 = dt.datetime(2020, 1, 1)
    batches = [
        (1, "sp500", t0, False, ["A", "B", "C"]),
        (2, "sp500", t0 + dt.timedelta(days=1), False, ["A", "B", "NOPE"]),  # later: wins for A and B
        (3, "sp500", t0 + dt.timedelta(days=2), True, ["A"]),  # returned nothing: changes nothing
    ]
    d = dt.date(2019, 12, 30)
    bars = [
        ("A", d, 10.0, 1, 1),
        ("B", d, 20.0, 1, 1),
        ("C", d, 30.0, 1, 1),
        ("C", dt.date(2014, 12, 29), 1.0, 1, 1),  # before the start date
        ("A", d, 11.0, 1, 2),
        ("A", d, 12.0, 1, 2),  # repeated week in one batch: largest close
        ("A", d + dt.timedelta(days=7), NAN, 1, 2),  # missing close
        ("A", d + dt.timedelta(days=14), 0.0, 1, 2),  # zero close kept
        ("Z", d, 5.0, 1, 2),  # not requested by its batch
    ]
    root = write_tables(spark, tables_dir, price_batches=batches, price_bars=bars)
    stored = sorted(rows_of(jobs.prices_refresh(spark, root)))
    # B was requested by batch 2, which returned none of its bars: its history is wiped.
    assert stored == [("A", d, 12.0), ("A", d + dt.timedelta(days=14), 0.0), ("C", d, 30.0)]
    status = jobs.price_table_status(spark, root).first()
    assert (status.rows, status.symbols, status.zero_closes) == (3, 2, 1)
    rejects = sorted((r.batch_id, r.symbol, r.reason) for r in jobs.price_bar_rejects(spark, root).collect())
    assert rejects == [(1, "C", "before_start"), (2, "A", "missing_close"), (2, "Z", "not_requested")]
    outcomes = {r.batch_id: (r.requested, r.returned, r.rows, list(r.missing), r.applied) for r in jobs.batch_outcomes(spark, root).collect()}
    assert outcomes == {
        1: (3, 3, 4, [], True),
        2: (3, 1, 5, ["B", "NOPE"], True),
        3: (1, 0, 0, ["A"], False),
    }
    revisions = rows_of(jobs.price_revisions(spark, root))
    assert [(r[0], r[2], r[3], r[4]) for r in revisions] == [("A", 2, 10.0, 12.0)]
    assert math.isclose(revisions[0][5], 0.2)
