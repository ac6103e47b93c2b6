"""Vendor payloads and listing pages against plain-Python parsers of the same rules."""

from __future__ import annotations

import datetime as dt
import html
import json
import math
import os
import re
from collections import defaultdict
from html.parser import HTMLParser

import pytest

from regimelens import jobs
from regimelens.sources import payloads as pl
from tests.conftest import assert_same_rows, rows_of, write_tables

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_number(v):
    """A JSON number or a string reading as a finite decimal; else None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str):
        t = v.strip()
        if not DECIMAL.fullmatch(t):
            return None
        f = float(t)
    else:
        return None
    return f if math.isfinite(f) else None


def py_parse(payload):
    """The payload as a dict when it is a JSON object, else None."""
    if payload is None or not payload.strip():
        return None
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def py_metrics(obj):
    debt = py_number(obj.get("debtToEbitda"))
    if debt is None:
        td, eb = py_number(obj.get("totalDebt")), py_number(obj.get("ebitda"))
        if td is not None and eb is not None and eb != 0:
            debt = td / eb
    return (
        py_number(obj.get("revenueGrowth")),
        py_number(obj.get("earningsGrowth")),
        py_number(obj.get("forwardPE")),
        debt,
        py_number(obj.get("marketCap")),
    )


def _payload_rows(spark, root):
    return spark.read.parquet(os.path.join(root, "fundamentals_payloads.parquet")).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_parse_and_rejects(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    parsed, rejects = [], []
    for r in _payload_rows(spark, root):
        obj = py_parse(r.payload)
        if r.http_status == 200 and obj is not None:
            parsed.append((r.symbol, r.requested_on, r.fetched_at, *py_metrics(obj)))
            continue
        if r.http_status is None or r.http_status != 200:
            reason = "http_status"
        elif r.payload is None or not r.payload.strip():
            reason = "no_payload"
        else:
            reason = "not_json_object"
        rejects.append((r.symbol, r.requested_on, r.fetched_at, r.http_status, reason))
    assert_same_rows(rows_of(jobs.payload_parse(spark, root)), parsed)
    assert_same_rows(rows_of(jobs.payload_rejects(spark, root)), rejects)


def test_payload_odd_values(spark, tables_dir):
    # Made-up vendor responses covering the lenient number rules.
    day, t = dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 9)
    payloads = [
        ("A", day, t, 200, '{"forwardPE": "12.5", "revenueGrowth": " 0.1 ", "marketCap": 1e3}'),
        ("B", day, t, 200, '{"forwardPE": NaN, "debtToEbitda": null, "totalDebt": 10, "ebitda": 4}'),
        ("C", day, t, 200, '{"forwardPE": "abc", "totalDebt": 10, "ebitda": 0, "earningsGrowth": true}'),
        ("D", day, t, 200, "{}"),
        ("E", day, t, 200, '[{"forwardPE": 3}]'),
        ("F", day, t, 200, '{"forwardPE": 3'),
        ("G", day, t, 200, "<html><body>Too Many Requests</body></html>"),
        ("H", day, t, 429, '{"forwardPE": 3}'),
        ("I", day, t, 200, "   "),
        ("J", day, t, 200, '{"forwardPE": Infinity, "debtToEbitda": "1e2", "marketCap": "12,5"}'),
    ]
    write_tables(spark, tables_dir, fundamentals_payloads=payloads)
    got = {r.symbol: tuple(r)[3:] for r in jobs.payload_parse(spark, tables_dir).collect()}
    assert got == {
        "A": (0.1, None, 12.5, None, 1000.0),
        "B": (None, None, None, 2.5, None),
        "C": (None, None, None, None, None),
        "D": (None, None, None, None, None),
        "J": (None, None, None, 100.0, None),
    }
    reasons = {r.symbol: r.reason for r in jobs.payload_rejects(spark, tables_dir).collect()}
    assert reasons == {"E": "not_json_object", "F": "not_json_object", "G": "not_json_object", "H": "http_status", "I": "no_payload"}


def test_newest_usable_response_wins(spark, tables_dir):
    # Made-up retries: a later arrival wins, ties go to the larger payload text, unusable rows never win.
    day = dt.date(2026, 6, 1)
    rows = [
        ("A", day, dt.datetime(2026, 6, 1, 9), 200, '{"forwardPE": 1}'),
        ("A", day, dt.datetime(2026, 6, 1, 10), 200, '{"forwardPE": 2}'),
        ("A", day, dt.datetime(2026, 6, 1, 11), 500, '{"forwardPE": 9}'),
        ("B", day, dt.datetime(2026, 6, 1, 9), 200, '{"forwardPE": 3}'),
        ("B", day, dt.datetime(2026, 6, 1, 9), 200, '{"forwardPE": 4}'),
        ("B", day, dt.datetime(2026, 6, 1, 12), 200, '{"forwardPE": 5'),
    ]
    write_tables(spark, tables_dir, fundamentals_payloads=rows)
    p = spark.read.parquet(os.path.join(tables_dir, "fundamentals_payloads.parquet"))
    won = pl.newest_usable(p).select("symbol", pl.metrics_from_parsed(pl.F.col("_p"))[2]).collect()
    assert dict((r[0], r[1]) for r in won) == {"A": 2.0, "B": 4.0}


class _Tables(HTMLParser):
    """Collects every table's rows of cell texts (flat tables)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self._row, self._cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self._row = []
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None:
            self._row.append(" ".join("".join(self._cell).split()))
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self.tables[-1].append(self._row)
            self._row = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


LAYOUT = {
    "sp500": (0, "Symbol", "Security", "GICS Sector", "GICS Sub-Industry"),
    "nasdaq100": (5, "Ticker", "Company", None, None),
    "smi": (2, "Ticker", "Name", "Industry", "Industry"),
    "eurostoxx50": (3, "Ticker", "Name", "Sector", "Sector"),
}


def py_members(page):
    n, sym_h, name_h, sector_h, industry_h = LAYOUT[page.index_code]
    parser = _Tables()
    parser.feed(page.html or "")
    if len(parser.tables) <= n or not parser.tables[n]:
        return []
    header, *body = parser.tables[n]

    def cell(cells, name):
        return cells[header.index(name)] if name in header and header.index(name) < len(cells) else None

    def containing(cells, word):
        for i, h in enumerate(header):
            if word in h.lower():
                return cells[i] if i < len(cells) else None
        return "Technology"

    out = []
    for row_no, cells in enumerate(body, start=1):
        sym = cell(cells, sym_h)
        if page.index_code in ("sp500", "nasdaq100") and sym is not None:
            sym = sym.replace(".", "-")
        if page.index_code == "nasdaq100":
            sector, industry = containing(cells, "industry"), containing(cells, "subsector")
        else:
            sector, industry = cell(cells, sector_h), cell(cells, industry_h)
        out.append((page.page_id, row_no, page.index_code, page.fetched_at, sym, cell(cells, name_h), sector, industry))
    return out


def _pages(spark, root):
    return spark.read.parquet(os.path.join(root, "index_pages.parquet")).where("http_status = 200").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_constituent_members(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = [m for p in _pages(spark, root) for m in py_members(p)]
    assert_same_rows(rows_of(jobs.constituent_members(spark, root)), expected)


def _newest_listing(members):
    """{index: (listing_time, [member rows])} for the latest fetch date of each index."""
    by_day = defaultdict(list)
    for m in members:
        by_day[(m[2], m[3].date())].append(m)
    out = {}
    for (index, day), rows in by_day.items():
        if index not in out or day > out[index][0]:
            out[index] = (day, rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_queries(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = _pages(spark, root)
    members = [m for p in pages for m in py_members(p)]
    newest = _newest_listing(members)
    page_times = defaultdict(list)
    for p in pages:
        page_times[(p.index_code, p.fetched_at.date())].append(p.fetched_at)
    listing_time = {i: max(page_times[(i, day)]) for i, (day, _) in newest.items()}

    # Universe of each index from its newest listing.
    for index, (_, rows) in newest.items():
        got = {r.symbol for r in jobs.index_universe(spark, root, index).collect()}
        assert got == {m[4] for m in rows if m[4] is not None}, index

    # Symbols in the newest listings of several indexes, and the index a reload keeps.
    where = defaultdict(set)
    for index, (_, rows) in newest.items():
        for m in rows:
            if m[4] is not None:
                where[m[4]].add(index)
    expected = []
    for sym, idx in where.items():
        if len(idx) >= 2:
            winner = sorted(idx, key=lambda i: (-listing_time[i].timestamp(), i))[0]
            expected.append((sym, tuple(sorted(idx)), winner))
    assert_same_rows(rows_of(jobs.symbol_index_conflicts(spark, root)), expected)

    # Joins and departures between consecutive listings.
    listings = defaultdict(set)
    for m in members:
        if m[4] is not None:
            listings[(m[2], m[3].date())].add(m[4])
    changes = []
    for index in {k[0] for k in listings}:
        days = sorted(d for (i, d) in listings if i == index)
        for prev, cur in zip(days, days[1:]):
            a, b = listings[(index, prev)], listings[(index, cur)]
            changes += [(index, cur, s, "joined") for s in b - a] + [(index, cur, s, "left") for s in a - b]
    assert_same_rows(rows_of(jobs.index_membership_changes(spark, root)), changes)

    # Reload of the newest listings into the security dimension.
    dim = {r.symbol: tuple(r) for r in jobs.stocks_conform(spark, root).collect()}
    order = sorted(newest, key=lambda i: (listing_time[i], i), reverse=True)
    applied = {}
    for index in order:  # earlier-applied indexes are overwritten by later ones: walk winners first
        for m in sorted(newest[index][1], key=lambda m: (m[3], m[0], m[1]), reverse=True):
            if m[4] is not None and m[4] not in applied:
                applied[m[4]] = (m[4], m[5], m[6], m[7], index)
    dim.update(applied)
    assert_same_rows(rows_of(jobs.constituents_refresh(spark, root)), list(dim.values()))


def test_entities_tags_and_spaces(spark, tables_dir):
    # Made-up listing page: entities, links, spans, footnotes, tabs and no-break spaces in cells.
    page = (
        "<html><table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th></tr>"
        "<tr><td><a href='x'>BRK.B</a></td><td>Berk&amp;shire\t Co<sup>[3]</sup></td>"
        "<td> Financials </td><td><span>Multi-Sector\nHoldings</span></td></tr></table></html>"
    )
    write_tables(
        spark,
        tables_dir,
        index_pages=[
            (1, "sp500", dt.datetime(2026, 1, 5, 10), 1, "u", 200, page),
            (2, "sp500", dt.datetime(2026, 1, 5, 11), 2, "u", 429, None),
        ],
    )
    got = rows_of(jobs.constituent_members(spark, tables_dir).select("symbol", "name", "sector", "industry"))
    assert got == [("BRK-B", "Berk&shire Co[3]", "Financials", "Multi-Sector Holdings")]
    assert html.unescape("&amp;") == "&"


def test_nested_hidden_and_unclosed_markup(spark, tables_dir):
    # Made-up pages: a nested table counts in document order, a commented-out one does not, and cells may lack their end tag.
    smi = (
        "<!-- <table><tr><th>Ticker</th></tr><tr><td>NO</td></tr></table> -->"
        "<table><tr><td>outer <table><tr><td>inner</td></tr></table></td></tr></table>"
        "<TABLE class='x'><tr><th>Ticker<th>Name<th>Industry<tr><td>AB.C<td>A &lt;b&gt; C<td>Tools</TABLE>"
        "<table><tr><th>Ticker</th></tr><tr><td>LATE</td></tr></table>"
    )
    sp500 = (
        "<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th></tr>"
        "<tr><td>X.Y</td><td>X<table><tr><td>note</td></tr></table></td><td>S</td><td>I</td></tr>"
        "<tr><td>Z</td><td>Zed</td><td>S</td><td>I</td></tr></table>"
    )
    at = dt.datetime(2026, 1, 5, 10)
    write_tables(spark, tables_dir, index_pages=[(1, "smi", at, 1, "u", 200, smi), (2, "sp500", at, 1, "u", 200, sp500)])
    got = rows_of(jobs.constituent_members(spark, tables_dir).select("page_id", "row_no", "symbol", "name", "sector"))
    assert sorted(got) == [(1, 1, "AB.C", "A <b> C", "Tools"), (2, 1, "X-Y", "Xnote", "S"), (2, 2, "Z", "Zed", "S")]


def test_unknown_index_code_fails_the_refresh(spark, tables_dir):
    # Made-up page of an index code the loader does not know.
    page = "<table><tr><th>Ticker</th><th>Name</th></tr><tr><td>AAA</td><td>A</td></tr></table>"
    write_tables(
        spark,
        tables_dir,
        stocks=[("AAA", "A", "x", "y", "sp500")],
        index_pages=[(1, "dax40", dt.datetime(2026, 1, 5, 10), 1, "u", 200, page)],
    )
    with pytest.raises(Exception, match="unknown index code"):
        jobs.constituents_refresh(spark, tables_dir).collect()
    with pytest.raises(ValueError):
        jobs.index_universe(spark, tables_dir, "dax40")


@pytest.mark.parametrize(
    ("payload", "usable"),
    # Payloads made up for the test.
    [
        ("{}", True), ('{"forwardPE": NaN}', True), ('{"forwardPE": 3}', True), ('{"forwardPE": 3} trailing', False),
        ('{"forwardPE": 3}{"forwardPE": 4}', False), ('{"forwardPE": 3},{"forwardPE": 4}', False), ("{'forwardPE': 3}", False),
        ("[1]", False), ("3", False), ("", False), ("<html>", False), ('{"forwardPE": 3', False), ("null", False), (None, False),
    ],
)
def test_only_one_whole_json_object_is_usable(spark, payload, usable):
    from regimelens.sources.payloads import with_parsed

    rows = spark.createDataFrame([(200, payload)], "http_status int, payload string")
    assert with_parsed(rows).first().usable is usable
