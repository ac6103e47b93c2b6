"""Payload texts that only look like an object, counts of forced loads, and downloads that lack a series."""

from __future__ import annotations

import datetime as dt

from regimelens import jobs
from regimelens.sources.payloads import with_parsed
from tests.conftest import write_tables


def test_only_whole_objects_are_usable(spark):
    # Payload texts made up for the test.
    good = ["{}", ' {"forwardPE": 3} ', '{"forwardPE": NaN}', '{"forwardPE": "3", "other": {"v": [1]}}']
    bad = ['{"forwardPE": 3}]', '{"forwardPE": 3}] junk', '{"forwardPE": 3}}', '{"forwardPE": 3}, {}', '{"forwardPE": 3', "[{}]", "null", "3", "", None]
    rows = spark.createDataFrame([(200, text) for text in good + bad], "http_status int, payload string")
    assert {r.payload for r in with_parsed(rows).where("usable").collect()} == set(good)


def test_forced_load_counts_every_symbol(spark, tables_dir):
    day, now = dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, 9)
    root = write_tables(
        spark, tables_dir,
        stocks=[(s, s, None, None, "sp500") for s in "ABC"],
        stock_metrics=[("A", day, 1.0, 1.0, 1.0, 1.0, 1.0)],
        fundamentals_payloads=[("A", day, now, 200, "{}"), ("B", day, now, 200, "{}")],
    )
    assert tuple(jobs.ingest_summary(spark, root).first()) == (3, 1, 2, 1, 1)
    assert tuple(jobs.forced_ingest_summary(spark, root).first()) == (3, 0, 3, 2, 1)


def test_a_download_without_a_series_has_no_revisions(spark, tables_dir):
    def download(vintage, rate):
        at = dt.datetime(2020, 1, vintage)
        weeks = [dt.date(2019, 1, 2) + dt.timedelta(days=7 * i) for i in range(4)]
        balance = [(vintage, "balance_sheet", at, "DATE", d, str(100 + i)) for i, d in enumerate(weeks)]
        return balance + [(vintage, "policy_rate", at, "DATE", d, r) for d, r in zip(weeks, rate)]

    low, high = ["1", "2", "3", "4"], ["4", "3", "2", "1"]
    lacking = [r for r in download(2, low) if r[1] == "balance_sheet"]
    root = write_tables(spark, tables_dir, macro_series=download(1, low) + lacking + download(3, high))
    assert jobs.regime_revisions(spark, root).count() == 0
    both = write_tables(spark, f"{tables_dir}-both", macro_series=download(1, low) + download(2, high))
    assert jobs.regime_revisions(spark, both).count() == 4
