"""Wide price downloads to long rows, and the report text of the screener and the backtest."""

from __future__ import annotations

import datetime as dt
import os

from regimelens import jobs
from regimelens.operators.merge import replace_history
from regimelens.plans.prices import stored_prices
from regimelens.sources.downloads import download_status, prices_to_long, read_downloads, single_series
from regimelens.sources.store import BucketedTable
from tests.conftest import rows_of


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up vendor downloads: other symbols in another order, gaps, junk, quotes and short lines.
    files = {
        "prices/batch_id=1/a.csv": "Date,BRK-B,NESN.SW,AAPL\n2014-12-29,1.0,2.0,3.0\n2015-01-05,10.5,,NaN\n2015-01-12,11.0,20.0,abc\n",
        "prices/batch_id=2/b.csv": 'Date,AAPL,"X,""Y",BRK-B\r\n2015-01-05,7,8,9\r\n2015-01-12,70\r\n',
        "series/vintage_id=4/r.csv": "observation_date,policy_rate\n2015-01-01,.\n2015-02-01, 0.25 \n2015-02-01,0.5\n",
        "series/vintage_id=3/r.csv": "DATE,policy_rate\n2014-01-01,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    prices = read_downloads(spark, str(tmp_path / "prices"))
    found = {(r.batch_id, r.name, r.date.isoformat()): r.value for r in prices.collect()}
    assert found[1, "BRK-B", "2015-01-05"] == "10.5" and found[1, "NESN.SW", "2015-01-05"] is None
    assert found[2, "AAPL", "2015-01-05"] == "7" and found[2, 'X,"Y', "2015-01-05"] == "8" and found[2, "BRK-B", "2015-01-05"] == "9"
    assert found[2, "BRK-B", "2015-01-12"] is None and len(found) == 15
    held = {tuple(r)[:3] + (str(r.first_date), str(r.last_date), r.last_value) for r in download_status(prices, ["batch_id"], dt.date(2015, 1, 1)).collect()}
    assert (1, "BRK-B", 2, "2015-01-05", "2015-01-12", 11.0) in held and (1, "AAPL", 0, "None", "None", None) in held
    series = download_status(read_downloads(spark, str(tmp_path / "series")), ["vintage_id"])
    assert sorted((r.vintage_id, r.name, r.stored, r.last_value) for r in series.collect()) == [(3, "policy_rate", 1, 1.0), (4, "policy_rate", 1, 0.5)]


def test_status_of_repeated_missing_and_early_dates_in_one_shuffle(spark):
    day, later = dt.date(2015, 1, 5), dt.date(2015, 1, 12)
    # Made-up values: a repeated date, a line without a date, a missing last number, and a column of early dates only.
    values = [(1, "A", day, 1.0), (1, "A", later, 2.0), (1, "A", later, 5.0), (1, "A", later, 3.0), (1, "A", None, 9.0), (1, "A", dt.date(2015, 1, 19), None)]
    values += [(1, "B", dt.date(2014, 1, 6), 7.0), (2, "A", day, None), (2, "A", None, None), (None, "A", day, -1.0)]
    found = download_status(spark.createDataFrame(values, "batch_id int, name string, date date, number double"), ["batch_id"], dt.date(2015, 1, 1))
    expected = {(1, "A", 2, day, later, 5.0), (1, "B", 0, None, None, None), (2, "A", 0, None, None, None), (None, "A", 1, day, day, -1.0)}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == 4
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_known_batches_spare_a_scan_of_the_bars(spark, tmp_path):
    day = dt.date(2015, 1, 5)
    # Made-up downloads: the last one returned nothing, the one before it only a missing close.
    batches = spark.createDataFrame([(n, dt.datetime(2020, 1, n), ["A", "B"]) for n in (1, 2, 3)], "batch_id long, requested_at timestamp, symbols array<string>")
    spark.createDataFrame([(1, "A", day, 1.0), (1, "B", day, 2.0), (2, "A", day, 3.0), (2, "A", day, 4.0), (2, "B", day, None)], "batch_id long, symbol string, bar_date date, close double").write.parquet(f"{tmp_path}/bars")
    bars = spark.read.parquet(f"{tmp_path}/bars")
    returned = spark.createDataFrame([(1,), (2,), (2,)], "batch_id long")
    found = stored_prices(batches, bars, returned=returned)
    assert rows_of(found) == rows_of(stored_prices(batches, bars)) == [("A", day, 4.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_buckets_without_rows_are_stored_as_empty(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/prices", "symbol string, date date, close double", key="symbol", order="date", buckets=4)
    rows = spark.createDataFrame([("A", dt.date(2015, 1, 5), 1.0), (None, dt.date(2015, 1, 5), 2.0)], table.schema)
    table.write(rows)
    assert {tuple(r) for r in table.read().collect()} == {tuple(r) for r in rows.collect()}
    table.write(rows.limit(0), table.buckets_of(rows.where("symbol = 'A'")))
    assert table.read().where("symbol = 'A'").isEmpty()
    table.write(rows.limit(0))
    assert table.read().isEmpty()


def test_wide_table_to_long(spark):
    wide = spark.createDataFrame([(dt.date(2014, 12, 29), 1.0, 2.0), (dt.date(2015, 1, 5), 10.5, None)], "Date date, `BRK-B` double, `NESN.SW` double")
    long = prices_to_long(wide)
    assert rows_of(long) == [("BRK-B", dt.date(2015, 1, 5), 10.5)]
    rows = [("NESN.SW", dt.date(2014, 1, 6), 1.0), ("MSFT", dt.date(2015, 1, 5), 2.0)]
    stored = spark.createDataFrame(rows, "symbol string, date date, close double")
    requested = spark.createDataFrame([("BRK-B",), ("NESN.SW",)], "symbol string")
    # NESN.SW was requested and returned nothing usable: its history is replaced by nothing.
    assert sorted(r[0] for r in rows_of(replace_history(stored, long, requested))) == ["BRK-B", "MSFT"]


def test_single_series_download(spark):
    one = spark.createDataFrame(
        [(dt.date(2015, 1, 5), 5.0), (dt.date(2016, 1, 4), None)], "Date date, Close double"
    )
    assert rows_of(prices_to_long(single_series(one, "RTCB0"))) == [("RTCB0", dt.date(2015, 1, 5), 5.0)]


def test_report_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    header = jobs.screen_report_header(spark, root).first()
    regime = jobs.current_regime(spark, root).first()
    thr = [r for r in jobs.screen_thresholds(spark, root).collect() if r.market_index == "sp500"][0]
    assert header.universe == "S&P 500"
    assert header.stocks_screened == jobs.screener_run(spark, root).count()
    assert header.observation_date == regime.date.isoformat()
    assert header.rate_text == f"{regime.fedfunds:.2f}%"
    assert header.balance_text == f"${regime.walcl_trillions:.3f} Trillion"
    assert (header.regime, header.target_profile, header.stance) == (regime.regime, regime.target_profile, regime.stance)
    assert abs(float(header.pe_median_text) - thr.pe_median) <= 0.005 + 1e-9
    assert abs(float(header.debt_median_text) - thr.debt_median) <= 0.005 + 1e-9

    summary = {r.regime.split(" (")[0]: r for r in jobs.backtest_run(spark, root).collect()}
    for r in jobs.backtest_display(spark, root).collect():
        s = summary[r.regime]
        assert r.observations == s.observations
        for col in ("q1_aggressive", "q2_moderate", "q3_value", "q4_defensive"):
            text, value = getattr(r, col), getattr(s, col)
            assert text == "N/A" if value is None else abs(float(text.rstrip("%")) - value) <= 0.005 + 1e-9
