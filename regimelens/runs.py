"""End-to-end runs that read raw tables, maintain the stored tables and write results.

The stored tables live under one *store* folder, each a versioned table
(:class:`regimelens.sources.store.VersionedTable`):

* ``stocks``: the security dimension, keyed by symbol;
* ``stock_metrics``: daily fundamentals snapshots, keyed by (symbol, date), one
  folder for each day, of which a load writes its own only;
* ``fed_macro``: the monetary-regime table, keyed by date;
* ``historical_prices``: the weekly price history, keyed by (symbol, date), in
  buckets by symbol, of which a load of missing symbols writes theirs only;

plus quarantines of rejected raw rows and the outputs of the screener and the
backtest.  A table that has never been written starts from the same-named raw
table in the input folder when there is one (``stocks``, ``stock_metrics``),
else empty.  Every run writes new versions; nothing stored is overwritten.

Typical order, as a scheduled job would run it::

    load_constituents(spark, raw, store)        # security dimension from listing pages
    load_macro(spark, raw, store)               # regime table
    load_fundamentals(spark, raw, store, "sp500", day)
    run_screener(spark, raw, store, "sp500")    # screen CSV + report tables
    run_backtest(spark, raw, store, "sp500")    # loads missing prices, writes the summary
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.operators.merge import replace_history, upsert
from regimelens.plans import backtest as bt
from regimelens.plans import fundamentals as fu
from regimelens.plans import macro
from regimelens.plans import prices as px
from regimelens.plans import screening as sc
from regimelens.plans import universe as un
from regimelens.session import materialize, new_work_dir, written
from regimelens.sources import payloads as pl
from regimelens.sources.downloads import download_status, read_downloads
from regimelens.sources.sinks import write_screen_csv
from regimelens.sources.store import AppendLog, BucketedTable, VersionedTable
from regimelens.sources.tables import (
    MACRO_SCHEMA,
    METRICS_SCHEMA,
    PRICES_SCHEMA,
    STOCKS_SCHEMA,
    conform_stocks,
    load_table,
)

_EMPTY = {
    "stocks": STOCKS_SCHEMA,
    "stock_metrics": METRICS_SCHEMA,
    "fed_macro": MACRO_SCHEMA,
    "historical_prices": PRICES_SCHEMA,
}


def stored(spark: SparkSession, raw: str, store: str, name: str) -> DataFrame:
    """Newest stored version of a table; else the raw table of that name; else empty.

    Of ``stock_metrics``, the days that were loaded are stored; the others are raw.
    """
    if name == "historical_prices":
        current = _price_history(spark, store).read()
    else:
        current = None if name == "stock_metrics" else VersionedTable(spark, f"{store}/{name}").read()
    if current is not None:
        return current
    try:
        table = load_table(spark, raw, name)
    except AnalysisException:
        table = spark.createDataFrame([], _EMPTY[name])
    if name != "stock_metrics":
        return table
    days = _loaded_days(spark, store).read().select(*table.columns)
    return table.join(days.select("date").distinct(), "date", "left_anti").select(*table.columns).unionByName(days)


def _loaded_days(spark: SparkSession, store: str) -> AppendLog:
    """The stored days of ``stock_metrics``: one folder each, numbered like 20261201."""
    return AppendLog(spark, f"{store}/stock_metrics", METRICS_SCHEMA)


def _price_history(spark: SparkSession, store: str) -> BucketedTable:
    return BucketedTable(spark, f"{store}/historical_prices", PRICES_SCHEMA, key="symbol", order="date")


def _store_day(spark: SparkSession, raw: str, store: str, metrics: DataFrame, day: dt.date | str | None) -> DataFrame:
    """Store the rows of ``day`` in place of those stored for it, leave all other days alone, and return the stored table."""
    if day is None:
        return metrics
    rows = metrics.where(F.col("date") == fu.run_day_col(day))
    _loaded_days(spark, store).append(rows.repartitionByRange("symbol"), int(str(day).replace("-", "")))
    return stored(spark, raw, store, "stock_metrics")


def _newest_payload_day(payloads: DataFrame) -> dt.date | None:
    return payloads.agg(F.max("requested_on")).first()[0]


# Stored tables are clustered on their keys so that filters skip files.
_CLUSTER = {"stocks": ["symbol"]}


def _commit(spark: SparkSession, store: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version of a stored table and return the stored rows."""
    table = VersionedTable(spark, f"{store}/{name}")
    table.write(df, cluster_by=_CLUSTER.get(name))
    return table.read()


def load_constituents(spark: SparkSession, raw: str, store: str) -> DataFrame:
    """Upsert each index's newest listing into the stored security dimension.

    Pages that are not status 200 are skipped; an unknown index code fails the
    run before anything is written.
    """
    stocks = conform_stocks(stored(spark, raw, store, "stocks"))
    return _commit(spark, store, "stocks", un.refresh_constituents(stocks, load_table(spark, raw, "index_pages")))


def load_custom_universe(spark: SparkSession, raw: str, store: str) -> DataFrame:
    """Add every typed watchlist ticker missing from the dimension as a custom security."""
    stocks = stored(spark, raw, store, "stocks")
    return _commit(spark, store, "stocks", un.load_custom_universe(stocks, load_table(spark, raw, "watchlists")))


def load_macro(spark: SparkSession, raw: str, store: str) -> DataFrame:
    """Compute regimes from the newest series downloads and upsert them by date."""
    current = stored(spark, raw, store, "fed_macro")
    fresh = macro.macro_regimes(load_table(spark, raw, "macro_series"))
    return _commit(spark, store, "fed_macro", upsert(current, fresh, ["date"]))


def load_fundamentals(
    spark: SparkSession,
    raw: str,
    store: str,
    index: str,
    day: dt.date | str,
    force: bool = False,
) -> dict[str, DataFrame]:
    """Resumable daily fundamentals load for one index universe.

    Symbols already stored for ``day`` are skipped unless ``force``; each
    fetched symbol takes its newest usable vendor response.  Writes the new
    ``stock_metrics`` version, the load's counts and the quarantined responses
    of the day; returns them.
    """
    metrics = stored(spark, raw, store, "stock_metrics")
    members = un.index_members(stored(spark, raw, store, "stocks"), index)
    payloads = load_table(spark, raw, "fundamentals_payloads")
    todays = payloads.where(F.col("requested_on") == fu.run_day_col(day))
    summary = materialize(fu.ingest_summary(members, metrics, payloads, day, force))
    refreshed = fu.refresh_fundamentals(metrics, members, payloads, day, force)
    out = {
        "stock_metrics": _store_day(spark, raw, store, refreshed, day),
        "ingest_summary": _commit(spark, store, f"loads/{index}/ingest_summary", summary.withColumn("day", fu.run_day_col(day))),
        "rejects": _commit(spark, store, "quarantine/fundamentals", pl.payload_rejects(todays)),
    }
    return out


def load_prices(spark: SparkSession, raw: str, store: str) -> dict[str, DataFrame]:
    """Replay every price download batch into the stored history; quarantine rejected bars."""
    batches, bars = load_table(spark, raw, "price_batches"), load_table(spark, raw, "price_bars")
    history = _price_history(spark, store)
    history.write(px.stored_prices(batches, bars))
    return {
        "historical_prices": history.read(),
        "rejects": _commit(spark, store, "quarantine/price_bars", px.bar_rejects(batches, bars)),
    }


def load_downloads(spark: SparkSession, raw: str, store: str, folder: str) -> DataFrame:
    """Load a folder of raw download files into the stored regimes and price history.

    Economic series lie in ``<folder>/series/vintage_id=<n>``, prices in
    ``<folder>/prices/batch_id=<n>``; the requests for the latter are those of the
    raw table ``price_batches``.  Returns what each column of each file held:
    (source, file_id, name, stored, first_date, last_date, last_value).
    """
    values = new_work_dir(spark, "values")
    series, prices = (written(read_downloads(spark, f"{folder}/{kind}").drop("file"), f"{values}/{kind}") for kind in ("series", "prices"))
    fresh = macro.macro_regimes(series.select("vintage_id", F.col("name").alias("series_code"), F.col("date").alias("obs_date"), "value"))
    _commit(spark, store, "fed_macro", upsert(stored(spark, raw, store, "fed_macro"), fresh, ["date"]))

    held = [("series", "vintage_id", download_status(series, ["vintage_id"])), ("prices", "batch_id", download_status(prices, ["batch_id"], px.PRICE_START))]
    parts = [status.select(F.lit(kind).alias("source"), F.col(key).cast("long").alias("file_id"), *status.columns[1:]) for kind, key, status in held]
    status = written(parts[0].unionByName(parts[1]), f"{values}/status")

    bars = prices.select("batch_id", F.col("name").alias("symbol"), F.col("date").alias("bar_date"), F.col("number").alias("close"))
    returned = status.where("source = 'prices'").select(F.col("file_id").alias("batch_id"))
    _price_history(spark, store).write(px.stored_prices(load_table(spark, raw, "price_batches"), bars, returned=returned))
    return status


def run_screener(spark: SparkSession, raw: str, store: str, index: str) -> dict[str, DataFrame]:
    """Screen one index universe on the newest stored fundamentals and write the results.

    The screen goes to ``<store>/screens`` as CSV with a header (one output per
    universe, others left in place); the report tables (current regime,
    thresholds, sector x profile counts, top five per profile) go to
    ``<store>/reports/<index>/``.  Returns the screen and the report tables.
    """
    stocks = stored(spark, raw, store, "stocks")
    metrics = stored(spark, raw, store, "stock_metrics")
    screen = materialize(sc.screen_index(stocks, metrics, index))
    regimes = stored(spark, raw, store, "fed_macro")
    if regimes.isEmpty():
        regimes = macro.macro_regimes(load_table(spark, raw, "macro_series"))
    write_screen_csv(screen.select(*sc.SCREEN_COLUMNS), f"{store}/screens", index)
    out = {"screen": screen.select(*sc.SCREEN_COLUMNS)}
    report = sc.screen_report(screen, regimes)
    report["header"] = sc.report_header(screen, regimes, index)
    for name, df in report.items():
        out[name] = _commit(spark, store, f"reports/{index}/{name}", df)
    return out


def _with_missing_prices(spark: SparkSession, raw: str, store: str, members: DataFrame, force: bool = False) -> DataFrame:
    """The stored price history after loading members without any price; only the buckets of loaded symbols are written."""
    history = stored(spark, raw, store, "historical_prices")
    batches, bars = load_table(spark, raw, "price_batches"), load_table(spark, raw, "price_bars")
    pending = materialize(px.pending_prices(members, history, force))
    fresh = materialize(px.stored_prices(batches, bars, symbols=pending))
    if fresh.isEmpty():
        return history
    table = _price_history(spark, store)
    touched = table.buckets_of(pending if force else fresh)
    held = table.read(touched)
    if held is None:
        held, touched = history, None
    table.write(replace_history(held.select("symbol", "date", "close"), fresh, pending), touched)
    return table.read()


def run_backtest(
    spark: SparkSession,
    raw: str,
    store: str,
    index: str,
    months: int = bt.MONTHS,
    start_year: int = bt.START_YEAR,
    force_prices: bool = False,
) -> DataFrame:
    """Backtest one index universe and write its per-regime summary.

    Price history is loaded only for universe symbols without any stored price
    (all of them with ``force_prices``), so an interrupted load resumes; the
    updated history is stored before the backtest reads it, and stays as it is
    when nothing was loaded.
    """
    stocks = stored(spark, raw, store, "stocks")
    metrics = stored(spark, raw, store, "stock_metrics")
    members = un.index_members(stocks, index).select("symbol")
    history = _with_missing_prices(spark, raw, store, members, force_prices)
    regimes = stored(spark, raw, store, "fed_macro")
    if regimes.isEmpty():
        regimes = macro.macro_regimes(load_table(spark, raw, "macro_series"))
    screen = sc.screen_index(stocks, metrics, index)
    prices = px.universe_prices(history, members)
    summary = bt.backtest(regimes, prices, members, screen, months, start_year)["summary"]
    return _commit(spark, store, f"backtests/{index}/m{months}_y{start_year}", summary)


def _write_screens(spark: SparkSession, raw: str, store: str, kind: str, screen: DataFrame, by: list[str]) -> DataFrame:
    """Write the screens of many universes as CSV to a new folder, one subfolder each, and their report tables; returns the regimes."""
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    screen.select(*by, *sc.SCREEN_COLUMNS).write.partitionBy(*by).csv(f"{store}/{kind}_screens/{started}", header=True)
    regimes = stored(spark, raw, store, "fed_macro")
    if regimes.isEmpty():
        regimes = macro.macro_regimes(load_table(spark, raw, "macro_series"))
    report = {
        "current_regime": macro.current_regime(regimes),
        "thresholds": sc.screen_thresholds(screen, by),
        "sector_matrix": sc.sector_profile_matrix(screen, by),
        "top_candidates": sc.top_candidates(screen, by=by),
    }
    for name, table in report.items():
        _commit(spark, store, f"reports/{kind}/{name}", table)
    return regimes


def run_daily_screens(spark: SparkSession, raw: str, store: str, day: dt.date | str | None = None) -> DataFrame:
    """The nightly run over all indexes: listings, fundamentals, screens and report tables, one job per step.

    The newest listings update the security dimension.  Fundamentals of ``day``
    (default: the newest day with vendor responses) are loaded once for all listed
    symbols that lack them, so a stopped run resumes; the counts of the load go to
    ``<store>/loads/daily``.  Each index is screened with the names of its own
    listing: the screens go to ``<store>/index_screens`` as CSV, the report tables to
    ``<store>/reports/index``.  Returns the screens, by index and symbol.
    """
    stocks, pages = stored(spark, raw, store, "stocks"), load_table(spark, raw, "index_pages")
    listed = materialize(un.index_listings(stocks, pages))
    _commit(spark, store, "stocks", un.refresh_constituents(conform_stocks(stocks), pages))

    metrics, payloads = stored(spark, raw, store, "stock_metrics"), load_table(spark, raw, "fundamentals_payloads")
    if day is None:
        day = _newest_payload_day(payloads)
    symbols = listed.select("symbol").distinct()
    _commit(spark, store, "loads/daily", fu.ingest_summary(symbols, metrics, payloads, day).withColumn("day", fu.run_day_col(day)))
    metrics = _store_day(spark, raw, store, fu.refresh_fundamentals(metrics, symbols, payloads, day), day)

    by = ["index_code"]
    screen = materialize(sc.classify(sc.newest_snapshot(metrics).join(listed, "symbol"), by))
    _write_screens(spark, raw, store, "index", screen, by)
    return screen.select(*by, *sc.SCREEN_COLUMNS)


def run_watchlists(
    spark: SparkSession,
    raw: str,
    store: str,
    day: dt.date | str | None = None,
    months: int = bt.MONTHS,
    start_year: int = bt.START_YEAR,
) -> DataFrame:
    """Take every typed watchlist from registration to its backtest, all lists in one job per step.

    New tickers join the security dimension.  Fundamentals of ``day`` (default:
    the newest day with vendor responses) and prices are loaded for tickers that
    lack them.  Each list is screened as its own universe: the screens go to a new
    folder under ``<store>/watchlist_screens`` as CSV, one subfolder per list, and
    the report tables to ``<store>/reports/watchlist``.  Returns the stored
    summaries, by list and regime.
    """
    by = ["list_id"]
    stocks = load_custom_universe(spark, raw, store)
    universes = materialize(un.watchlist_universes(load_table(spark, raw, "watchlists")))
    tickers = universes.select("symbol").distinct()
    payloads = load_table(spark, raw, "fundamentals_payloads")
    if day is None:
        day = _newest_payload_day(payloads)
    metrics = fu.refresh_fundamentals(stored(spark, raw, store, "stock_metrics"), tickers, payloads, day)
    metrics = _store_day(spark, raw, store, metrics, day)

    screen = materialize(sc.screen_universe(metrics, universes, by))
    named = screen.join(stocks.select("symbol", "name", "sector", "industry"), "symbol", "left")
    regimes = _write_screens(spark, raw, store, "watchlist", named, by)

    prices = px.universe_prices(_with_missing_prices(spark, raw, store, tickers), tickers)
    summary = bt.backtest(regimes, prices, universes, screen, months, start_year, by)["summary"]
    return _commit(spark, store, f"backtests/watchlists/m{months}_y{start_year}", summary)
