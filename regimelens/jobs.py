"""Runnable jobs over a folder of tables: one function per named query.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<root>/<table>.parquet``) plus optional parameters, and returns a lazy
DataFrame.  Defaults follow the command-line defaults of the screener and the
backtest: the ``sp500`` universe, a 12-month holding period from 2015, and the
newest run day present in the data (jobs never read the clock).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.plans import backtest as bt
from regimelens.plans import fundamentals as fu
from regimelens.plans import macro
from regimelens.plans import prices as px
from regimelens.plans import rotation
from regimelens.plans import screening as sc
from regimelens.plans import universe as un
from regimelens.sources import payloads as pl
from regimelens.sources.html_tables import constituent_members as _members
from regimelens.sources.series import parse_series
from regimelens.sources.sinks import write_screen_csv, read_screen_csv
from regimelens.sources.tables import conform_stocks, load_table
from regimelens.session import materialize, new_work_dir

INDEX = "sp500"
MONTHS = bt.MONTHS
START_YEAR = bt.START_YEAR
HOLDING_GRID = tuple(range(1, 25))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


# ---------------------------------------------------------------- macro regimes


def series_parse(spark: SparkSession, root: str) -> DataFrame:
    """Raw series downloads as typed (vintage, series, date, value) rows."""
    return parse_series(_t(spark, root, "macro_series"))


def _newest_parsed(spark, root):
    from regimelens.sources.series import newest_vintage

    return parse_series(newest_vintage(_t(spark, root, "macro_series")))


def macro_align(spark: SparkSession, root: str) -> DataFrame:
    """Balance sheet and policy rate on one forward-filled calendar."""
    return macro.align(_newest_parsed(spark, root))


def balance_trend(spark: SparkSession, root: str) -> DataFrame:
    """QE/QT label of each aligned date against 13 aligned rows earlier."""
    return macro.balance_trend(macro.align(_newest_parsed(spark, root))).select("date", "balance", "lagged", "trend")


def rate_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The median filled policy rate since 2000 that splits high from low."""
    return macro.rate_threshold(macro.align(_newest_parsed(spark, root)))


def approx_rate_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rate threshold (rank error well under 1%) for very long histories."""
    return macro.rate_threshold(macro.align(_newest_parsed(spark, root)), approximate=True).select("threshold")


def macro_regimes(spark: SparkSession, root: str) -> DataFrame:
    """The regime table from the newest download of both series."""
    return macro.macro_regimes(_t(spark, root, "macro_series"))


def regime_spans(spark: SparkSession, root: str, start_year: int | None = None) -> DataFrame:
    """Unbroken runs of one regime (the regime history chart)."""
    return macro.regime_spans(macro_regimes(spark, root), start_year)


def macro_history(spark: SparkSession, root: str, start_year: int = START_YEAR) -> DataFrame:
    """Rate, balance sheet in trillions and regime from a start year (the macro chart)."""
    return macro.macro_history(macro_regimes(spark, root), start_year)


def current_regime(spark: SparkSession, root: str) -> DataFrame:
    """Newest regime with its recommended profile and stance."""
    return macro.current_regime(macro_regimes(spark, root))


def macro_table_status(spark: SparkSession, root: str) -> DataFrame:
    """Per download and series: size, missing values and dates."""
    return macro.series_status(_t(spark, root, "macro_series"))


def regime_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose regime label changed between consecutive downloads."""
    raw = _t(spark, root, "macro_series")
    return macro.regime_revisions(macro.regimes_per_vintage(raw), raw)


# ---------------------------------------------------------------- screening


def _stocks_metrics(spark, root):
    return _t(spark, root, "stocks"), _t(spark, root, "stock_metrics")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest fundamentals joined to security metadata."""
    return sc.latest_snapshot(*_stocks_metrics(spark, root))


def screener_run(spark: SparkSession, root: str, index: str = INDEX) -> DataFrame:
    """Screen one index universe into profiles."""
    return sc.screen_index(*_stocks_metrics(spark, root), index).select(*sc.SCREEN_COLUMNS)


def screen_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Median forward P/E and debt/EBITDA of every index universe."""
    return sc.thresholds_per_index(*_stocks_metrics(spark, root))


def approx_screen_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-index medians for very large universes."""
    return sc.thresholds_per_index(*_stocks_metrics(spark, root), approximate=True).select(
        "market_index", "pe_median", "debt_median"
    )


def screen_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Every index screened against its own medians in one job."""
    return sc.screen_all_indexes(*_stocks_metrics(spark, root)).select(
        "market_index", "symbol", "forward_pe", "debt_to_ebitda", "revenue_growth", "earnings_growth", "market_cap", "profile"
    )


def top_candidates(spark: SparkSession, root: str, index: str = INDEX, k: int = sc.TOP_K) -> DataFrame:
    """The k leading stocks of each profile of one index."""
    return sc.top_candidates(sc.screen_index(*_stocks_metrics(spark, root), index), k)


def sector_profile_matrix(spark: SparkSession, root: str, index: str = INDEX) -> DataFrame:
    """Stocks per sector and profile for one index."""
    return sc.sector_profile_matrix(sc.screen_index(*_stocks_metrics(spark, root), index))


def profile_cohorts(spark: SparkSession, root: str, index: str = INDEX) -> DataFrame:
    """Members of the four backtest cohorts of one index."""
    return sc.profile_cohorts(sc.screen_index(*_stocks_metrics(spark, root), index))


def screen_report_header(spark: SparkSession, root: str, index: str = INDEX) -> DataFrame:
    """The screener report's header text for one index: regime, recommendation and split points."""
    screen = sc.screen_index(*_stocks_metrics(spark, root), index)
    return sc.report_header(screen, macro_regimes(spark, root), index)


def screen_display(spark: SparkSession, root: str, index: str = INDEX) -> DataFrame:
    """Screen rows with report-ready text."""
    return sc.screen_display(sc.screen_index(*_stocks_metrics(spark, root), index))


def screen_limited(spark: SparkSession, root: str, index: str = INDEX, n: int = 0) -> DataFrame:
    """Screen of the first n symbols of an index (0 = all), medians over that set."""
    stocks, metrics = _stocks_metrics(spark, root)
    members = un.index_members(stocks, index).select("symbol")
    kept = sc.limit_universe(members, n)
    rows = sc.latest_snapshot(stocks, metrics).join(kept, "symbol", "left_semi")
    return sc.classify(rows).select("symbol", "forward_pe", "debt_to_ebitda", "profile")


def watchlist_screens(spark: SparkSession, root: str) -> DataFrame:
    """Each watchlist screened as its own universe."""
    universes = un.watchlist_universes(_t(spark, root, "watchlists"))
    screen = sc.screen_universe(_t(spark, root, "stock_metrics"), universes, ("list_id",))
    return screen.select("list_id", "symbol", "forward_pe", "debt_to_ebitda", "profile")


def screen_export(spark: SparkSession, root: str, index: str = INDEX, out: str | None = None) -> DataFrame:
    """Write one index's screen as CSV under ``out`` (a fresh work folder by default) and read it back.

    A later export of the same index supersedes this one; exports of other
    indexes under ``out`` stay as they are.
    """
    out = out or new_work_dir(spark, "screens")
    write_screen_csv(screener_run(spark, root, index), out, index)
    return read_screen_csv(spark, out, index)


# ---------------------------------------------------------------- universes


def stocks_conform(spark: SparkSession, root: str) -> DataFrame:
    """Security rows of every schema version in the current schema."""
    return conform_stocks(_t(spark, root, "stocks"))


def constituent_members(spark: SparkSession, root: str) -> DataFrame:
    """Member rows of every fetched listing page."""
    return _members(_t(spark, root, "index_pages"))


def constituents_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Security dimension after loading each index's newest listing."""
    return un.refresh_constituents(_t(spark, root, "stocks"), _t(spark, root, "index_pages"))


def index_universe(spark: SparkSession, root: str, index: str = INDEX) -> DataFrame:
    """Symbols of one index: newest listing, else stored members."""
    return un.index_universe(_t(spark, root, "stocks"), _t(spark, root, "index_pages"), index)


def symbol_index_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Symbols listed by several indexes in the newest listings."""
    return un.symbol_index_conflicts(_t(spark, root, "index_pages"))


def index_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Joins and departures between consecutive listings of each index."""
    return un.index_membership_changes(_t(spark, root, "index_pages"))


def ticker_list_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed watchlists split into cleaned tickers."""
    return un.ticker_lists(_t(spark, root, "watchlists"))


def custom_universe_load(spark: SparkSession, root: str) -> DataFrame:
    """Security dimension after adding watchlist tickers as custom securities."""
    return un.load_custom_universe(_t(spark, root, "stocks"), _t(spark, root, "watchlists"))


# ---------------------------------------------------------------- fundamentals


def _newest_payload_day(spark, root) -> Column:
    return _t(spark, root, "fundamentals_payloads").agg(F.max("requested_on")).scalar()


def _newest_metrics_day(spark, root) -> Column:
    return _t(spark, root, "stock_metrics").agg(F.max("date")).scalar()


def _day(day, default: Column) -> Column:
    return default if day is None else fu.run_day_col(day)


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vendor response as a dated metrics row."""
    return pl.parse_payloads(_t(spark, root, "fundamentals_payloads"))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Vendor responses that yield no metrics row, with the reason."""
    return pl.payload_rejects(_t(spark, root, "fundamentals_payloads"))


def pending_metrics(spark: SparkSession, root: str, index: str = INDEX, day: dt.date | str | None = None, force: bool = False) -> DataFrame:
    """Universe symbols without a snapshot for the run day (default: newest stored day)."""
    stocks, metrics = _stocks_metrics(spark, root)
    return fu.pending_metrics(un.index_members(stocks, index), metrics, _day(day, _newest_metrics_day(spark, root)), force)


def ingest_summary(spark: SparkSession, root: str, index: str = INDEX, day: dt.date | str | None = None, force: bool = False) -> DataFrame:
    """Counts of a daily load (default run day: newest requested day of the payloads)."""
    stocks, metrics = _stocks_metrics(spark, root)
    return fu.ingest_summary(
        un.index_members(stocks, index), metrics, _t(spark, root, "fundamentals_payloads"),
        _day(day, _newest_payload_day(spark, root)), force,
    )


def forced_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a forced daily load: every symbol is fetched again."""
    return ingest_summary(spark, root, force=True)


def fundamentals_refresh(spark: SparkSession, root: str, index: str = INDEX, day: dt.date | str | None = None, force: bool = False) -> DataFrame:
    """Stored fundamentals after a resumable daily load."""
    stocks, metrics = _stocks_metrics(spark, root)
    return fu.refresh_fundamentals(
        metrics, un.index_members(stocks, index), _t(spark, root, "fundamentals_payloads"),
        _day(day, _newest_payload_day(spark, root)), force,
    )


def fundamentals_force_refresh(spark: SparkSession, root: str, index: str = INDEX, day: dt.date | str | None = None) -> DataFrame:
    """Stored fundamentals after a forced daily load."""
    return fundamentals_refresh(spark, root, index, day, force=True)


def metrics_table_status(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date: stored, complete and classifiable rows."""
    return fu.metrics_table_status(_t(spark, root, "stock_metrics"))


def metrics_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Stored fundamentals without a security row."""
    return fu.metrics_orphans(_t(spark, root, "stock_metrics"), _t(spark, root, "stocks"))


# ---------------------------------------------------------------- prices


def _batches_bars(spark, root):
    return _t(spark, root, "price_batches"), _t(spark, root, "price_bars")


def prices_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored weekly price history after replaying every download batch."""
    return px.stored_prices(*_batches_bars(spark, root))


def _newest_batch(batches: DataFrame) -> DataFrame:
    return batches.orderBy(F.col("requested_at").desc(), F.col("batch_id").desc()).limit(1)


def price_import(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Clean rows of one batch (default: the newest request)."""
    batches, bars = _batches_bars(spark, root)
    chosen = _newest_batch(batches) if batch_id is None else batches.where(F.col("batch_id") == batch_id)
    return px.import_batch(chosen, bars)


def price_bar_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars an import leaves out, with the reason."""
    return px.bar_rejects(*_batches_bars(spark, root))


def batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What each download batch asked for and returned."""
    return px.batch_outcomes(*_batches_bars(spark, root))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Disagreement of closes between batches per symbol and week."""
    return px.price_revisions(_t(spark, root, "price_bars"))


def approx_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct priced symbols per request universe."""
    return px.price_coverage(*_batches_bars(spark, root))


def _index_prices(spark, root, index):
    members = un.index_members(_t(spark, root, "stocks"), index)
    return _universe_prices(spark, root, members), members


def pending_prices(spark: SparkSession, root: str, index: str = INDEX, force: bool = False) -> DataFrame:
    """Universe symbols without any stored price."""
    members = un.index_members(_t(spark, root, "stocks"), index)
    return px.pending_prices(members, prices_refresh(spark, root), force)


def price_calendar(spark: SparkSession, root: str, index: str = INDEX) -> DataFrame:
    """Shared price calendar of one index universe."""
    prices, _ = _index_prices(spark, root, index)
    return px.price_calendar(prices)


def price_table_status(spark: SparkSession, root: str) -> DataFrame:
    """Size and date range of the stored price history."""
    return px.price_table_status(prices_refresh(spark, root))


def valued_closes(spark: SparkSession, root: str) -> DataFrame:
    """Every stored weekly close with the fundamentals known on its date, for valuation histories without hindsight."""
    return px.valued_closes(materialize(prices_refresh(spark, root)), _t(spark, root, "stock_metrics"))


def price_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices as a date x symbol matrix."""
    return px.price_matrix_wide(prices_refresh(spark, root))


# ---------------------------------------------------------------- backtest


def _universe_prices(spark, root, members: DataFrame) -> DataFrame:
    batches, bars = _batches_bars(spark, root)
    return px.stored_prices(batches, bars, symbols=members)


def _index_backtest(spark, root, index=INDEX, months=MONTHS, start_year=START_YEAR):
    stocks, metrics = _stocks_metrics(spark, root)
    members = un.index_members(stocks, index).select("symbol")
    screen = sc.screen_index(stocks, metrics, index)
    prices = _universe_prices(spark, root, members)
    return bt.backtest(macro_regimes(spark, root), prices, members, screen, months, start_year)


def asof_entry_dates(spark: SparkSession, root: str, index: str = INDEX, start_year: int = START_YEAR) -> DataFrame:
    """Entry date of each macro observation on the universe calendar."""
    prices, _ = _index_prices(spark, root, index)
    return bt.timeline(macro_regimes(spark, root), prices, MONTHS, start_year)["entries"].select("date", "regime", "entry_date")


def holding_horizons(spark: SparkSession, root: str, index: str = INDEX, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """Complete holding horizons of the macro observations."""
    prices, _ = _index_prices(spark, root, index)
    return bt.timeline(macro_regimes(spark, root), prices, months, start_year)["horizons"]


def forward_returns(spark: SparkSession, root: str, index: str = INDEX, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """Each universe symbol's return over every distinct horizon."""
    prices = materialize(_index_prices(spark, root, index)[0])
    horizons = bt.timeline(macro_regimes(spark, root), prices, months, start_year)["horizons"]
    return bt.forward_returns(prices, horizons).select("entry_date", "exit_date", "symbol", "entry_close", "exit_close", "ret")


def cohort_returns(spark: SparkSession, root: str, index: str = INDEX, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """Mean return of each cohort per horizon."""
    from regimelens.functions.labels import COHORT_LABELS, label_of

    c = _index_backtest(spark, root, index, months, start_year)["cohort_returns"]
    return c.select("entry_date", "exit_date", label_of(F.col("code"), COHORT_LABELS).alias("cohort"), "mean_ret", "priced")


def observation_returns(spark: SparkSession, root: str, index: str = INDEX, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """Kept macro observations with their four cohort returns."""
    return _index_backtest(spark, root, index, months, start_year)["observations"]


def backtest_run(spark: SparkSession, root: str, index: str = INDEX, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """Mean forward return of each cohort by the regime on the entry date."""
    return _index_backtest(spark, root, index, months, start_year)["summary"]


def backtest_display(spark: SparkSession, root: str, index: str = INDEX, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """The regime summary of one index as report text (short regime label, returns as 'x.xx%')."""
    return bt.summary_display(backtest_run(spark, root, index, months, start_year))


def backtest_by_index(spark: SparkSession, root: str, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """The regime x cohort summary of every index universe in one job."""
    stocks, metrics = _stocks_metrics(spark, root)
    members = conform_stocks(stocks).select("market_index", "symbol")
    screen = sc.screen_all_indexes(stocks, metrics)
    res = bt.backtest(
        macro_regimes(spark, root), _universe_prices(spark, root, members), members, screen, months, start_year,
        by=("market_index",),
    )
    return res["summary"]


def backtest_holding_grid(spark: SparkSession, root: str, index: str = INDEX, start_year: int = START_YEAR) -> DataFrame:
    """The regime x cohort summary for every holding period from 1 to 24 months."""
    return _index_backtest(spark, root, index, list(HOLDING_GRID), start_year)["summary"]


def watchlist_backtest(spark: SparkSession, root: str, list_id: int | None = None, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """Backtest of one watchlist as a custom universe (default: the first list)."""
    lists = _t(spark, root, "watchlists")
    if list_id is None:
        chosen = lists.orderBy("list_id").limit(1)
    else:
        chosen = lists.where(F.col("list_id") == list_id)
    universe = un.watchlist_universes(chosen).select("symbol")
    screen = sc.screen_universe(_t(spark, root, "stock_metrics"), universe)
    res = bt.backtest(macro_regimes(spark, root), _universe_prices(spark, root, universe), universe, screen, months, start_year)
    return res["summary"]


def point_in_time_backtest(spark: SparkSession, root: str, months: int = MONTHS, start_year: int = START_YEAR) -> DataFrame:
    """The regime x cohort summary of every index without hindsight.

    Securities are classified anew on each entry date, from the fundamentals
    known by then and against that date's medians.
    """
    stocks, metrics = _stocks_metrics(spark, root)
    by, dated = ["market_index"], ["market_index", "entry_date"]
    members = conform_stocks(stocks).select("market_index", "symbol").distinct()
    prices = materialize(_universe_prices(spark, root, members.select("symbol")).join(members, "symbol"))
    horizons = materialize(bt.timeline(macro_regimes(spark, root), prices, months, start_year, by)["horizons"])
    # One group for each index and entry date, however many securities there are.
    screen = sc.classify(sc.known_snapshots(metrics, members, horizons), dated, few_groups=True)
    cohorts = materialize(screen.where("code is not null").select(*dated, "symbol", "code"))
    returns = bt.cohort_returns(bt.forward_returns(prices, horizons, by).join(cohorts, [*dated, "symbol"]), dated)
    return bt.regime_performance(bt.observation_returns(horizons, returns, cohorts, dated), by)


def regime_rotation(spark: SparkSession, root: str, start_year: int = START_YEAR) -> DataFrame:
    """What following the recommendation earns in every index, trade after trade, against holding the whole index."""
    stocks, metrics = _stocks_metrics(spark, root)
    by = ["market_index", "symbol"]
    codes = sc.screen_all_indexes(stocks, metrics).select(*by, "code")
    members = conform_stocks(stocks).select(*by).distinct().join(codes, by, "left")
    prices = materialize(_universe_prices(spark, root, members).join(members, "symbol"))
    return rotation.regime_rotation(macro_regimes(spark, root), prices, start_year, ["market_index"])
