"""Weekly price history: replaying download batches into the stored table.

Every download batch requests a list of symbols and returns whole histories
(adjusted closes of one week may differ between batches).  Batches apply in
order of request time, then batch id; a batch that returned no rows changes
nothing; otherwise it deletes the stored history of every symbol it requested
and inserts its bars for them from the fixed start date, keeping the largest
close of a repeated (symbol, week).

Replaying batch by batch is sequential, but the outcome is order-free: each
symbol's history is the bars of the *last non-empty batch that requested it*.
That winner is one aggregate over the requests, and the history one join of the
bars to the winners, so the whole replay is two shuffles regardless of the
number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.functions.numbers import is_missing, nan_to_null
from regimelens.operators.stats import attach
from regimelens.operators.timeseries import asof_join

# Downloads are requested from this date on, whatever the backtest's start year.
PRICE_START = dt.date(2015, 1, 1)


def usable_close(close: Column) -> Column:
    return ~is_missing(close)


def requests(batches: DataFrame) -> DataFrame:
    """(batch_id, requested_at, symbol) per distinct requested symbol of each batch."""
    return batches.select(
        "batch_id", "requested_at", F.explode(F.array_distinct("symbols")).alias("symbol")
    )


def non_empty_batches(batches: DataFrame, bars: DataFrame) -> DataFrame:
    """Batches with at least one returned bar (of any symbol)."""
    returned = bars.select("batch_id").distinct()
    return batches.join(returned, "batch_id", "left_semi")


def history_winners(batches: DataFrame, bars: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """(symbol, batch_id): the last non-empty batch that requested each symbol.

    ``symbols`` restricts the result to a universe before any bar is read.
    """
    req = requests(non_empty_batches(batches, bars))
    if symbols is not None:
        req = req.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    order = F.struct("requested_at", "batch_id")
    return req.groupBy("symbol").agg(F.max_by("batch_id", order).alias("batch_id"))


def clean_bars(bars: DataFrame, start: dt.date = PRICE_START) -> DataFrame:
    """Bars from the start date with a usable close (filters reach the Parquet scan)."""
    return bars.where((F.col("bar_date") >= F.lit(start)) & usable_close(F.col("close")))


def dedupe_bars(bars: DataFrame, keys=("symbol", "bar_date")) -> DataFrame:
    """One bar per (symbol, date): the largest close."""
    return bars.groupBy(*keys).agg(F.max("close").alias("close"))


def stored_prices(
    batches: DataFrame,
    bars: DataFrame,
    start: dt.date = PRICE_START,
    symbols: DataFrame | None = None,
    returned: DataFrame | None = None,
) -> DataFrame:
    """The stored history after replaying every batch: (symbol, date, close).

    With ``symbols`` only that universe's history is built; the restriction
    applies to the winners, so bars of other symbols drop out at the join.
    ``returned`` has the ``batch_id`` of every batch with bars, if the caller
    knows them; else the bars are scanned for them.
    """
    winners = history_winners(batches, bars if returned is None else returned, symbols)
    kept = clean_bars(bars, start).select("symbol", "bar_date", "close", "batch_id").join(
        winners, ["symbol", "batch_id"], "left_semi"
    )
    return dedupe_bars(kept).select("symbol", F.col("bar_date").alias("date"), "close")


def import_batch(batches: DataFrame, bars: DataFrame, start: dt.date = PRICE_START) -> DataFrame:
    """Clean long-format rows of the given batch(es), ready to replace stored history.

    ``batches`` holds the batches to import; only requested symbols count.
    """
    req = requests(batches).select("batch_id", "symbol")
    kept = clean_bars(bars, start).join(req, ["batch_id", "symbol"], "left_semi")
    return dedupe_bars(kept).select("symbol", F.col("bar_date").alias("date"), "close")


def bar_rejects(batches: DataFrame, bars: DataFrame, start: dt.date = PRICE_START) -> DataFrame:
    """Raw bars an import leaves out, each with the first reason that applies."""
    req = requests(batches).select("batch_id", "symbol", F.lit(True).alias("_requested"))
    joined = bars.join(req, ["batch_id", "symbol"], "left")
    reason = (
        F.when(F.col("_requested").isNull(), F.lit("not_requested"))
        .when(F.col("bar_date") < F.lit(start), F.lit("before_start"))
        .when(is_missing(F.col("close")), F.lit("missing_close"))
    )
    return joined.select(
        "batch_id", "symbol", "bar_date", nan_to_null("close").alias("close"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def batch_outcomes(batches: DataFrame, bars: DataFrame) -> DataFrame:
    """Per batch: symbols asked for, returned and missing, rows returned, whether it applies."""
    per_symbol = bars.groupBy("batch_id", "symbol").agg(F.count("*").alias("n"))
    rows = per_symbol.groupBy("batch_id").agg(F.sum("n").alias("rows"))
    req = requests(batches).select("batch_id", "symbol")
    status = req.join(per_symbol, ["batch_id", "symbol"], "left").groupBy("batch_id").agg(
        F.count("*").alias("requested"),
        F.count("n").alias("returned"),
        F.sort_array(F.collect_list(F.when(F.col("n").isNull(), F.col("symbol")))).alias("missing"),
    )
    out = batches.select("batch_id", "universe").join(status, "batch_id", "left").join(rows, "batch_id", "left")
    n_rows = F.coalesce("rows", F.lit(0).cast("bigint"))
    return out.select(
        "batch_id",
        "universe",
        F.coalesce("requested", F.lit(0).cast("bigint")).alias("requested"),
        F.coalesce("returned", F.lit(0).cast("bigint")).alias("returned"),
        n_rows.alias("rows"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
        (n_rows > 0).alias("applied"),
    )


def price_revisions(bars: DataFrame) -> DataFrame:
    """How far closes of one symbol and week disagree between batches (two or more)."""
    ok = bars.where(usable_close(F.col("close")))
    agg = ok.groupBy("symbol", "bar_date").agg(
        # The batches of one symbol and week are few; counting distinct ones would shuffle all bars a second time.
        F.size(F.collect_set("batch_id")).cast("long").alias("batches"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    spread = F.when(F.col("min_close") > 0, (F.col("max_close") - F.col("min_close")) / F.col("min_close"))
    return agg.where(F.col("batches") >= 2).withColumn("spread", spread)


def price_coverage(batches: DataFrame, bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols with usable bars per request universe (HyperLogLog++)."""
    ok = bars.where(usable_close(F.col("close"))).select("batch_id", "symbol")
    joined = ok.join(batches.select("batch_id", "universe"), "batch_id")
    return joined.groupBy("universe").agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))


def universe_prices(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Stored prices of the universe's symbols (semi-join; a symbol counts once)."""
    return prices.join(universe.select("symbol"), "symbol", "left_semi")


def price_calendar(prices: DataFrame, by=()) -> DataFrame:
    """Distinct price dates with the number of symbols priced and the newest-date flag."""
    cal = prices.groupBy(*by, "date").agg(F.count("*").alias("symbols"))
    last = cal.groupBy(*by).agg(F.max("date").alias("_last"))
    return attach(cal, last, by).withColumn("is_last", F.col("date") == F.col("_last")).drop("_last")


def pending_prices(universe: DataFrame, prices: DataFrame, force: bool = False) -> DataFrame:
    """Universe symbols with no stored price at all (all of them when forced)."""
    members = universe.select("symbol").distinct()
    if force:
        return members
    return members.join(prices.select("symbol"), "symbol", "left_anti")


def valued_closes(prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each close with the valuation known on its date: the symbol's latest snapshot by then and its age in days.

    Closes before a symbol's first snapshot are left out.
    """
    known = metrics.select(
        "symbol", F.col("date").alias("snapshot_date"), nan_to_null("forward_pe").alias("forward_pe"), nan_to_null("debt_to_ebitda").alias("debt_to_ebitda")
    )
    matched = asof_join(prices.select("symbol", "date", "close"), known, "date", "snapshot_date", by=["symbol"])
    return matched.withColumn("days_old", F.date_diff("date", "snapshot_date"))


def price_table_status(prices: DataFrame) -> DataFrame:
    return prices.agg(
        F.count("*").alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("close") == 0).alias("zero_closes"),
    )


def price_matrix_wide(prices: DataFrame) -> DataFrame:
    """Date x symbol matrix of closes (for export only): one row per date, with a map from symbol to close.

    A map needs no list of symbols in advance and has no limit on their number.
    """
    cells = F.array_sort(F.collect_list(F.struct("symbol", "close")))
    return prices.groupBy("date").agg(F.map_from_entries(cells).alias("closes")).orderBy("date")
