"""Universes and the security dimension.

A universe is a DataFrame of symbols, never a driver-side list.  It comes from
an index (the newest fetched constituent listing, else the stored members) or
from typed watchlists.  Loading a listing upserts its members into the
security dimension: a symbol belongs to the index loaded last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.functions.text import parse_tickers
from regimelens.operators.merge import insert_missing
from regimelens.sources.html_tables import MEMBER_TABLE, constituent_members
from regimelens.sources.tables import conform_stocks

STOCK_COLUMNS = ("symbol", "name", "sector", "industry", "market_index")


def check_index(index: str) -> str:
    if index not in MEMBER_TABLE:
        raise ValueError(f"unknown index code {index!r}; expected one of {sorted(MEMBER_TABLE)}")
    return index


def index_members(stocks: DataFrame, index: str) -> DataFrame:
    """Stored members of an index (rows without an index read as ``sp500``)."""
    return conform_stocks(stocks).where(F.col("market_index") == F.lit(index))


def check_index_codes(pages: DataFrame) -> DataFrame:
    """Fail when a successfully fetched page names an index code with no known layout.

    A validation step that runs before the load is planned (reading only the
    code and status columns), so that no optimizer rewrite can skip it and no
    partial result is written.
    """
    unknown = (
        pages.where((F.col("http_status") == 200) & ~F.coalesce(F.col("index_code").isin(*MEMBER_TABLE), F.lit(False)))
        .select("index_code")
        .distinct()
        .limit(5)
        .collect()
    )
    if unknown:
        raise ValueError(f"unknown index code(s) {sorted(str(r[0]) for r in unknown)}; expected one of {sorted(MEMBER_TABLE)}")
    return pages


def listings(pages: DataFrame) -> DataFrame:
    """Member rows tagged with their listing: (index_code, fetch_date) of status-200 pages."""
    return constituent_members(pages).withColumn("fetch_date", F.to_date("fetched_at"))


def newest_listings(pages: DataFrame) -> DataFrame:
    """Member rows of each index's newest listing (pages on its latest fetch date).

    Adds ``listing_time``: the newest page time of that listing.
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("index_code").isin(*MEMBER_TABLE))
    # At most one row per known index code: broadcasts of proven size.
    newest_day = ok.groupBy("index_code").agg(F.max(F.to_date("fetched_at")).alias("fetch_date"))
    newest_pages = ok.join(
        F.broadcast(newest_day), (ok.index_code == newest_day.index_code) & (F.to_date(ok.fetched_at) == newest_day.fetch_date), "left_semi"
    )
    listing_time = newest_pages.groupBy("index_code").agg(F.max("fetched_at").alias("listing_time"))
    members = constituent_members(newest_pages)
    return members.join(F.broadcast(listing_time), "index_code")


def member_order(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def refresh_constituents(stocks: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert each index's newest listing into the security dimension.

    Indexes apply by listing time (ties by code), pages and rows in order, each
    member row replacing its symbol's row whole; the last application wins.
    An unknown index code fails the job.
    """
    members = newest_listings(check_index_codes(pages)).where(F.col("symbol").isNotNull())
    # Later listing wins, ties by the smaller code; within a listing the last page and row win.
    # A symbol has at most a few member rows (one per index page), so this window stays small.
    w = Window.partitionBy("symbol").orderBy(
        F.col("listing_time").desc(),
        F.col("index_code"),
        F.col("fetched_at").desc(),
        F.col("page_id").desc(),
        F.col("row_no").desc(),
    )
    updates = (
        members.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("symbol", "name", "sector", "industry", F.col("index_code").alias("market_index"))
    )
    base = conform_stocks(stocks)
    kept = base.join(updates.select("symbol"), "symbol", "left_anti")
    return kept.unionByName(updates)


def replay_constituents(stocks: DataFrame, members: DataFrame) -> DataFrame:
    """Apply every listing oldest first: per symbol the member row with the latest
    (page time, page id, row number); symbols never listed keep their stored row."""
    order = member_order("fetched_at", "page_id", "row_no")
    winners = members.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max_by(F.struct("name", "sector", "industry", "index_code"), order).alias("_w")
    )
    updates = winners.select(
        "symbol", "_w.name", "_w.sector", "_w.industry", F.col("_w.index_code").alias("market_index")
    )
    base = conform_stocks(stocks)
    return base.join(updates.select("symbol"), "symbol", "left_anti").unionByName(updates)


def index_listings(stocks: DataFrame, pages: DataFrame) -> DataFrame:
    """Members of every index with the names its own newest listing gives them: (index_code, symbol, name, sector, industry).

    A symbol on two indexes has a row for each; one listed twice keeps its last
    row.  An index without a listed member has its stored ones.
    """
    columns = ["name", "sector", "industry"]
    listed = newest_listings(pages).where("symbol is not null").groupBy("index_code", "symbol").agg(
        F.max_by(F.struct(*columns), member_order("fetched_at", "page_id", "row_no")).alias("row")
    )
    listed = listed.select("index_code", "symbol", "row.*")
    stored = conform_stocks(stocks).withColumnRenamed("market_index", "index_code").where(F.col("index_code").isin(*MEMBER_TABLE))
    return listed.unionByName(stored.join(listed.select("index_code").distinct(), "index_code", "left_anti").select(*listed.columns))


def index_universe(stocks: DataFrame, pages: DataFrame, index: str) -> DataFrame:
    """Symbols of one index: its newest listing when it has one, else its stored members."""
    check_index(index)
    ok = pages.where((F.col("http_status") == 200) & (F.col("index_code") == F.lit(index)))
    listed = newest_listings(ok).select("symbol").where(F.col("symbol").isNotNull()).distinct()
    listed = listed.withColumn("source", F.lit("listing"))
    has_listing = ok.agg(F.count("*") > 0).scalar()
    stored = (
        index_members(stocks, index)
        .select("symbol")
        .distinct()
        .where(~has_listing)
        .select("symbol", F.lit("stored").alias("source"))
    )
    return listed.unionByName(stored)


def symbol_index_conflicts(pages: DataFrame) -> DataFrame:
    """Symbols in the newest listings of two or more indexes, and the index a reload keeps."""
    members = newest_listings(pages).where(F.col("symbol").isNotNull())
    per_index = members.groupBy("symbol", "index_code").agg(F.max("listing_time").alias("listing_time"))
    # Latest listing wins; among equal times the smaller code wins.
    w = Window.partitionBy("symbol").orderBy(F.col("listing_time").desc(), F.col("index_code"))
    ranked = per_index.withColumn("_r", F.row_number().over(w))
    agg = ranked.groupBy("symbol").agg(
        F.sort_array(F.collect_set("index_code")).alias("indexes"),
        F.max(F.when(F.col("_r") == 1, F.col("index_code"))).alias("winner"),
    )
    return agg.where(F.size("indexes") >= 2)


def index_membership_changes(pages: DataFrame) -> DataFrame:
    """Symbols that joined or left each index between consecutive listings."""
    m = listings(pages).where(F.col("symbol").isNotNull()).select("index_code", "fetch_date", "symbol").distinct()
    # One row per listing: few per index, ordered by one small window.
    seq = m.select("index_code", "fetch_date").distinct().withColumn(
        "seq", F.row_number().over(Window.partitionBy("index_code").orderBy("fetch_date"))
    )
    cur = m.join(seq, ["index_code", "fetch_date"]).select("index_code", "seq", "fetch_date", "symbol")
    prev = cur.select("index_code", (F.col("seq") + 1).alias("seq"), "symbol", F.lit(True).alias("_in_prev"))
    nxt = seq.where(F.col("seq") > 1)
    joined_rows = (
        cur.where(F.col("seq") > 1)
        .join(prev, ["index_code", "seq", "symbol"], "left_anti")
        .select("index_code", "fetch_date", "symbol", F.lit("joined").alias("change"))
    )
    left_rows = (
        prev.join(nxt, ["index_code", "seq"])
        .join(cur.select("index_code", "seq", "symbol"), ["index_code", "seq", "symbol"], "left_anti")
        .select("index_code", "fetch_date", "symbol", F.lit("left").alias("change"))
    )
    return joined_rows.unionByName(left_rows)


def ticker_lists(watchlists: DataFrame) -> DataFrame:
    """(list_id, position, ticker): cleaned tickers in typed order, repeats kept."""
    return watchlists.select(
        "list_id", F.posexplode(parse_tickers(F.col("tickers"))).alias("pos", "ticker")
    ).select("list_id", (F.col("pos") + 1).cast("int").alias("position"), "ticker")


def watchlist_universes(watchlists: DataFrame) -> DataFrame:
    """(list_id, symbol): each list's distinct tickers."""
    return ticker_lists(watchlists).select("list_id", F.col("ticker").alias("symbol")).distinct()


def custom_rows(tickers: DataFrame) -> DataFrame:
    """Security rows for custom tickers: name ``Custom Stock <T>``, sector and industry ``Custom``."""
    return tickers.select(
        "symbol",
        F.concat(F.lit("Custom Stock "), F.col("symbol")).alias("name"),
        F.lit("Custom").alias("sector"),
        F.lit("Custom").alias("industry"),
        F.lit("custom").alias("market_index"),
    )


def load_custom_universe(stocks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Add every new typed ticker as a custom security; existing rows stay as stored."""
    tickers = watchlist_universes(watchlists).select("symbol").distinct()
    return insert_missing(stocks.select(*STOCK_COLUMNS), custom_rows(tickers), ["symbol"])
