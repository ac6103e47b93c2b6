"""Daily fundamentals loads: resumable, keyed on (symbol, run day).

A run day's load fetches only universe symbols without a stored snapshot for
that day, so a stopped load resumes where it stopped; a forced load refetches
every symbol.  Each fetched symbol takes its newest usable vendor response
(latest arrival, ties by the larger payload text), parsed leniently; the parsed
row replaces the stored (symbol, day) row whole.  A symbol without a usable
response fails and keeps whatever was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.functions.numbers import nan_to_null
from regimelens.operators.merge import upsert
from regimelens.sources.payloads import metrics_from_parsed, newest_usable
from regimelens.sources.tables import METRIC_COLUMNS

RunDay = dt.date | str | Column


def run_day_col(day: RunDay) -> Column:
    if isinstance(day, Column):
        return day
    return F.lit(day).cast("date")


def stored_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select("symbol", "date", *[nan_to_null(c).alias(c) for c in METRIC_COLUMNS])


def pending_metrics(universe: DataFrame, metrics: DataFrame, day: RunDay, force: bool = False) -> DataFrame:
    """Universe symbols with no stored row for the run day (every symbol when forced).

    A stored row whose metrics are all missing still counts as stored.
    """
    members = universe.select("symbol").distinct()
    if force:
        return members
    stored = metrics.where(F.col("date") == run_day_col(day)).select("symbol")
    return members.join(stored, "symbol", "left_anti")


def fetched_rows(pending: DataFrame, payloads: DataFrame, day: RunDay) -> DataFrame:
    """Parsed metrics rows for the pending symbols that have a usable response on the day."""
    todays = payloads.where(F.col("requested_on") == run_day_col(day))
    winners = newest_usable(todays, ("symbol",)).join(pending, "symbol", "left_semi")
    return winners.select("symbol", run_day_col(day).alias("date"), *metrics_from_parsed(F.col("_p")))


def refresh_fundamentals(
    metrics: DataFrame,
    universe: DataFrame,
    payloads: DataFrame,
    day: RunDay,
    force: bool = False,
) -> DataFrame:
    """The whole metrics table after the day's load (NaN read as NULL)."""
    pending = pending_metrics(universe, metrics, day, force)
    rows = fetched_rows(pending, payloads, day)
    return upsert(stored_metrics(metrics), rows, ["symbol", "date"])


def ingest_summary(
    universe: DataFrame,
    metrics: DataFrame,
    payloads: DataFrame,
    day: RunDay,
    force: bool = False,
) -> DataFrame:
    """Counts of the day's load: universe, cached, to fetch, fetched and failed."""
    members = universe.select("symbol").distinct()
    pending = pending_metrics(universe, metrics, day, force)
    fetched = fetched_rows(pending, payloads, day).select("symbol")
    n_universe = members.agg(F.count("*")).scalar()
    n_pending = pending.agg(F.count("*")).scalar()
    n_fetched = fetched.agg(F.count("*")).scalar()
    # One row of three counts, each an uncorrelated scalar subquery.
    return members.sparkSession.range(1).select(
        n_universe.alias("universe"),
        (n_universe - n_pending).alias("cached"),
        n_pending.alias("to_fetch"),
        n_fetched.alias("fetched"),
        (n_pending - n_fetched).alias("failed"),
    )


def metrics_table_status(metrics: DataFrame) -> DataFrame:
    """Per snapshot date: rows, complete rows, classifiable rows, newest-date flag."""
    m = stored_metrics(metrics)
    complete = F.lit(True)
    for c in METRIC_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    classifiable = F.col("forward_pe").isNotNull() & F.col("debt_to_ebitda").isNotNull()
    per_day = m.groupBy("date").agg(
        F.count("*").alias("rows"),
        F.count_if(complete).alias("complete"),
        F.count_if(classifiable).alias("classifiable"),
    )
    newest = metrics.agg(F.max("date")).scalar()
    return per_day.withColumn("is_latest", F.col("date") == newest)


def metrics_orphans(metrics: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stored fundamentals whose symbol has no security row (exact text)."""
    orphans = metrics.join(stocks.select("symbol"), "symbol", "left_anti")
    return orphans.groupBy("symbol").agg(F.count("*").alias("rows"), F.max("date").alias("last_date"))
