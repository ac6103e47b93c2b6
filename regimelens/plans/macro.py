"""Monetary regimes from the central-bank balance sheet and the policy rate.

The weekly balance sheet and the monthly policy rate are aligned on the union
of their dates and forward filled; each aligned date is then labelled by

* trend: ``QE`` when the balance sheet is above its value 13 aligned *rows*
  earlier (monthly dates count as rows, so this is about 11 weeks), or when no
  such row exists; ``QT`` otherwise, so an unchanged balance is ``QT``;
* level: ``High`` when the filled rate is at or above the median filled rate
  of all aligned rows since 2000 (2.5 when there is none), else ``Low``.

The threshold uses the whole history, so past labels use future information;
that look-ahead is part of the method.

Every function takes ``by``, the columns that separate independent histories
(for instance ``vintage_id`` to label every download on its own).  The macro
history grows with calendar time only, so the unpartitioned windows of a single
history stay small whatever the size of the other tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.functions.labels import REGIME_LABELS, label_of, recommendation, regime_code
from regimelens.functions.numbers import to_number, to_trillions
from regimelens.operators.timeseries import drop_incomplete, forward_fill, run_ids, since_year, with_lag
from regimelens.sources.series import BALANCE, RATE, newest_vintage, parse_series

LAG_ROWS = 13
THRESHOLD_SINCE = dt.date(2000, 1, 1)
RATE_DEFAULT = 2.5


def align(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aligned, forward-filled (date, balance, rate, source) rows; complete rows only.

    ``parsed`` has (``by``..., series_code, obs_date, value).  A date repeated in
    a series keeps its largest value.  The calendar is the union of both series'
    dates, missing values included, and each series is filled from its last
    non-NULL value at or before the date.
    """
    by = list(by)
    is_bal = F.col("series_code") == F.lit(BALANCE)
    is_rate = F.col("series_code") == F.lit(RATE)
    daily = (
        parsed.where(F.col("series_code").isin(BALANCE, RATE))
        .groupBy(*by, F.col("obs_date").alias("date"))
        .agg(
            F.max(F.when(is_bal, F.col("value"))).alias("balance"),
            F.max(F.when(is_rate, F.col("value"))).alias("rate"),
            F.max(is_bal).alias("_in_bal"),
            F.max(is_rate).alias("_in_rate"),
        )
    )
    filled = forward_fill(daily, ["balance", "rate"], ["date"], by)
    source = (
        F.when(F.col("_in_bal") & F.col("_in_rate"), F.lit("both"))
        .when(F.col("_in_bal"), F.lit("balance"))
        .otherwise(F.lit("rate"))
    )
    return drop_incomplete(filled, ["balance", "rate"]).select(*by, "date", "balance", "rate", source.alias("source"))


def balance_trend(aligned: DataFrame, by: Sequence[str] = (), lag_rows: int = LAG_ROWS) -> DataFrame:
    """Adds ``lagged`` (balance ``lag_rows`` aligned rows earlier) and ``trend`` (QE/QT)."""
    lagged = with_lag(aligned, "balance", lag_rows, ["date"], by, name="lagged")
    trend = F.when(F.col("lagged").isNull() | (F.col("balance") > F.col("lagged")), F.lit("QE")).otherwise(F.lit("QT"))
    return lagged.withColumn("trend", trend)


def rate_threshold(
    aligned: DataFrame,
    by: Sequence[str] = (),
    since: dt.date = THRESHOLD_SINCE,
    default: float = RATE_DEFAULT,
    approximate: bool = False,
) -> DataFrame:
    """Median filled rate over aligned rows dated ``since`` or later (each row once)."""
    rate = F.when(F.col("date") >= F.lit(since), F.col("rate"))
    med = F.percentile_approx(rate, 0.5, 10_000) if approximate else F.median(rate)
    return aligned.groupBy(*by).agg(
        F.coalesce(med.cast("double"), F.lit(default)).alias("threshold"),
        F.count(rate).alias("rows"),
    )


def regime_of(rate: Column, threshold: Column, trend: Column) -> Column:
    """Rate level (at or above the threshold is high) x balance trend -> regime label."""
    high = rate >= threshold
    qe = trend == F.lit("QE")
    code = F.when(qe, F.when(high, F.lit("Q2")).otherwise(F.lit("Q1"))).otherwise(
        F.when(high, F.lit("Q4")).otherwise(F.lit("Q3"))
    )
    return label_of(code, REGIME_LABELS)


def regimes_from_parsed(parsed: DataFrame, by: Sequence[str] = (), lag_rows: int = LAG_ROWS) -> DataFrame:
    """Parsed series -> (``by``..., date, walcl, fedfunds, regime).

    The rate threshold is a median over each history's whole window, evaluated
    in the same pass as the row lag (one sort per history, no separate
    aggregate and join).
    """
    aligned = align(parsed, by)
    trended = balance_trend(aligned, by, lag_rows)
    since = F.when(F.col("date") >= F.lit(THRESHOLD_SINCE), F.col("rate"))
    threshold = F.coalesce(F.median(since).over(Window.partitionBy(*by)), F.lit(RATE_DEFAULT))
    return trended.select(
        *by,
        "date",
        F.col("balance").alias("walcl"),
        F.col("rate").alias("fedfunds"),
        regime_of(F.col("rate"), threshold, F.col("trend")).alias("regime"),
    )


def macro_regimes(raw_series: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """The regime table from the newest download of each raw series."""
    return regimes_from_parsed(parse_series(newest_vintage(raw_series)), (), lag_rows)


def regimes_per_vintage(raw_series: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """The regime table computed from each download on its own, keyed by vintage_id."""
    return regimes_from_parsed(parse_series(raw_series), ("vintage_id",), lag_rows)


def newest_per_date(per_vintage: DataFrame) -> DataFrame:
    """Replay of downloads in order, each replacing rows by date: per date the newest vintage's row."""
    best = per_vintage.groupBy("date").agg(
        F.max_by(F.struct("walcl", "fedfunds", "regime"), F.col("vintage_id")).alias("_r")
    )
    return best.select("date", "_r.walcl", "_r.fedfunds", "_r.regime")


def regime_revisions(per_vintage: DataFrame, downloads: DataFrame) -> DataFrame:
    """Dates whose regime differs between consecutive ``downloads``; one that gives no regimes has no revisions, nor has the next one."""
    vintages = downloads.select("vintage_id").distinct()
    # The list of downloads is tiny (one row per download); one window orders it.
    prev = vintages.withColumn("prev_vintage", F.lag("vintage_id").over(_order_all("vintage_id")))
    new = per_vintage.join(F.broadcast(prev.where(F.col("prev_vintage").isNotNull())), "vintage_id")
    old = per_vintage.select(
        F.col("vintage_id").alias("prev_vintage"),
        "date",
        F.col("regime").alias("old_regime"),
        F.col("walcl").alias("old_walcl"),
        F.col("fedfunds").alias("old_fedfunds"),
    )
    joined = new.join(old, ["prev_vintage", "date"])
    return joined.where(F.col("regime") != F.col("old_regime")).select(
        "vintage_id",
        "date",
        "old_regime",
        F.col("regime").alias("new_regime"),
        "old_walcl",
        F.col("walcl").alias("new_walcl"),
        "old_fedfunds",
        F.col("fedfunds").alias("new_fedfunds"),
    )


def _order_all(col: str):
    return Window.orderBy(col)


def regime_spans(regimes: DataFrame, start_year: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Unbroken runs of one regime: run_id from 1 in date order, first and last date, rows."""
    if start_year is not None:
        regimes = since_year(regimes, start_year)
    numbered = run_ids(regimes, "regime", ["date"], by)
    return numbered.groupBy(*by, "run_id", "regime").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("rows"),
    )


def macro_history(regimes: DataFrame, start_year: int = 2015) -> DataFrame:
    """Rate, balance sheet in trillions and regime from a start year (the macro chart's data)."""
    return since_year(regimes, start_year).select(
        "date",
        "fedfunds",
        to_trillions("walcl").alias("walcl_trillions"),
        "regime",
        regime_code(F.col("regime")).alias("regime_code"),
    )


def current_regime(regimes: DataFrame) -> DataFrame:
    """The newest regime row with the recommended target profile and stance (top-1 by date)."""
    newest = regimes.orderBy(F.col("date").desc()).limit(1)
    target, stance = recommendation(F.col("regime"))
    return newest.select(
        "date",
        "fedfunds",
        to_trillions("walcl").alias("walcl_trillions"),
        "regime",
        target.alias("target_profile"),
        stance.alias("stance"),
    )


def series_status(raw_series: DataFrame) -> DataFrame:
    """Per download and series: rows, distinct dates, missing values, date range, download time."""
    return raw_series.groupBy("vintage_id", "series_code").agg(
        F.count("*").alias("rows"),
        F.count_distinct("obs_date").alias("dates"),
        F.count_if(to_number("value").isNull()).alias("missing"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.max("downloaded_at").alias("downloaded_at"),
    )
