"""Regime rotation: hold the recommended cohort until the regime changes, then the next one.

Each unbroken run of a regime is one trade in the cohort that has the regime's
code.  It ends where the next one starts, so that money is always invested and
returns compound.  The cohorts are today's profiles, as in the backtest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.functions.labels import CODES, COHORT_LABELS, label_of, regime_code
from regimelens.operators.stats import attach
from regimelens.plans.backtest import EXIT_MARGIN_DAYS, START_YEAR, calendar, calendar_index, forward_returns
from regimelens.plans.macro import regime_spans
from regimelens.session import materialize


def rotation_trades(regimes: DataFrame, cal: DataFrame, start_year: int = START_YEAR, by: Sequence[str] = ()) -> DataFrame:
    """One row for each finished run of a regime that a universe's price calendar covers: (``by``..., regime, entry_date, exit_date).

    A trade enters on the latest calendar date at or before the run's first date,
    or on the first calendar date if the run began earlier, and leaves on the
    entry date of the next run.  Trades that leave within 7 days of the newest
    calendar date are left out, as in the backtest.
    """
    by = list(by)
    # Runs of regimes grow with calendar time only.
    spans = regime_spans(regimes, start_year).withColumn("next_date", F.lead("first_date").over(Window.orderBy("run_id"))).where("next_date is not null")
    newest = regimes.agg(F.max("date")).scalar()
    index = calendar_index(cal, newest, by)
    leave = index.select(*by, F.col("day").alias("next_date"), F.col("cal_date").alias("exit_date"))
    enter = index.select(*by, F.col("day").alias("first_date"), F.col("cal_date").alias("entry_date"))
    ends = cal.groupBy(*by).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    placed = spans.join(leave, "next_date").join(enter, [*by, "first_date"], "left")
    dated = attach(placed, ends, by).withColumn("entry_date", F.coalesce("entry_date", "_first"))
    kept = dated.where((F.col("exit_date") > F.col("entry_date")) & (F.col("exit_date") <= F.date_sub("_last", EXIT_MARGIN_DAYS)))
    return kept.select(*by, "regime", "entry_date", "exit_date")


def regime_rotation(regimes: DataFrame, universe_prices: DataFrame, start_year: int = START_YEAR, by: Sequence[str] = ()) -> DataFrame:
    """What each trade of the rotation returned, against holding the whole universe, and both compounded up to it.

    ``universe_prices`` has (``by``..., symbol, code, date, close), with ``code``
    Q1 to Q4 or NULL for unclassified members.  A trade without a priced member
    has a NULL return and leaves the growth as it was.
    """
    by, dates = list(by), ["entry_date", "exit_date"]
    trades = materialize(rotation_trades(regimes, materialize(calendar(universe_prices, by)), start_year, by))
    returns = forward_returns(universe_prices, trades, by, keep=["code"])
    of_code = {c: F.when(F.col("code") == c, F.col("ret")) for c in CODES}
    figures = returns.groupBy(*by, *dates).agg(
        F.avg("ret").alias("universe_ret"), *[F.struct(F.avg(ret).alias("ret"), F.count(ret).alias("priced")).alias(c) for c, ret in of_code.items()]
    )
    code = regime_code(F.col("regime"))
    held = trades.join(figures, [*by, *dates], "left").withColumn("held", F.coalesce(*[F.when(code == c, F.col(c)) for c in CODES]))
    so_far = Window.partitionBy(*by).orderBy("entry_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = lambda ret: F.product(1 + F.coalesce(ret, F.lit(0.0))).over(so_far)
    return held.select(
        *by,
        "regime",
        label_of(code, COHORT_LABELS).alias("cohort"),
        *dates,
        F.coalesce("held.priced", F.lit(0).cast("long")).alias("priced"),
        "held.ret",
        "universe_ret",
        growth(F.col("held.ret")).alias("growth"),
        growth(F.col("universe_ret")).alias("universe_growth"),
    )
