"""Median split points of profiles, exact and approximate.

The exact median interpolates between the two middle values of an even count,
which keeps stocks on the right side of the split; ``percentile_approx`` returns
an observed value and could move a stock between profiles, so it is offered only
as the separate approximate variant for very large populations.

The exact median never gathers a group's values in one task (Spark's
``median`` aggregate merges every distinct value of a group in one map): a
sketch first bounds the middle ranks, and only the values inside that narrow
band are counted and ranked (see :func:`exact_median`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PE_DEFAULT = 15.0
DEBT_DEFAULT = 2.0
APPROX_ACCURACY = 10_000
# Half-width, in quantiles, of the band searched for the exact middle values:
# four times the sketch's rank error (1 / accuracy).
MEDIAN_BAND = 4.0 / APPROX_ACCURACY


def pe_population(pe: Column) -> Column:
    """Forward P/E values that enter the median: positive ones only."""
    return F.when(pe > 0, pe)


def _sent(small: DataFrame, few_groups: bool) -> DataFrame:
    return F.broadcast(small) if few_groups else small


def exact_median(df: DataFrame, value: str, by: Sequence[str], few_groups: bool = False) -> DataFrame:
    """(``by``..., median, n) for every group of ``df``: the exact median of the
    non-NULL ``value``s and their count (NULL and 0 for a group without values).

    The same number as Spark's ``median``, which would merge every distinct value
    of a group in one task.  Here a quantile sketch first bounds the middle ranks,
    with ``MEDIAN_BAND`` to spare on both sides.  Values outside the bounds are
    moved onto them, which leaves the middle where it was, so that ``median`` only
    holds the few distinct values in between.  ``by`` must name at least one column.

    ``few_groups`` says that the number of groups grows with calendar time at most,
    not with the data.  The bounds are then sent to the rows, which need no shuffle.
    """
    by = list(by)
    rows = df.select(*by, F.col(value).alias("_v"))
    bounds = rows.groupBy(*by).agg(
        F.percentile_approx("_v", [0.5 - MEDIAN_BAND, 0.5 + MEDIAN_BAND], APPROX_ACCURACY).alias("_b")
    )
    held = F.when(F.col("_v").isNotNull(), F.greatest(F.least("_v", F.col("_b")[1]), F.col("_b")[0]))
    return rows.join(_sent(bounds, few_groups), by).groupBy(*by).agg(F.median(held).alias("median"), F.count("_v").alias("n"))


def screen_thresholds(
    df: DataFrame,
    by: Sequence[str] = (),
    approximate: bool = False,
    pe_default: float = PE_DEFAULT,
    debt_default: float = DEBT_DEFAULT,
    few_groups: bool = False,
) -> DataFrame:
    """Per group: median positive forward P/E and median debt/EBITDA, with counts.

    Negative debt ratios are part of their population; an empty population gets
    the default.  With ``by=()`` the result is exactly one row, even for no input.
    ``few_groups`` is as for :func:`exact_median`.
    """
    by = list(by)
    pe = pe_population(F.col("forward_pe"))
    debt = F.col("debt_to_ebitda")
    if approximate:
        return df.groupBy(*by).agg(
            F.coalesce(F.percentile_approx(pe, 0.5, APPROX_ACCURACY).cast("double"), F.lit(pe_default)).alias("pe_median"),
            F.coalesce(F.percentile_approx(debt, 0.5, APPROX_ACCURACY).cast("double"), F.lit(debt_default)).alias("debt_median"),
            F.count(pe).alias("pe_count"),
            F.count(debt).alias("debt_count"),
        )
    # Both populations in one long table, keyed by metric, so one pass finds both medians.
    long = df.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit("pe").alias("_metric"), pe.cast("double").alias("_x")),
                F.struct(F.lit("debt").alias("_metric"), debt.cast("double").alias("_x")),
            )
        ),
    )
    medians = exact_median(long, "_x", [*by, "_metric"], few_groups)

    def of(metric: str, c: str) -> Column:
        return F.max(F.when(F.col("_metric") == F.lit(metric), F.col(c)))

    # Grouped by ``by`` alone: with ``by=()`` this is exactly one row, even for no input.
    return medians.groupBy(*by).agg(
        F.coalesce(of("pe", "median"), F.lit(pe_default)).alias("pe_median"),
        F.coalesce(of("debt", "median"), F.lit(debt_default)).alias("debt_median"),
        F.coalesce(of("pe", "n"), F.lit(0).cast("bigint")).alias("pe_count"),
        F.coalesce(of("debt", "n"), F.lit(0).cast("bigint")).alias("debt_count"),
    )


def attach(df: DataFrame, small: DataFrame, by: Sequence[str] = (), few_groups: bool = False) -> DataFrame:
    """Make per-group scalars visible on every row.

    With no grouping ``small`` is one row and each of its columns becomes an
    uncorrelated scalar subquery: computed once (the optimizer merges subqueries
    over the same input) and used as a constant, with no join.  With a grouping
    it is an equi-join on the group columns, and AQE broadcasts the per-group
    table only when its measured size allows, or always with ``few_groups`` (see
    :func:`exact_median`).
    """
    if not by:
        return df.withColumns({c: small.select(c).scalar() for c in small.columns})
    return df.join(_sent(small, few_groups), list(by), "inner")
