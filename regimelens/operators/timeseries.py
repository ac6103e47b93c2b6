"""Ordered-series operators: forward fill, row lag, run numbering and as-of join.

All of them take ``by``: the grouping columns that separate independent series
(a download vintage, a universe, a holding period).  Windows are partitioned by
``by``; with no grouping the window runs in one partition, which only suits
inputs that grow with calendar time rather than with data volume (macro
series, a price calendar).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def since_year(df: DataFrame, year: int, col: str = "date") -> DataFrame:
    """Rows dated from January 1 of ``year`` (a plain comparison, so it reaches the scan)."""
    return df.where(F.col(col) >= F.lit(dt.date(year, 1, 1)))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column has a value."""
    return df.dropna(how="any", subset=list(cols))


def _window(by: Sequence[str], order_by: Sequence[str | Column]):
    return Window.partitionBy(*by).orderBy(*order_by)


def forward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence[str | Column], by: Sequence[str] = ()) -> DataFrame:
    """Carry each column's last non-NULL value forward, without limit."""
    w = _window(by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def with_lag(df: DataFrame, col: str, rows: int, order_by: Sequence[str | Column], by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Value of ``col`` ``rows`` rows earlier in the order (NULL for the first rows)."""
    return df.withColumn(name or f"{col}_lag", F.lag(col, rows).over(_window(by, order_by)))


def run_ids(df: DataFrame, label: str, order_by: Sequence[str | Column], by: Sequence[str] = (), name: str = "run_id") -> DataFrame:
    """Gaps and islands: number maximal runs of an equal label from 1 in order."""
    w = _window(by, order_by)
    # The first row always starts a run, also when its label is NULL.
    first = F.row_number().over(w) == 1
    starts = (first | ~F.col(label).eqNullSafe(F.lag(label).over(w))).cast("long")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_start", starts).withColumn(name, F.sum("_start").over(running)).drop("_start")


def _range_borders(times: DataFrame, ranges: int) -> list:
    """At most ``ranges`` - 1 values that cut the column ``_t`` into ranges of about as many rows."""
    steps = [i / ranges for i in range(1, ranges)]
    found = times.agg(F.percentile_approx("_t", steps, 100 * ranges)).first()[0] if steps else None
    return sorted(set(found or []))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
    how: str = "inner",
    ranges: int = 32,
) -> DataFrame:
    """Backward, inclusive as-of join without tolerance.

    Each left row gets the right row with the latest ``right_on`` at or before
    its ``left_on`` (within the same ``by`` group).  Equal times match.  With
    ``how="inner"`` left rows that precede every right row are dropped; with
    ``"left"`` they keep NULL right columns.  A NULL time matches nothing.  Of
    several right rows of one time, any one is taken.

    Spark has no public as-of join and a bare range join plans as a nested
    loop, so this tags both sides, unions them and carries the last right row
    forward over one sort: right rows sort before left rows of the same time,
    which makes the match inclusive.

    Time is cut into ``ranges`` that hold about as many rows each, so that one
    large group is scanned by many tasks.  Each range of a group opens with the
    last right row before it.  Times are dates, timestamps or numbers.  Both
    inputs are read three times: materialize them first if they are costly.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported as-of join type: {how}")
    by = list(by)
    lcols = [c for c in left.columns if c not in by]
    rcols = [c for c in right.columns if c not in by]
    no_left, no_right = (F.lit(None).cast(r_struct_type(df, cols)) for df, cols in ((left, lcols), (right, rcols)))
    L = left.select(*by, F.col(left_on).alias("_t"), F.lit(1).alias("_side"), F.struct(*lcols).alias("_l"), no_right.alias("_r"))
    R = right.select(*by, F.col(right_on).alias("_t"), F.lit(0).alias("_side"), no_left.alias("_l"), F.struct(*rcols).alias("_r"))
    rows = L.unionByName(R.where(F.col("_t").isNotNull()))
    number = sum(((F.col("_t") >= F.lit(border)).cast("int") for border in _range_borders(rows.select("_t"), ranges)), F.lit(0))
    # Left rows without a time come before all ranges, where nothing can match them.
    rows = rows.withColumn("_range", F.when(F.col("_t").isNull(), -1).otherwise(number))

    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max_by("_r", F.when(F.col("_side") == 0, F.col("_t"))).alias("_r")
    opening = rows.groupBy(*by, "_range").agg(newest).withColumn("_r", F.last("_r", ignorenulls=True).over(earlier))
    opening = opening.where(F.col("_r").isNotNull()).withColumns(
        {"_t": F.lit(None).cast(rows.schema["_t"].dataType), "_side": F.lit(0), "_l": no_left}
    )
    w = Window.partitionBy(*by, "_range").orderBy(F.col("_t").asc_nulls_first(), "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.unionByName(opening).withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    if how == "inner":
        matched = matched.where(F.col("_m").isNotNull())
    return matched.select(*by, *[F.col(f"_l.{c}").alias(c) for c in lcols], *[F.col(f"_m.{c}").alias(c) for c in rcols])


def asof_index(points: DataFrame, time_col: str, until: Column, by: Sequence[str] = ()) -> DataFrame:
    """Daily as-of index of a set of dates: (``by``..., ``day``, ``time_col``).

    Maps every day from each group's first date through ``until`` to the group's
    latest date at or before it, so that an as-of lookup of any day is an
    equi-join on ``day`` (which the planner can broadcast or hash-partition)
    rather than a range join.  Its size is the number of days spanned per group:
    it grows with calendar time, never with the data behind the dates.
    """
    by = list(by)
    pts = points.select(*by, time_col).distinct()
    nxt = F.lead(time_col).over(Window.partitionBy(*by).orderBy(time_col))
    to = F.coalesce(F.date_sub(nxt, 1), until)
    spans = pts.select(*by, time_col, to.alias("_to")).where(F.col(time_col) <= F.col("_to"))
    return spans.select(*by, F.explode(F.sequence(F.col(time_col), F.col("_to"))).alias("day"), time_col)


def r_struct_type(df: DataFrame, cols: Sequence[str]):
    return df.select(F.struct(*[F.col(c) for c in cols]).alias("s")).schema["s"].dataType
