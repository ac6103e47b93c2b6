"""Screen a universe on its newest fundamentals into four valuation/leverage profiles.

A security is split at the universe's median forward P/E and median
debt/EBITDA, with strict ``>`` meaning high (a value equal to the median is
low).  The P/E median uses positive values only; the debt median every non-NULL
value, negatives included.  A security missing either value is
``Unclassified`` but still feeds the median it has a value for.

"Newest" is the newest date of the whole metrics table, taken before any
universe filter: a security whose latest snapshot is older drops out.

Every function takes ``by`` so one job screens many universes (indexes,
watchlists) at once; with ``by=()`` the input is one universe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.functions import display
from regimelens.functions.display import iso_date
from regimelens.functions.labels import COHORT_LABELS, CODES, PROFILE_LABELS, UNCLASSIFIED, index_display, label_of
from regimelens.functions.numbers import nan_to_null
from regimelens.operators.stats import DEBT_DEFAULT, PE_DEFAULT, attach, screen_thresholds
from regimelens.plans.macro import current_regime
from regimelens.sources.tables import METRIC_COLUMNS, conform_stocks

TOP_K = 5


def clean_metrics(metrics: DataFrame) -> DataFrame:
    """Stored fundamentals with NaN read as NULL."""
    return metrics.withColumns({c: nan_to_null(c) for c in METRIC_COLUMNS})


def newest_snapshot(metrics: DataFrame) -> DataFrame:
    """Metrics rows on the newest date of the whole table (an uncorrelated scalar subquery)."""
    newest = metrics.agg(F.max("date")).scalar()
    return clean_metrics(metrics.where(F.col("date") == newest))


def known_snapshots(metrics: DataFrame, members: DataFrame, days: DataFrame) -> DataFrame:
    """Fundamentals known on given days: each symbol's newest row at or before the day.

    ``members`` has (market_index, symbol) and ``days`` (market_index,
    entry_date).  Returns one row per index, day and symbol with such a row.  A
    metrics row holds until the symbol's next one, so each row is copied to the
    days of that span; the days of an index are one short list, which grows with
    time only.
    """
    after = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    # A fixed number of partitions: metrics are small, but each row gives one for every day of its span.
    tasks = int(metrics.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = clean_metrics(metrics).repartition(tasks, "symbol").withColumn("_next", after).join(members.select("market_index", "symbol").distinct(), "symbol")
    days = days.groupBy("market_index").agg(F.collect_set("entry_date").alias("_days"))
    held = F.filter("_days", lambda day: (day >= F.col("date")) & (F.col("_next").isNull() | (day < F.col("_next"))))
    # One row per index.
    return rows.join(F.broadcast(days), "market_index").select("market_index", F.explode(held).alias("entry_date"), "symbol", *METRIC_COLUMNS)


def latest_snapshot(stocks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Newest snapshot joined to security metadata (inner join on the exact symbol)."""
    snap = newest_snapshot(metrics)
    return snap.join(conform_stocks(stocks), "symbol").select(
        "symbol", "date", "name", "sector", "industry", "market_index", *METRIC_COLUMNS
    )


def profile_code(pe: Column, debt: Column, pe_median: Column, debt_median: Column) -> Column:
    """Q1 high P/E low debt, Q2 high/high, Q3 low/high, Q4 low/low; NULL when unclassifiable."""
    high_pe = pe > pe_median
    high_debt = debt > debt_median
    return F.when(pe.isNull() | debt.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(high_pe, F.when(high_debt, F.lit("Q2")).otherwise(F.lit("Q1"))).otherwise(
            F.when(high_debt, F.lit("Q3")).otherwise(F.lit("Q4"))
        )
    )


def profile_label(code: Column) -> Column:
    return F.coalesce(label_of(code, PROFILE_LABELS), F.lit(UNCLASSIFIED))


def classify(rows: DataFrame, by: Sequence[str] = (), few_groups: bool = False) -> DataFrame:
    """Adds ``pe_median``, ``debt_median``, ``code`` (Q1..Q4 or NULL) and ``profile``.

    ``rows`` are the snapshot rows of one universe per ``by`` group.  The medians
    are exact (they decide which side of the split a stock falls on) and are
    found without gathering a universe's values in one task, so a universe
    holding most of the securities does not overload a single executor.  With
    ``few_groups``, when the groups grow with calendar time at most, the rows stay
    where they are and only the medians move.
    """
    thresholds = screen_thresholds(rows, by, few_groups=few_groups).select(*by, "pe_median", "debt_median")
    t = attach(rows, thresholds, by, few_groups)
    code = profile_code(F.col("forward_pe"), F.col("debt_to_ebitda"), F.col("pe_median"), F.col("debt_median"))
    return t.withColumn("code", code).withColumn("profile", profile_label(F.col("code")))


SCREEN_COLUMNS = (
    "symbol",
    "name",
    "sector",
    "industry",
    "revenue_growth",
    "earnings_growth",
    "forward_pe",
    "debt_to_ebitda",
    "market_cap",
    "profile",
)


def index_snapshot(stocks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Newest snapshot rows with their security's index (NULL index reads ``sp500``)."""
    return latest_snapshot(stocks, metrics)


def screen_index(stocks: DataFrame, metrics: DataFrame, index: str) -> DataFrame:
    """Screen of one index universe: one row per member with a newest snapshot."""
    rows = index_snapshot(stocks, metrics).where(F.col("market_index") == F.lit(index))
    return classify(rows)


def screen_all_indexes(stocks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every index universe screened against its own medians in one job."""
    return classify(index_snapshot(stocks, metrics), ("market_index",))


def screen_universe(metrics: DataFrame, universe: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Screen explicit universes: ``universe`` has (``by``..., symbol).

    Symbols need not exist in the security dimension; the metrics snapshot alone
    decides.  A symbol repeated within a group counts once.
    """
    members = universe.select(*by, "symbol").distinct()
    rows = newest_snapshot(metrics).join(members, "symbol")
    return classify(rows, by)


def thresholds_per_index(stocks: DataFrame, metrics: DataFrame, approximate: bool = False) -> DataFrame:
    """Split points of every index that has a stored security, defaults for empty snapshots."""
    snap = index_snapshot(stocks, metrics)
    t = screen_thresholds(snap, ("market_index",), approximate=approximate)
    indexes = conform_stocks(stocks).select("market_index").distinct()

    return indexes.join(t, "market_index", "left").select(
        "market_index",
        F.coalesce("pe_median", F.lit(PE_DEFAULT)).alias("pe_median"),
        F.coalesce("debt_median", F.lit(DEBT_DEFAULT)).alias("debt_median"),
        F.coalesce("pe_count", F.lit(0).cast("bigint")).alias("pe_count"),
        F.coalesce("debt_count", F.lit(0).cast("bigint")).alias("debt_count"),
    )


def rank_score(code: Column) -> Column:
    """Each profile's ranking metric, oriented so that larger is better.

    Q1 and Q3 rank by revenue growth, Q2 by earnings growth, Q4 by the lowest
    forward P/E (negated here).
    """
    return (
        F.when(code == "Q2", F.col("earnings_growth"))
        .when(code == "Q4", -F.col("forward_pe"))
        .otherwise(F.col("revenue_growth"))
    )


def top_candidates(screen: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """The k leading securities of each profile; ties by symbol.

    Missing metrics sort last but may still fill the list.  Q4 first drops
    non-positive P/E.  ``row_number <= k`` plans as a per-partition group limit
    before the shuffle, so only k rows per profile and partition move.
    """
    ranked = screen.where(F.col("code").isNotNull()).where(
        (F.col("code") != "Q4") | (F.col("forward_pe") > 0)
    )
    w = Window.partitionBy(*by, "profile").orderBy(rank_score(F.col("code")).desc_nulls_last(), F.col("symbol"))
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        *by,
        "profile",
        "rank",
        "symbol",
        "name",
        "sector",
        "market_cap",
        "forward_pe",
        "debt_to_ebitda",
        "revenue_growth",
        "earnings_growth",
    )


def sector_profile_matrix(screen: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts per sector and profile, all five profiles as columns (zero when none).

    Sectors compare exactly as stored; NULL sectors are left out.
    """
    cols = {f"q{i}": PROFILE_LABELS[f"Q{i}"] for i in range(1, 5)}
    cols["unclassified"] = UNCLASSIFIED
    return screen.where(F.col("sector").isNotNull()).groupBy(*by, "sector").agg(
        *[F.count_if(F.col("profile") == F.lit(v)).alias(k) for k, v in cols.items()]
    )


def profile_cohorts(screen: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Members and size of the four cohorts, empty ones included.

    ``groups`` lists the ``by`` groups to report (defaults to those in
    ``screen``).  Member lists are sorted; a cohort holds at most one universe's
    securities.
    """
    members = screen.where(F.col("code").isNotNull()).groupBy(*by, "code").agg(
        F.count("*").alias("members"), F.sort_array(F.collect_list("symbol")).alias("symbols")
    )
    four = F.explode(F.array(*[F.struct(F.lit(c).alias("code"), F.lit(COHORT_LABELS[c]).alias("cohort")) for c in CODES]))
    if by:
        if groups is None:
            groups = screen.select(*by).distinct()
        labels = groups.select(*by, four.alias("_l"))
    else:
        labels = screen.sparkSession.range(1).select(four.alias("_l"))
    labels = labels.select(*by, "_l.code", "_l.cohort")
    out = labels.join(members, [*by, "code"], "left")
    return out.select(
        *by,
        "cohort",
        F.coalesce("members", F.lit(0).cast("bigint")).alias("members"),
        F.coalesce("symbols", F.array().cast("array<string>")).alias("symbols"),
    )


def screen_display(screen: DataFrame) -> DataFrame:
    """Report-ready text for market value, ratios and growth (``N/A`` when missing)."""
    return screen.select(
        "symbol",
        "profile",
        display.money_billions(F.col("market_cap")).alias("cap_text"),
        display.ratio1(F.col("forward_pe")).alias("pe_text"),
        display.ratio2(F.col("debt_to_ebitda")).alias("debt_text"),
        display.growth_percent(F.col("revenue_growth")).alias("revenue_text"),
        display.growth_percent(F.col("earnings_growth")).alias("earnings_text"),
    )


def limit_universe(universe: DataFrame, n: int, order_by: str = "symbol") -> DataFrame:
    """First n symbols of a universe (by symbol); 0 or None keeps all."""
    if not n:
        return universe
    return universe.orderBy(order_by).limit(n)


def screen_report(screen: DataFrame, regimes: DataFrame, k: int = TOP_K) -> dict[str, DataFrame]:
    """The report tables of one screened universe, each a DataFrame.

    * ``current_regime``: newest regime with its recommended profile and stance;
    * ``thresholds``: the universe's median forward P/E and debt/EBITDA;
    * ``sector_matrix``: screened stocks per sector and profile;
    * ``top_candidates``: the k leading stocks of each profile.
    """
    return {
        "current_regime": current_regime(regimes),
        "thresholds": screen_thresholds(screen),
        "sector_matrix": sector_profile_matrix(screen),
        "top_candidates": top_candidates(screen, k),
    }


def report_header(screen: DataFrame, regimes: DataFrame, index: str) -> DataFrame:
    """The screener report's header as text: universe display name, stocks screened,
    newest macro observation (rate ``x.xx%``, balance sheet ``$x.xxx Trillion``),
    regime with its recommended profile and stance, and the two split points
    (``x.xx``).  One row; none when the regime table is empty."""
    thresholds = screen_thresholds(screen)
    newest = current_regime(regimes)
    return newest.select(
        index_display(F.lit(index)).alias("universe"),
        screen.agg(F.count("symbol")).scalar().alias("stocks_screened"),
        iso_date(F.col("date")).alias("observation_date"),
        display.percent2(F.col("fedfunds")).alias("rate_text"),
        display.fmt(F.col("walcl_trillions"), "%.3f", "$", " Trillion").alias("balance_text"),
        "regime",
        "target_profile",
        "stance",
        display.fmt(thresholds.select("pe_median").scalar(), "%.2f").alias("pe_median_text"),
        display.fmt(thresholds.select("debt_median").scalar(), "%.2f").alias("debt_median_text"),
    )
