"""Schemas of the stored and raw tables, and a scanner that selects columns.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Loading through
:func:`load_table` keeps Catalyst's column pruning and filter pushdown: callers
select and filter on the returned DataFrame and only those columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default index of security rows stored before the index column existed.
DEFAULT_INDEX = "sp500"

STOCKS_SCHEMA = "symbol string, name string, sector string, industry string, market_index string"
METRICS_SCHEMA = (
    "symbol string, date date, revenue_growth double, earnings_growth double, "
    "forward_pe double, debt_to_ebitda double, market_cap double"
)
MACRO_SCHEMA = "date date, walcl double, fedfunds double, regime string"
PRICES_SCHEMA = "symbol string, date date, close double"

METRIC_COLUMNS = ("revenue_growth", "earnings_growth", "forward_pe", "debt_to_ebitda", "market_cap")

TABLES = (
    "stocks",
    "index_pages",
    "macro_series",
    "stock_metrics",
    "fundamentals_payloads",
    "price_batches",
    "price_bars",
    "watchlists",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, optionally selecting columns up front."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def conform_stocks(stocks: DataFrame) -> DataFrame:
    """Bring security rows of any schema version to the current schema.

    Rows stored before ``market_index`` existed read as ``sp500``; a table
    without the column at all gets it with that default.
    """
    if "market_index" not in stocks.columns:
        stocks = stocks.withColumn("market_index", F.lit(None).cast("string"))
    return stocks.select(
        "symbol",
        "name",
        "sector",
        "industry",
        F.coalesce(F.col("market_index"), F.lit(DEFAULT_INDEX)).alias("market_index"),
    )
