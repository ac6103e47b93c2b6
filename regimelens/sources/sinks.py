"""Writers for results: per-universe CSV screens, quarantines and stored tables.

A screen is written as CSV with a header, one output per universe: exporting a
universe supersedes only that universe's earlier export and leaves every other
universe in place (see :class:`regimelens.sources.store.CsvExports`).  Stored
tables and quarantines are committed versions that never overwrite earlier
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.sources.store import CsvExports, VersionedTable

SCREEN_CSV_SCHEMA = (
    "symbol string, name string, sector string, industry string, revenue_growth double, "
    "earnings_growth double, forward_pe double, debt_to_ebitda double, market_cap double, profile string, "
    "universe string"
)


def screen_exports(spark: SparkSession, path: str) -> CsvExports:
    return CsvExports(spark, path, SCREEN_CSV_SCHEMA)


def write_screen_csv(screen: DataFrame, path: str, universe: str) -> str:
    """Write one universe's screen (its columns plus ``universe``) as CSV; returns the folder."""
    rows = screen.withColumn("universe", F.lit(universe))
    return screen_exports(screen.sparkSession, path).write(rows, universe)


def read_screen_csv(spark: SparkSession, path: str, universe: str) -> DataFrame:
    """The newest export of one universe, columns in the order (universe, screen columns...)."""
    df = screen_exports(spark, path).read(universe)
    return df.select("universe", *[c for c in df.columns if c != "universe"])


def write_table(df: DataFrame, path: str) -> int:
    """Commit ``df`` as the next version of the stored table at ``path``; returns the version."""
    return VersionedTable(df.sparkSession, path).write(df)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a stored table, or None when nothing is stored."""
    return VersionedTable(spark, path).read()
