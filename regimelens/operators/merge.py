"""Keyed table maintenance on immutable DataFrames.

Plain Parquet has no ``MERGE``; these return the merged table as a new
DataFrame, which the caller writes to a new location (never over its own input).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (last write wins).

    Uses ``max_by`` in an aggregate, so partial aggregation combines a hot key on
    the map side instead of sorting all its rows in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order_col).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows of keys present in ``updates`` (NULLs included); add the rest.

    ``updates`` must already be unique on ``keys`` (see :func:`latest_per_key`).
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add only rows whose key is new; existing rows win and stay as stored."""
    keys = list(keys)
    new = rows.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def replace_history(target: DataFrame, rows: DataFrame, requested: DataFrame, key: str = "symbol") -> DataFrame:
    """Delete every stored row of the requested keys, then insert ``rows``."""
    kept = target.join(requested.select(key).distinct(), key, "left_anti")
    return kept.unionByName(rows.select(*target.columns))
