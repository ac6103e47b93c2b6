"""Exact links among rows that share hash keys, without writing out pairs.

Near-duplicate searches hash each row to a few keys and compare the rows that
share one.  A key held by a third of all rows would give a number of pairs that
grows with its square.  Here the rows of a key are first tied to its smallest
row, the ties form candidate groups, and each group is compared in tiles of
bounded size.  A tile returns one line for each linked row: how many rows it
links with, and the smallest row of its group within the tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.components import connected_components

TILE_ROWS = 256
TILE_BYTES = 4 << 20


def local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over a symmetric matrix of links."""
    roots = ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        near = np.minimum(roots, np.where(linked, roots[None, :], top).min(axis=1))
        if (near == roots).all():
            return roots
        roots = near


def similar_groups(
    rows: DataFrame, features: DataFrame, similar: Callable[[pa.Table], np.ndarray],
    tile_rows: int = TILE_ROWS, tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Links and components of the rows that share a key and are similar.

    ``rows`` has one row for each ``id`` (bigint) with its ``weight`` (how many
    documents it stands for), ``size`` in bytes and ``keys`` (array of bigint).
    ``features`` has ``id`` and whatever ``similar`` needs; ``similar`` turns a
    table of them into a square matrix of booleans.  Returns ``id``, ``links``
    (total weight of the other rows linked) and ``component`` for linked rows.
    """
    members = rows.select("id", F.explode("keys").alias("key"))
    heads = members.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    ties = members.join(heads, "key").select(F.col("id").alias("a"), F.col("head").alias("b"))
    groups = connected_components(ties).withColumnRenamed("node", "id")
    placed = groups.join(rows.select("id", "weight", "size"), "id")
    tiles = placed.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / tile_rows, F.sum("size") / tile_bytes, F.lit(1))).alias("tiles")
    )
    placed = placed.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    sent = features.join(placed.drop("size"), "id").withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
    sent = sent.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("tiles", "other")

    def compare(table: pa.Table) -> pa.Table:
        ids, once = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(once)
        linked = similar(table)
        np.fill_diagonal(linked, False)
        if table["low"][0] != table["high"][0]:
            tile = table["tile"].to_numpy()
            linked &= tile[:, None] != tile[None, :]
        links = linked @ table["weight"].to_numpy()
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": local_roots(linked, ids)[found]})

    found = sent.groupBy("component", "low", "high").applyInArrow(compare, "id long, links long, root long").checkpoint()
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return found.groupBy("id").agg(F.sum("links").alias("links")).join(joined.withColumnRenamed("node", "id"), "id")
