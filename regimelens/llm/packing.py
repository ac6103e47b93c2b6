"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
OVERHEAD = 16
#: Sequence length at which attention costs as much as all else, about six times a model's width.
ATTENTION = 24_576
SHARD_PIECES = 50_000


def bin_cost(capacity: int, overhead: int = OVERHEAD, attention: int = ATTENTION) -> float:
    """Cost of training on one sequence, in words: its length, a fixed part, and attention, which grows with the square."""
    return capacity + overhead + capacity**2 / attention


def best_fit(
    lengths: Sequence[int], capacities: Sequence[int], overhead: int = OVERHEAD, attention: int = ATTENTION
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces, given longest first: the bin and offset of each piece, and the capacity of each bin.

    A piece goes into the open bin that it fills best.  If none has room, a bin
    opens in the size that costs least for each word it will hold.  For that, each
    size is filled on trial with the longest remaining pieces that fit.  At the
    end each bin shrinks to the smallest capacity that holds its contents.
    """
    capacities = sorted(capacities)
    shrunk = lambda used: capacities[bisect_left(capacities, used)]
    falling = [-n for n in lengths]

    def filled(at: int, capacity: int) -> int:
        room = capacity - lengths[at]
        while room and (at := bisect_left(falling, -room, at + 1)) < len(lengths):
            room -= lengths[at]
        return capacity - room

    room: list[tuple[int, int]] = []
    opened: list[int] = []
    used: list[int] = []
    bins, offsets = [], []
    for piece, length in enumerate(lengths):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            _, bin_id = room.pop(at)
        else:
            trials = [(filled(piece, c), c) for c in capacities if c >= length]
            bin_id = len(opened)
            opened.append(min(trials, key=lambda t: (bin_cost(shrunk(t[0]), overhead, attention) / t[0], t[1]))[1])
            used.append(0)
        bins.append(bin_id)
        offsets.append(used[bin_id])
        used[bin_id] += length
        if used[bin_id] < opened[bin_id]:
            insort(room, (opened[bin_id] - used[bin_id], bin_id))
    return bins, offsets, [shrunk(u) for u in used]


def pack_documents(
    docs: DataFrame, size: str = "n_words", capacities: Sequence[int] = CAPACITIES, overhead: int = OVERHEAD,
    attention: int = ATTENTION, shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign documents to sequences whose lengths come from ``capacities``.

    ``docs`` has ``doc_id`` and the column ``size`` with each document's length;
    other columns are ignored.  Returns the plan, one row for each piece:
    ``doc_id``, ``start`` and ``length`` (the part of the document), ``sequence_id``,
    ``capacity`` (length of the sequence) and ``offset`` (place in it).  The
    pieces of a document cover it once.

    A document longer than the largest capacity is cut into pieces of that
    length and a rest.  Pieces are dealt at random to shards of about
    ``shard_pieces``, and each shard is packed by :func:`best_fit`, where
    a sequence costs what :func:`bin_cost` says.  A document
    with null or zero length gets one row of length 0 without a sequence.
    Repeated rows are packed once each.
    """
    largest = max(capacities)
    lengths = docs.select("doc_id", F.coalesce(F.col(size), F.lit(0)).cast("long").alias("total")).checkpoint()
    pieces = lengths.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(largest)))
    )
    pieces = pieces.withColumn("length", F.least(F.col("total") - F.col("start"), F.lit(largest))).drop("total")
    count = lengths.agg(F.sum(F.ceil(F.col("total") / largest))).first()[0] or 0
    shards = int(count) // shard_pieces + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")])
        bins, offsets, sizes = best_fit(table["length"].to_pylist(), capacities, overhead, attention)
        sequence = np.array(bins, np.int64) * shards + table["shard"][0].as_py()
        return pa.table(
            {
                "doc_id": table["doc_id"], "start": table["start"], "length": table["length"], "sequence_id": sequence,
                "capacity": np.array(sizes, np.int64)[bins], "offset": np.array(offsets, np.int64),
            }
        )

    schema = "doc_id long, start long, length long, sequence_id long, capacity long, offset long"
    shard = F.pmod(F.xxhash64("row", "start"), F.lit(shards))
    packed = pieces.where("length > 0").withColumn("shard", shard).groupBy("shard").applyInArrow(pack, schema)
    nothing = F.lit(None).cast("long")
    empty = lengths.where("total <= 0").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"),
        nothing.alias("sequence_id"), nothing.alias("capacity"), nothing.alias("offset"),
    )
    return packed.unionByName(empty)
