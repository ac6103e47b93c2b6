"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.similar_groups import similar_groups
from regimelens.llm.words import mix

THRESHOLD = 0.93
RECALL = 0.999
PROBES = 3


def vectors_of(column: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Usable vectors by their length: (row numbers used, {length: row numbers}).

    Null and zero vectors and those with a null or non-finite component are left out.
    """
    lists = column.cast(pa.large_list(pa.float64()))
    lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    found = {}
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        block = values[starts[rows][:, None] + np.arange(length)]
        ok = np.isfinite(block).all(axis=1) & (block != 0).any(axis=1)
        if ok.any():
            found[int(length)] = (rows[ok], block[ok])
    return found


def unit(block: np.ndarray) -> np.ndarray:
    block = block / np.abs(block).max(axis=1, keepdims=True)
    return block / np.sqrt((block * block).sum(axis=1, keepdims=True))


def hadamard(block: np.ndarray) -> np.ndarray:
    """Multiply each row, whose length is a power of two, by the Hadamard matrix."""
    width, step = block.shape[1], 1
    while step < width:
        parts = block.reshape(len(block), -1, 2, step)
        block = np.concatenate((parts[:, :, :1] + parts[:, :, 1:], parts[:, :, :1] - parts[:, :, 1:]), axis=2).reshape(len(block), width)
        step *= 2
    return block / math.sqrt(width)


def table_plan(rows: int, threshold: float, width: int, recall: float) -> tuple[int, int]:
    """Hashes in a table's key, and tables.

    Keys are long enough that ``rows`` unrelated vectors seldom share one, and
    tables are as many as pairs at the threshold need to meet with probability
    ``recall``; probing neighbouring buckets comes on top.
    """
    length = max(2, math.ceil(math.log(max(rows, 2) * 16) / math.log(2 * width)))
    squared = 2 - 2 * threshold
    same = math.exp(-squared / (4 - squared) * math.log(width)) * 0.8
    return length, math.ceil(math.log(1 - recall) / math.log(1 - same**length))


def _hasher(length: int, tables: int, probes: int):
    def keys_of(block: np.ndarray) -> np.ndarray:
        width = 1 << max(1, (block.shape[1] - 1).bit_length())
        padded = np.zeros((len(block), width))
        padded[:, : block.shape[1]] = block
        signs = np.random.default_rng(3).choice((-1.0, 1.0), (tables, length, 3, width))
        keys = np.zeros((len(block), tables, probes), np.uint64)
        every = np.arange(len(block))
        for table in range(tables):
            key = np.full(len(block), table * 4096 + block.shape[1], np.uint64)
            gaps, seconds, firsts = [], [], []
            for turn in range(length):
                x = padded
                for flip in signs[table, turn]:
                    x = hadamard(x * flip)
                order = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
                size = np.abs(x[every[:, None], order])
                order = np.where((size[:, 0] >= size[:, 1])[:, None], order, order[:, ::-1])
                corner = [order[:, i] * 2 + (x[every, order[:, i]] > 0) for i in (0, 1)]
                firsts.append(corner[0].astype(np.uint64))
                seconds.append(corner[1].astype(np.uint64))
                gaps.append(np.abs(size[:, 0] - size[:, 1]))
            cheapest = np.argsort(np.array(gaps), axis=0)
            for probe in range(probes):
                code = key
                for turn in range(length):
                    other = (cheapest[probe - 1] == turn) if probe else np.zeros(len(block), bool)
                    code = mix(code + np.where(other, seconds[turn], firsts[turn]) + np.uint64(1))
                keys[:, table, probe] = code
        return keys.reshape(len(block), -1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in vectors_of(batch.column(2)).values():
                labels = batch.column(1).cast(pa.int64()).take(pa.array(rows)).to_numpy()
                keys = mix(keys_of(unit(block)) ^ mix(labels.astype(np.uint64))[:, None]).view(np.int64)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(np.full(len(rows), block.shape[1] * 8)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    ],
                    ["id", "size", "keys"],
                )

    return sign


def _cosine(threshold: float):
    def similar(table: pa.Table) -> np.ndarray:
        linked = np.zeros((table.num_rows,) * 2, bool)
        for rows, block in vectors_of(table["embedding"].combine_chunks()).values():
            block = unit(block)
            linked[np.ix_(rows, rows)] = block @ block.T >= threshold
        labels = table["label"].to_numpy()
        return linked & (labels[:, None] == labels[None, :])

    return similar


def near_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, probes: int = PROBES, width: int = 64
) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id`` (bigint), ``label`` (integer) and ``embedding``
    (array of numbers, about ``width`` long); other columns are ignored.
    Returns for each row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable) and ``kept``.

    A vector goes to one bucket of each hash table, and to the buckets that it
    missed most narrowly, ``probes`` in all.  Vectors that meet are compared in
    double precision.  Null labels, null or zero vectors, and vectors with a
    null or non-finite component link with nothing; neither do vectors of
    different lengths.  Rows that repeat a vec_id are one vector with equal results;
    rows without one link with nothing.
    """
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").select("vec_id", "label", "embedding")
    length, tables = table_plan(usable.count(), threshold, width, recall)
    signed = usable.mapInArrow(_hasher(length, tables, min(probes, length + 1)), "id long, size long, keys array<long>")
    signed = signed.dropDuplicates(["id"]).withColumn("weight", F.lit(1).cast("long")).checkpoint()
    features = usable.select(F.col("vec_id").alias("id"), "label", "embedding")
    linked = similar_groups(signed, features, _cosine(threshold))
    return vectors.select("vec_id").join(linked.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
