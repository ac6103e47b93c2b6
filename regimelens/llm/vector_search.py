"""Approximate nearest neighbours: inverted lists scanned in column blocks with early abandoning."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.llm.near_vectors import vectors_of

SAMPLE = 20_000
MOST_LISTS = 4096
RECALL = 0.97
TRIALS = 200
COLUMNS = 16
CAUTION = 2.1
CELL_VECTORS = 20_000
CELL_QUERIES = 2_000


@dataclass
class ListIndex:
    """Centres of the inverted lists, the rotation that vectors are scanned under, and the share of all vectors to visit."""

    centres: np.ndarray
    rotation: np.ndarray
    probed: float = 1.0

    def nearest_lists(self, block: np.ndarray) -> np.ndarray:
        """Lists in order of distance from each vector."""
        far = (self.centres**2).sum(axis=1)[None, :] - 2 * block @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")


def share_to_visit(index: ListIndex, points: np.ndarray, k: int, recall: float, trials: int = TRIALS) -> float:
    """Share of the points that must be visited, nearest lists first, to meet ``recall`` of the ``k`` nearest of some of them."""
    order = index.nearest_lists(points)
    sizes = np.bincount(order[:, 0], minlength=len(index.centres))
    needed = []
    for i in range(0, len(points), max(1, len(points) // trials)):
        far = ((points - points[i]) ** 2).sum(axis=1)
        far[i] = np.inf
        near = np.argpartition(far, min(k, len(far) - 1))[:k]
        reached = np.empty(len(index.centres))
        reached[order[i]] = (np.cumsum(sizes[order[i]]) - sizes[order[i]]) / len(points)
        needed.append(reached[order[near, 0]])
    return float(np.quantile(np.concatenate(needed), recall)) + 1e-9


def fit_lists(vectors: DataFrame, k: int, recall: float = RECALL, sample: int = SAMPLE) -> ListIndex | None:
    """Centres by k-means on about ``sample`` vectors, chosen by a hash of vec_id; their number grows with the square root of all.

    The same vectors show what share must be visited for the wanted recall.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return None
    rows, width = lengths["count"], lengths["width"]
    share = min(1.0, sample / rows)
    drawn = vectors.where((F.size("embedding") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(10**9)) < share * 10**9))
    table = pa.array([r.embedding for r in drawn.select("vec_id", "embedding").orderBy("vec_id").collect()], pa.list_(pa.float64()))
    blocks = vectors_of(table)
    if width not in blocks:
        return None if not blocks else ListIndex(np.zeros((1, width)), np.eye(width))
    points = blocks[width][1]
    rng = np.random.default_rng(8)
    lists = max(1, min(MOST_LISTS, len(points) // 8, round(math.sqrt(rows) / 4)))
    centres = points[rng.permutation(len(points))[:lists]]
    for _ in range(12):
        own = ListIndex(centres, np.eye(0)).nearest_lists(points)[:, 0]
        sums, counts = np.zeros_like(centres), np.bincount(own, minlength=lists)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    index = ListIndex(centres, np.linalg.qr(rng.standard_normal((width, width)))[0])
    index.probed = share_to_visit(index, points, k, recall)
    return index


def scan(query: np.ndarray, points: np.ndarray, k: int, columns: int = COLUMNS, caution: float = CAUTION) -> np.ndarray:
    """Rows of ``points`` that may be among the ``k`` nearest to ``query``; both are rotated.

    The first rows set the distance to beat.  The others are measured a block of
    columns at a time.  After each block a row is dropped if its partial distance,
    scaled up to all columns, exceeds that distance by more than chance explains.
    """
    width = len(query)
    seeds = min(len(points), 4 * k)
    near = ((points[:seeds] - query) ** 2).sum(axis=1)
    if len(points) <= seeds:
        return np.arange(seeds)
    beat = np.partition(near, k - 1)[k - 1]
    rows, partial = np.arange(seeds, len(points)), np.zeros(len(points) - seeds)
    for first in range(0, width, columns):
        last = min(first + columns, width)
        partial = partial + ((points[rows, first:last] - query[first:last]) ** 2).sum(axis=1)
        slack = (1 + caution / math.sqrt(last)) ** 2 if last < width else 1 + 1e-9
        stays = partial <= beat * slack * last / width
        rows, partial = rows[stays], partial[stays]
    return np.concatenate((np.arange(seeds), rows))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL, sample: int = SAMPLE,
    cell_vectors: int = CELL_VECTORS, cell_queries: int = CELL_QUERIES,
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by Euclidean distance in double precision.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding``; ``is_query`` marks the
    queries among them.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the distance; ties go to the smaller vec_id.

    Each query visits the lists nearest to it, as many as trial searches on a
    sample needed for ``recall``, and until they hold a few times ``k`` vectors.  Lists are cut into cells of about
    ``cell_vectors``, and their queries into runs of about ``cell_queries``, so
    that a list with most of the vectors is scanned by many tasks.  Null and zero
    vectors, those with a null or non-finite component, and those of another
    length than most take no part; neither do rows without a vec_id.  Rows that repeat a vec_id count once.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    vectors = vectors.where("vec_id is not null and embedding is not null")
    index = fit_lists(vectors, k, recall, sample)
    if index is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = index.centres.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, block = vectors_of(batch.column(1)).get(width, (np.empty(0, np.int64), np.empty((0, width))))
            if len(rows):
                lists = index.nearest_lists(block)[:, 0]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in batch.columns), pa.array(lists)], [*batch.schema.names, "list"])

    placed = vectors.mapInArrow(assign, "vec_id long, embedding array<double>, asks boolean, list long").dropDuplicates(["vec_id"]).checkpoint()
    filled = {r[0]: (r[1], r[2]) for r in placed.groupBy("list").agg(F.count("*"), F.count_if("asks")).collect()}
    counts = np.array([filled.get(i, (0, 0))[0] for i in range(len(index.centres))])
    asking = sum(n for _, n in filled.values())
    enough = max(index.probed * counts.sum(), 4 * k)
    cuts = np.ceil(counts / cell_vectors).astype(int)
    runs = int(asking // cell_queries) + 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = vectors_of(batch.column(1))[width][1]
            order = index.nearest_lists(block)
            before = np.cumsum(counts[order], axis=1) - counts[order]
            rows, at = np.nonzero((before < enough) & (counts[order] > 0))
            lists = order[rows, at]
            times = cuts[lists]
            rows, lists = np.repeat(rows, times), np.repeat(lists, times)
            cell = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(lists), pa.array(cell)],
                ["query_id", "embedding", "list", "cell"],
            )

    queries = placed.where("asks").select("vec_id", "embedding").mapInArrow(
        visit, "query_id long, embedding array<double>, list long, cell long"
    ).withColumn("run", F.pmod(F.xxhash64("query_id"), F.lit(runs)))
    pieces = F.element_at(F.array(*map(F.lit, np.maximum(cuts, 1).tolist())), (F.col("list") + 1).cast("int"))
    cells = placed.select("vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id", F.lit(1)), pieces.cast("long")).alias("cell"))
    cells = cells.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(runs - 1).cast("long"))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            held = held.sort_by("vec_id")
            ids = held["vec_id"].to_numpy()
            points = vectors_of(held["embedding"].combine_chunks())[width][1]
            turned = points @ index.rotation
            questions = vectors_of(asked["embedding"].combine_chunks())[width][1]
            for query_id, query, rotated in zip(asked["query_id"].to_numpy(), questions, questions @ index.rotation):
                rows = scan(rotated, turned, k + 1)
                rows = rows[ids[rows] != query_id]
                exact = np.sqrt(((points[rows] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], exact))[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[rows[best]])
                found["score"].append(exact[best])
        return pa.table({name: np.concatenate(v) if v else np.empty(0) for name, v in found.items()}).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        )

    keys = ("list", "cell", "run")
    near = queries.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
