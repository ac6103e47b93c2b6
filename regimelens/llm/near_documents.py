"""Near-duplicate documents: a Jaccard join on word n-grams through a MinHash forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.similar_groups import similar_groups
from regimelens.llm.words import gram_codes, inside, mix, text_slices, word_codes

N = 5
THRESHOLD = 0.8
TREES = 16
DEEPEST = 12
RECALL = 0.999


def prefix_length(threshold: float, trees: int, deepest: int, recall: float) -> int:
    """Longest signature prefix at which pairs at the threshold still meet in some tree with the wanted probability."""
    length = deepest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _signer(n: int, trees: int, length: int):
    factors = np.random.default_rng(9).integers(1, 2**63, (trees, length)).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                codes, firsts = word_codes(texts)
                ok = inside(firsts, n)
                counts = np.concatenate(([0], np.cumsum(ok)))[np.minimum(firsts, len(ok))]
                grams = gram_codes(codes, n)[ok]
                filled = np.flatnonzero(counts[1:] > counts[:-1])
                keys = np.zeros((len(filled), trees), np.uint64)
                if len(filled):
                    for tree in range(trees):
                        for level in range(length):
                            lowest = np.minimum.reduceat(grams * factors[tree, level], counts[filled])
                            keys[:, tree] = mix(keys[:, tree] + lowest + np.uint64(tree + 1))
                sizes = np.zeros(len(texts), np.int64)
                sizes[filled] = trees
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        batch.column(2).slice(at, len(texts)),
                        pa.array(firsts[1:] - firsts[:-1]),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(keys.ravel().view(np.int64))
                        ),
                    ],
                    ["id", "copy", "n_words", "keys"],
                )

    return sign


def _jaccard(n: int, threshold: float):
    def similar(table: pa.Table) -> np.ndarray:
        count = table.num_rows
        sets = []
        for _, texts in text_slices(table["text"].combine_chunks()):
            codes, firsts = word_codes(texts)
            ok, grams = inside(firsts, n), gram_codes(codes, n)
            sets += [np.unique(grams[a:b][ok[a:b]]) for a, b in zip(firsts[:-1], firsts[1:])]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(count), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common, width = np.zeros((count, count)), 4096
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (first, first + width))
            block = np.zeros((count, width), np.float32)
            block[owner[a:b], column[a:b] - first] = 1
            common += block @ block.T
        either = sizes[:, None] + sizes[None, :] - common
        return (common > 0) & (common >= threshold * either - 1e-9)

    return similar


def near_documents(
    docs: DataFrame, n: int = N, threshold: float = THRESHOLD, trees: int = TREES, deepest: int = DEEPEST, recall: float = RECALL
) -> DataFrame:
    """Group documents whose sets of word ``n``-grams have a Jaccard similarity of ``threshold`` or more.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns for each row ``doc_id``, ``n_links`` (other documents linked
    with it directly), ``class_id`` (smallest doc_id reachable over links) and
    ``kept`` (whether it is that document).

    Exact copies count as linked and are compared once.  Signatures are sorted
    into ``trees`` prefix tries.  Documents meet where their signatures share a
    prefix; it starts at ``deepest`` values and is shortened until pairs at the
    threshold meet with probability ``recall``.  All that meet are then compared
    exactly on whole texts.  Texts of fewer than ``n`` words link with exact
    copies only; null texts, texts without words and rows without a doc_id link
    with nothing.  Rows that repeat a doc_id are one document with equal results.
    """
    schema = "id long, copy binary, n_words long, keys array<long>"
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("copy"))
    signed = texts.mapInArrow(_signer(n, trees, prefix_length(threshold, trees, deepest, recall)), schema)
    signed = signed.withColumn("copy", F.when((F.col("n_words") > 0) & F.col("id").isNotNull(), F.col("copy"))).checkpoint()
    first = signed.where("copy is not null").groupBy("copy").agg(
        F.min("id").alias("id"), F.count_distinct("id").alias("weight"), F.max("keys").alias("keys"), F.max("n_words").alias("n_words")
    )
    first = first.checkpoint()
    linked = similar_groups(
        first.select("id", "weight", (F.col("n_words") * 8).alias("size"), "keys"),
        docs.select(F.col("doc_id").alias("id"), "text"),
        _jaccard(n, threshold),
    )
    classes = first.select("copy", "id", "weight").join(linked, "id", "left").select(
        "copy",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("class_id"),
    )
    return (
        signed.select(F.col("id").alias("doc_id"), "copy")
        .join(classes, "copy", "left")
        .select(
            "doc_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        )
    )
