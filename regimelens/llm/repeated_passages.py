"""Substring deduplication: relative Lempel-Ziv parsing against reference blocks.

The reference is the corpus itself, cut into blocks by content: a window of
``window`` words belongs to the block named by the smallest hash among the word
4-grams in it.  Equal windows therefore always lie in one block, and consecutive
windows mostly do.  Each block is indexed by window, with the first document and
position that hold it.  Every document's stretches in the block are factored
against that index: a factor runs on for as long as the text it follows agrees,
and at its boundary the next window is looked up anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.words import gram_codes, inside, text_slices, word_codes

WINDOW = 13
ANCHOR = 4
BLOCK_BYTES = 8 << 20

_FACTORS = "doc_id long, start long, n_words long, ref_doc long, ref_start long"
_NAMES = ["doc_id", "start", "n_words", "ref_doc", "ref_start"]


def _first_places(codes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each window, the row of the smallest (document, position) with the same code."""
    first, order = np.arange(len(codes)), np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    if len(order):
        order = order[np.lexsort((starts[order], docs[order], codes[order]))]
        new = np.concatenate(([True], codes[order[1:]] != codes[order[:-1]]))
        first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def factors(codes: np.ndarray, docs: np.ndarray, starts: np.ndarray, window: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Factors of windows that a document with a smaller id also has, and which windows they cover.

    Windows come in order of position within each stretch.  A factor begins at
    the first place that its window has, and follows that text for as long as
    both agree.  Only then the next window is looked up anew.
    """
    if not len(codes):
        return [np.empty(0, np.int64)] * 5, np.zeros(0, bool)
    first = _first_places(codes, docs, starts)
    copied = docs[first] < docs
    # Whether a window follows the one before it in the same text.
    follows = np.concatenate(([False], (docs[1:] == docs[:-1]) & (starts[1:] == starts[:-1] + 1)))
    goes_on = follows & copied & np.concatenate(([False], copied[:-1] & (first[1:] == first[:-1] + 1))) & follows[first]
    begins = np.flatnonzero(copied & ~goes_on)
    ends = np.flatnonzero(copied & ~np.concatenate((goes_on[1:], [False]))) + 1

    # Where the first places jump although the copied passage goes on, the text followed so far may go on as well.
    jumps = np.flatnonzero(follows[begins] & copied[begins - 1])
    if len(jumps):
        found, reached = [], 0
        jumping = np.zeros(len(begins) + 1, bool)
        jumping[jumps] = True
        for begin, end, jump in zip(begins.tolist(), ends.tolist(), jumping[1:].tolist()):
            begin = max(begin, reached)
            if begin < end:
                reached = end + _agreeing(codes, follows, end, int(first[begin]) + end - begin) if jump else end
                found.append((begin, reached))
        begins, ends = np.array(found).T
    return [docs[begins], starts[begins], ends - begins + window - 1, docs[first[begins]], starts[first[begins]]], copied


def _agreeing(codes: np.ndarray, follows: np.ndarray, a: int, b: int) -> int:
    """How many windows from ``a`` and from ``b`` on are equal and follow each other in their texts."""
    total, step = 0, 32
    while size := min(step, len(codes) - max(a, b)):
        same = follows[a : a + size] & follows[b : b + size] & (codes[a : a + size] == codes[b : b + size])
        if not same.all():
            return total + int(same.argmin())
        total, a, b, step = total + size, a + size, b + size, 2 * step
    return total


def _router(window: int, blocks: int):
    anchor = min(ANCHOR, window)
    span = window - anchor + 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, texts in text_slices(batch.column(1)):
                words, offsets = word_codes(texts)
                codes = gram_codes(words, window)
                if not len(codes):
                    continue
                anchors, reach = gram_codes(words, anchor), 1
                while reach < span:
                    step = min(reach, span - reach)
                    anchors, reach = np.minimum(anchors[:-step], anchors[step:]), reach + step
                ok = inside(offsets, window)
                row = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(codes)][ok]
                codes, block = codes[ok], (anchors[ok] % np.uint64(blocks)).astype(np.int32)
                docs, starts = ids[at + row], np.flatnonzero(ok) - offsets[row]
                # A window that repeats within these rows goes to its block once.
                found, copied = factors(codes, docs, starts, window)
                keep = np.flatnonzero(~copied)
                keep = keep[np.argsort(block[keep], kind="stable")]
                block = block[keep]
                cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True]))) if len(keep) else [0]
                parts = [keep[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                local = np.stack(found).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int(block[a]) for a in cuts[:-1]] + [int(ids[at]) % blocks] * bool(local), pa.int32()),
                        pa.array([codes[p].tobytes() for p in parts] + [b""] * bool(local), pa.binary()),
                        pa.array([_packed(docs[p], starts[p]) for p in parts] + [b""] * bool(local), pa.binary()),
                        pa.array([b""] * len(parts) + [local] * bool(local), pa.binary()),
                    ],
                    ["block", "codes", "places", "found"],
                )

    return route


def _packed(docs: np.ndarray, starts: np.ndarray) -> bytes:
    """Documents and positions as runs of consecutive windows: (document, first position, length)."""
    new = np.flatnonzero(np.concatenate(([True], (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1))))
    runs = np.diff(np.concatenate((new, [len(docs)])))
    return docs[new].astype(np.int64).tobytes() + starts[new].astype(np.uint32).tobytes() + runs.astype(np.uint32).tobytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(data) // 16
    docs, rest = np.frombuffer(data, np.int64, n), np.frombuffer(data, np.uint32, 2 * n, 8 * n).astype(np.int64)
    runs = rest[n:]
    return np.repeat(docs, runs), np.repeat(rest[:n] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())


def _parser(window: int):
    def parse(table: pa.Table) -> pa.Table:
        codes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["codes"]])
        places = [_unpacked(x.as_py()) for x in table["places"]]
        docs, starts = (np.concatenate([p[i] for p in places]) for i in (0, 1))
        own, _ = factors(codes, docs, starts, window)
        sent = [np.frombuffer(x.as_buffer(), np.int64).reshape(5, -1) for x in table["found"]]
        return pa.table({name: np.concatenate([own[i], *(f[i] for f in sent)]) for i, name in enumerate(_NAMES)})

    return parse


def repeated_factors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Passages of ``window`` words or more that a document with a smaller doc_id also has.

    ``docs`` has ``doc_id`` (bigint) and ``text``.  Returns factors: ``doc_id``,
    ``start`` (word position from 0), ``n_words``, and the place ``ref_doc``,
    ``ref_start`` where the same words stand earlier.  Factors of one document
    may overlap; together they cover exactly the words of all repeated windows.
    Null, empty and short texts have none.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    routed = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _router(window, blocks), "block int, codes binary, places binary, found binary"
    )
    return routed.groupBy("block").applyInArrow(_parser(window), _FACTORS)


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if spans.is_valid:
                keep = np.zeros(len(words) + 1, np.int64)
                flat = spans.values.flatten()
                begins, lengths = flat[0].to_numpy(), flat[1].to_numpy()
                np.add.at(keep, np.minimum(begins, len(words)), 1)
                np.add.at(keep, np.minimum(begins + lengths, len(words)), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(keep)[:-1] == 0)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from each document the passages that a document with a smaller doc_id has.

    Returns for each row ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    and ``kept_text``: the words kept, joined by one space.  A null text gives no
    words and the digest of the empty string.  Rows that repeat a doc_id must
    repeat its text; they do not remove each other's words.  Rows without a
    doc_id keep theirs.
    """
    spans = repeated_factors(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        _cutter, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
