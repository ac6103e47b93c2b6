"""Language identification with string kernels and ridge regression.

The kernel of two texts is the number of character n-grams, from single bytes to
``longest`` bytes, that both hold, over the geometric mean of what each holds.
Texts are taken in blocks, since a long text would hold nearly every short
n-gram.  A Nyström map over landmark blocks turns the kernel into coordinates,
on which one ridge regression for each language tells it from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.words import text_bytes, text_slices

LONGEST = 3
WIDTH = 1 << 14
BLOCK_BYTES = 2048
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 400
#: Tasks that set up the regression; each sends a matrix of landmarks by landmarks to the driver.
FIT_TASKS = 16
RIDGE = 1e-3
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def presence(texts: pa.Array, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams present in each block: (matrix of 0 and 1, text of each block, bytes of each block).

    N-grams are hashed to :data:`WIDTH` columns.  Case and the kind of white space do not matter.
    """
    raw, offsets = text_bytes(pc.utf8_lower(texts))
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK_BYTES)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    first = np.concatenate(([0], np.cumsum(blocks)))[:-1]
    starts = offsets[:-1][owner] + (np.arange(len(owner)) - first[owner]) * BLOCK_BYTES
    lengths = np.minimum(starts + BLOCK_BYTES, offsets[1:][owner]) - starts
    block = np.repeat(np.arange(len(owner), dtype=np.int64) * WIDTH, lengths)
    codes = np.where(raw <= 32, 32, raw).astype(np.uint32)
    held = np.zeros(len(owner) * WIDTH, np.float32)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(longest):
        size = len(codes) - n
        if size <= 0:
            break
        gram = gram[:size] * np.uint32(257) + codes[n:] + np.uint32(1)
        column = (gram * np.uint32(2654435761)) >> np.uint32(18)
        whole = block[:size] == block[n:]
        held[(block[:size] + column)[whole]] = 1
    return held.reshape(-1, WIDTH), owner, lengths


def _unit(held: np.ndarray) -> np.ndarray:
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages, and the weight of each n-gram for each of them.

    The kernel is a product of n-gram vectors, so landmarks, Nyström map and
    regressions fold into one matrix.
    """

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Mean score of each text's blocks for each language, weighted by their bytes."""
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for at, part in text_slices(texts, 512 << 10):
            held, owner, lengths = presence(part)
            found = (held @ self.weights) / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
            np.add.at(total, at + owner, found * lengths[:, None])
            np.add.at(size, at + owner, lengths)
        return total / np.maximum(size, 1)[:, None]


def fit_languages(
    labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS, ridge: float = RIDGE
) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``.

    About ``per_language`` texts of each language are used at most, chosen by a
    hash of doc_id; rows with a null, and texts without words, are left out.  All
    blocks of these texts enter the regression, and each text counts once,
    whatever its length.  The landmarks are blocks of ``landmarks`` of them.
    """
    known = labelled.where("lang is not null and doc_id is not null and text is not null")
    sizes = dict(map(tuple, known.groupBy("lang").count().collect()))
    if not sizes:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))[F.col("lang")]
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**9)) < share * 10**9)
    texts = drawn.select("doc_id", "text", "lang").checkpoint()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_slices(batch.column(1), 512 << 10):
                held, owner, _ = presence(part)
                if not len(owner):
                    continue
                # One block of each text may become a landmark, at a place that its doc_id decides.
                firsts = np.flatnonzero(np.diff(owner, prepend=-1))
                ids = batch.column(0).to_numpy()[at + owner[firsts]].astype(np.uint64)
                pick = firsts + (ids * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % np.diff(firsts, append=len(owner))
                bits = np.packbits(held[pick].astype(bool), axis=1)
                rows = pa.array(at + owner[pick])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(2).take(rows), pa.array([b.tobytes() for b in bits], pa.binary())],
                    ["doc_id", "lang", "held"],
                )

    rows = texts.mapInArrow(sample, "doc_id long, lang string, held binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    rows.sort(key=lambda r: (r.doc_id, r.lang))
    used = Counter(r.lang for r in rows)
    languages = sorted(used)
    chosen = [rows[i].held for i in np.random.default_rng(7).permutation(len(rows))[:landmarks]]
    marks = _unit(np.unpackbits(np.frombuffer(b"".join(chosen), np.uint8).reshape(len(chosen), -1), axis=1).astype(np.float32))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's part of the regression's normal equations, in which all languages weigh the same."""
        left, right = np.zeros((root.shape[1], root.shape[1])), np.zeros((root.shape[1], len(languages)))
        for batch in batches:
            spoken = np.array([languages.index(x) if x in used else 0 for x in batch.column(2).to_pylist()], np.int64)
            for at, part in text_slices(batch.column(1), 512 << 10):
                held, owner, lengths = presence(part)
                language = spoken[at + owner]
                weight = lengths / np.bincount(owner, lengths)[owner] / np.array([used[x] for x in languages])[language]
                mapped = (_unit(held) @ marks.T) @ root
                left += mapped.T @ (mapped * weight[:, None])
                right += mapped.T @ (np.eye(len(languages))[language] * weight[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([left.tobytes()]), pa.array([right.tobytes()])], ["left", "right"])

    parts = texts.coalesce(FIT_TASKS).mapInArrow(equations, "left binary, right binary").collect()
    left, right = (sum(np.frombuffer(p[i]) for p in parts).reshape(root.shape[1], -1) for i in (0, 1))
    solved = np.linalg.solve(left + ridge * np.eye(len(left)), right)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The
    language is ``und`` with score 0 if the text is null or has no letter, or if
    the model knows no language.  Ties go to the language first in the alphabet.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.array([t.is_valid and _LETTER.search(t.as_py()) is not None for t in batch.column(1)], bool)
            languages, scores = [UNKNOWN] * len(letters), np.zeros(len(letters))
            if model.languages and letters.any():
                found = np.clip(model.scores(batch.column(1)), 1e-6, None)
                best = found.argmax(axis=1)
                scores = np.where(letters, found[np.arange(len(best)), best] / found.sum(axis=1), 0)
                languages = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
