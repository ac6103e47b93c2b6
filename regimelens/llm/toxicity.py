"""Toxicity scores from a weighted lexicon that is learned from labelled texts."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_TEXTS = 20_000
TERMS = 5_000
CANDIDATES = 100_000
PREFIXES = range(4, 9)
# Harmless phrases that hold a word of abuse.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clown school", "scum line", "sore loser rule", "shih tzu")

# Letters that look like Latin ones, and digits and signs written for letters.
_LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "н": "h",
    "о": "o", "р": "p", "ԛ": "q", "т": "t", "у": "y", "х": "x", "ԝ": "w", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans(_LOOKALIKES | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)} | dict.fromkeys("­​‌‍⁠", ""))
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case, with look-alike letters, digits and signs turned into the letters they stand for."""
    return text.lower().translate(_FOLD)


@dataclass
class Toxicity:
    """Term weights, harmless phrases, and the logistic curve from evidence to score."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -3.0

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found


def evidence(text: str, matcher: ahocorasick.Automaton) -> float:
    """Total weight of the terms that begin a word and lie outside harmless phrases, for the length of the text."""
    if not len(matcher):
        return 0.0
    text = fold(text)
    hits, safe = [], []
    for end, (length, weight) in matcher.iter(text):
        start = end - length + 1
        if start and text[start - 1].isalpha():
            continue
        if weight is None:
            safe.append((start, end))
        else:
            hits.append((start, end, weight))
    # How far the phrases reach that start at or before each one.
    safe.sort()
    starts, reach = [x for x, _ in safe], [-1, *accumulate((y for _, y in safe), max)]
    total = sum(w for a, b, w in hits if reach[bisect_right(starts, a)] < b)
    return total / (1 + math.log1p(len(text) / 5000))


def _terms(text: str) -> set[str]:
    """Words of three letters or more, and the beginnings of longer ones."""
    words = {w for w in _WORD.findall(fold(text)) if len(w) > 2}
    return words.union(*({w[:n] for w in words if len(w) > n} for n in PREFIXES))


def _counter(wanted: set[str] | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                terms = _terms(text.as_py())
                found.update(terms if wanted is None else terms & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

    return count


def fit_toxicity(
    labelled: DataFrame, limit: int = TRAINING_TEXTS, exceptions: Sequence[str] = EXCEPTIONS, terms: int = TERMS, candidates: int = CANDIDATES
) -> Toxicity:
    """Learn term weights and the score's curve from ``text`` and ``toxic`` (0 or 1).

    About ``limit`` texts are used at most, chosen by a hash of the text; copies count once.  A
    term is a word or the beginning of one.  It enters the lexicon if toxic texts
    hold it far more often than others, by the log odds over their standard error.
    Of terms that begin alike, the one with the highest lower bound of its log
    odds stays.  The lexicon holds the surest ``terms`` at most, out of the
    ``candidates`` that most toxic texts hold.
    Rows with a null are ignored.  Without labels of both kinds the lexicon is
    empty and every text scores low.
    """
    labelled = labelled.where("toxic is not null").select("text", "toxic")
    share = min(1.0, limit / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(10**9)) < share * 10**9).where("text is not null")
    labelled = drawn.groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    sizes = {r[0]: r[1] for r in labelled.groupBy(F.col("toxic") > 0).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return Toxicity({}, exceptions)

    def counts(kind: str, wanted: set[str] | None) -> DataFrame:
        parts = labelled.where(kind).select("text").mapInArrow(_counter(wanted), "term string, n long")
        return parts.groupBy("term").agg(F.sum("n").alias("n"))

    common = counts("toxic > 0", None).where(F.col("n") >= 3).orderBy(F.desc("n"), "term").limit(candidates).collect()
    bad = {r.term: r.n for r in common}
    good = {r.term: r.n for r in counts("toxic <= 0", set(bad)).collect()}
    weighed = []
    for term, n in bad.items():
        other = good.get(term, 0)
        weight = math.log((n + 0.5) / (toxic - n + 0.5)) - math.log((other + 0.5) / (clean - other + 0.5))
        error = math.sqrt(1 / (n + 0.5) + 1 / (other + 0.5))
        if weight > 3 and weight > 2.5 * error:
            weighed.append((2 * error - weight, -len(term), term, weight))
    weights: dict[str, float] = {}
    taken: set[str] = set()
    for _, _, term, weight in sorted(weighed):
        if len(weights) < terms and term not in taken and not any(term[:n] in weights for n in range(3, len(term))):
            weights[term] = weight
            taken.update(term[:n] for n in range(3, len(term)))
    model = Toxicity(weights, exceptions)
    seen = _evidence(labelled.select("toxic", "text"), model).collect()
    x, y = np.array([r.evidence for r in seen]), np.array([r.id > 0 for r in seen], float)
    model.slope, model.offset = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset by Newton steps, held back a little so that separable data keep a finite slope."""
    x = np.stack((x, np.ones_like(x)), axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - ridge * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(beta[0], 0)), float(beta[1])


def _evidence(texts: DataFrame, model: Toxicity) -> DataFrame:
    """``id`` and ``evidence`` from a table of an id and a text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            found = [evidence(t.as_py() or "", matcher) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found, pa.float64())], ["id", "evidence"])

    return texts.mapInArrow(measure, "id long, evidence double")


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """Score every document: ``doc_id`` and ``score`` from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are
    folded, searched for all terms in one pass, and the weight found is set
    against their length.  Null and empty texts get the score of no evidence.
    """
    score = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.offset)))
    return _evidence(docs.select("doc_id", "text"), model).select(F.col("id").alias("doc_id"), score.alias("score"))
