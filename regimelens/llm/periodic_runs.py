"""Periodic runs of words: stretches that repeat a shorter passage over and over.

Method: a dictionary of basic factors.  For each power of two, every stretch of
that many words gets a name, equal stretches the same one.  Where stretches next
to each other all recur at the same distance, and that is no longer than they
are, the distance is the period of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regimelens.llm.words import text_slices, word_codes

MIN_LENGTH = 6
MIN_REPEATS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(codes: np.ndarray, firsts: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All longest runs in texts given as word codes: rows of text, first word in all texts, length and period, in order.

    ``firsts`` holds the index of each text's first word, and the end.  The
    period of a run is its smallest; ``min_repeats`` is 3 or more.
    """
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    longest = int(np.diff(firsts).max(initial=0))
    found = [np.empty((0, 4), np.int64)]
    # Places whose stretch occurs again in the same text, and the names of these stretches; the others are in no run.
    places, names, size = np.arange(len(codes)), codes, 1
    while len(places) and size * min_repeats < 2 * longest:
        order = np.lexsort((places, names, text[places]))
        sorted_places, sorted_names = places[order], names[order]
        same = (sorted_names[1:] == sorted_names[:-1]) & (text[sorted_places[1:]] == text[sorted_places[:-1]])
        after = np.zeros(len(places), np.int64)
        after[order[:-1][same]] = (sorted_places[1:] - sorted_places[:-1])[same]

        # Periods up to half the size were found among shorter stretches.
        near = np.flatnonzero((after <= size) & (2 * after > size))
        at, period = places[near], after[near]
        begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        ends = np.append(begins[1:], len(at))[: len(begins)] - 1
        length = at[ends] - at[begins] + period[begins] + size
        runs = np.column_stack((text[at[begins]], at[begins], length, period[begins]))
        found.append(runs[(length >= min_length) & (length >= min_repeats * period[begins])])

        # Two neighbouring stretches make one of twice the size; only those that recur can.
        recurs = np.zeros(len(places), bool)
        recurs[order[:-1][same]] = recurs[order[1:][same]] = True
        number = np.empty(len(places), np.int64)
        number[order] = np.cumsum(np.append(True, ~same))
        places, number = places[recurs], number[recurs]
        second = np.minimum(np.searchsorted(places, places + size), max(len(places) - 1, 0))
        whole = places[second] == places + size
        whole &= text[places[second]] == text[places]
        names = (number * (len(codes) + 1) + number[second])[whole]
        places, size = places[whole], 2 * size
    every = np.concatenate(found)
    return every[np.lexsort((every[:, 3], every[:, 1]))]


def repeated_words(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Whether each word is in a run after that run's first period; ``runs`` as from :func:`periodic_runs`."""
    border = np.zeros(n_words + 1, np.int64)
    np.add.at(border, runs[:, 1] + runs[:, 3], 1)
    np.add.at(border, runs[:, 1] + runs[:, 2], -1)
    return np.cumsum(border[:-1]) > 0


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Runs of repeated passages in each text, and the text with one copy of each: ``doc_id``, ``runs`` and ``collapsed``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A word is a
    longest stretch of characters other than space and the ASCII controls from
    tab to carriage return.  A run is a stretch in which words ``period`` apart are
    equal, that no neighbouring word extends, at least ``min_length`` words and
    ``min_repeats`` periods long.  ``runs`` gives them by start, then period, with
    words numbered from 0.

    ``collapsed`` is what stays without the words that some run holds after its
    first period, joined by single spaces.  A null or empty text has no runs and
    an empty ``collapsed``.  Each row of ``docs`` gives one row.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats has to be 3 or more")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                codes, firsts = word_codes(texts)
                runs = periodic_runs(codes, firsts, min_length, min_repeats)
                dropped = repeated_words(runs, len(codes))
                cut = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
                fields = [pa.array(runs[:, 1] - firsts[runs[:, 0]]), pa.array(runs[:, 2]), pa.array(runs[:, 3])]
                lists = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
                kept = []
                for text, a, b in zip(texts, firsts, firsts[1:]):
                    words = text.as_py().encode().split()
                    kept.append(b" ".join(w for w, d in zip(words, dropped[a:b].tolist()) if not d) if dropped[a:b].any() else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), lists, pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")
