"""Periodic runs of words against a search through all periods."""

from __future__ import annotations

import random

import pytest

from regimelens.llm.periodic_runs import find_periodic_runs


def brute_force(words, min_length, min_repeats):
    """All longest stretches with their smallest period, and the words that one copy of each leaves."""
    found, taken = [], set()
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(min_length, min_repeats * period) and (at, length) not in taken:
                taken.add((at, length))
                found.append((at, length, period))
            at = end + 1
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return sorted(found, key=lambda r: (r[0], r[2])), b" ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rng):
    parts = []
    for _ in range(rng.randint(1, 4)):
        passage = rng.choices("abc" if rng.random() < 0.5 else "abcdefghij", k=rng.randint(1, 9))
        copies = passage * rng.randint(1, 12)
        parts += copies[: len(copies) - rng.randint(0, len(passage) - 1)] + rng.choices("abcxyz", k=rng.randint(0, 5))
    return rng.choice([" ", "\n", " \t "]).join(parts)


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (3, 3), (9, 5)])
def test_runs_of_random_texts(spark, min_length, min_repeats):
    rng = random.Random(min_length)
    rows = [(i, looping(rng)) for i in range(400)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, "a"), (404, "a " * 3000), (405, "é é 漢 " * 50), (406, ("b " * 99 + "c ") * 40)]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), min_length, min_repeats)
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed.encode()) for r in found.collect()}
    assert got == {i: brute_force((t or "").encode().split(), min_length, min_repeats) for i, t in rows}
    assert sum(len(runs) > 1 for runs, _ in got.values()) > 50


def test_runs_of_documents(docs, texts, no_docs):
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed.encode()) for r in find_periodic_runs(docs).collect()}
    assert got == {i: brute_force((t or "").encode().split(), 6, 4) for i, t in texts}
    assert find_periodic_runs(no_docs).count() == 0
