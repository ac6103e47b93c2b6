"""Documents made up for the tests, with nulls, copies, near copies and a clashing column."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("dar", "fen", "gol", "pim", "sut", "vex")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.08 else "") for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    made = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    passage = prose(rng, 20)
    made += [f"{prose(rng, 15)} {passage}\t{prose(rng, 15)}" for _ in range(5)]
    made += made[:8] + [made[3]] * 5
    for text in made[40:50]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        made.append(" ".join(words))
    made += ["", " \n\t ", "one", "one", "one two three four", "é ü 漢字 \n é ü 漢字", prose(rng, 6000)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(made))
    rng.shuffle(rows)
    return [*rows, (5000, None), (5001, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table; ``id`` and ``keys`` clash with names used inside the operators."""
    rows = [(i, t, f"s{(i or 0) % 3}" if i != 7 else None, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, keys int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
