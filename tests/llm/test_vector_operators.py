"""Vector operators against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimelens.llm.near_vectors import near_vectors
from regimelens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    points = rng.standard_normal((600, 64))
    points[300:340] = points[300] + 0.1 * rng.standard_normal((40, 64))
    points[400:410] = points[5]
    return points.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = [(i, p.tolist(), i // 20 % 2 if i < 590 else None, "x") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1.0, 2.0]]
    return spark.createDataFrame([*rows, *((1000 + i, v, 1, "x") for i, v in enumerate(odd))], SCHEMA)


def test_near_vectors(vectors, points):
    labels = np.array([i // 20 % 2 if i < 590 else -i for i in range(600)])
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_vectors(vectors).collect()}
    assert len(found) == 606
    assert [found[i].n_links for i in range(600)] == linked.sum(axis=1).tolist()
    assert all(found[i].component_id == min([i, *np.flatnonzero(linked[i])]) for i in range(600))
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(6))
    assert near_vectors(vectors.where("false")).count() == 0


@pytest.mark.parametrize("cells", [20_000, 30])
def test_nearest_vectors(vectors, points, cells):
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, cell_vectors=cells, cell_queries=cells).collect()
    hits, by_query = 0, {}
    for r in found:
        by_query.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(by_query) == list(range(0, 600, 20))
    for query, rows in by_query.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(600), far))[:10]
        hits += len(set(best) & {v for _, v, _ in rows})
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 11))
        assert [v for _, v, _ in sorted(rows)] == [v for _, v, _ in sorted(rows, key=lambda x: (x[2], x[1]))]
        assert all(abs(far[v] - s) < 1e-12 for _, v, s in rows)
    assert hits >= 0.9 * 10 * len(by_query)


def test_few_vectors(vectors):
    few = nearest_vectors(vectors.where("vec_id in (0, 3, 4)"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [3, 4]
    assert nearest_vectors(vectors.where("false"), F.col("vec_id") == 0).count() == 0
