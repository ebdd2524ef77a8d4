"""Learned partitions: balance, recall against brute force, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from farelake.llm import learned_index as L

SCHEMA = "vec_id long, embedding array<float>, label int, part int, id string"


def table(spark, vectors: dict[int, object]):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], None, 1, "own") for i, v in vectors.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = {i: float((v.astype(np.float32).astype(float) * vectors[query].astype(np.float32).astype(float)).sum()) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


@pytest.fixture(scope="module")
def clustered() -> dict[int, np.ndarray]:
    """Forty clusters of unit vectors; a third of all rows are copies of one vector."""
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((40, 16))
    rows = centers[rng.integers(0, 40, 3000)] + rng.standard_normal((3000, 16)) * 0.3
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[::3] = rows[0]
    return dict(enumerate(rows))


def test_parts_are_balanced_and_follow_the_graph():
    rng = np.random.default_rng(1)
    rows = np.repeat(np.eye(8), 50, axis=0) * 3 + rng.standard_normal((400, 8)) * 0.1
    links = L.neighbours(rows, rows, 10, own=0)
    parts = L.balanced_partitions(links, 8)
    assert np.bincount(parts).tolist() == [50] * 8
    assert (parts[links] == parts[:, None]).mean() > 0.9


def test_few_partitions_are_enough_for_clusters(clustered):
    rows = np.array([v for i, v in clustered.items() if i % 3])
    router = L.learn_router(rows, 10)
    assert len(router.biases) >= 32 and router.visits <= len(router.biases) // 4


def test_recall_and_ties(spark, clustered, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_ROWS", 300)
    vectors = table(spark, clustered)
    found: dict[int, list] = {}
    for row in L.near_products(vectors, vectors.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert set(found) == {i for i in clustered if i % 20 == 0}
    hits = 0
    for query, rows in found.items():
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        expected = nearest(clustered, query, 10)
        hits += len({r.vec_id for r in rows} & set(expected))
        if query % 3 == 0:
            assert [r.vec_id for r in rows] == expected
    assert hits / (10 * len(found)) > 0.9


def test_odd_and_few_vectors(spark):
    # Vectors that take no part, made up for the test, and a shorter one that does.
    odd = {1: None, 2: [None, 1], 3: [float("nan"), 1], 4: [float("inf"), 1], 5: [0, 0], 6: []}
    vectors = table(spark, odd | {10: [1, 2], 11: [2, 1], 12: [3], 13: [1, 2]})
    rows = sorted(tuple(r) for r in L.near_products(vectors, vectors, 20).collect())
    assert rows == [
        (10, 1, 13, 5.0), (10, 2, 11, 4.0), (10, 3, 12, 3.0),
        (11, 1, 12, 6.0), (11, 2, 10, 4.0), (11, 3, 13, 4.0),
        (12, 1, 11, 6.0), (12, 2, 10, 3.0), (12, 3, 13, 3.0),
        (13, 1, 10, 5.0), (13, 2, 11, 4.0), (13, 3, 12, 3.0),
    ]
    assert L.near_products(vectors, vectors.where("false"), 3).count() == 0
    assert L.near_products(vectors.where("false"), vectors, 3).count() == 0
