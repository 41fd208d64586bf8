"""Vector links against all cosines."""

from __future__ import annotations

import numpy as np

from petstar.llm import near_vectors


def brute_force(ids, vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], label.max() + 1).min(axis=1))
        if (lower == label).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
        label = lower


def made_vectors():
    """Invented groups of close vectors, one of them large, and a chain whose ends are apart."""
    draw = np.random.default_rng(2)
    groups = [draw.normal(size=24) + 0.18 * draw.normal(size=(n, 24)) for n in (300, 40, 40, 9, 3, 2)]
    turn = np.linspace(0, 2.5, 12)
    chain = np.stack([np.cos(turn), np.sin(turn)], axis=1) @ draw.normal(size=(2, 24))
    return np.concatenate([*groups, chain, draw.normal(size=(400, 24))])


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_VECTORS", 100)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 90)
    vectors = made_vectors()
    ids = np.random.default_rng(4).permutation(len(vectors)).tolist()
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, hub int")).collect()
    expected = brute_force(ids, vectors)
    assert {r.vec_id: r.component_id for r in found} == {i: c for i, (_, c) in expected.items()}
    links = sum(n for n, _ in expected.values())
    assert all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * links


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 0.0]),
        (8, [2.0, 0.1]), (8, [2.0, 0.1]), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]),
    ]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        **{i: (0, i) for i in (1, 2, 3, 4, 5, 6, 9, None)}, 7: (1, 7), 8: (1, 7)
    }
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
