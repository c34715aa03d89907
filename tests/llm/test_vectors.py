"""Clusters and near-duplicates of vectors, against brute force on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from textmill.llm import centroids, near_vectors

INF, NAN = math.inf, math.nan


def _k_means(rows, clusters, rounds):
    """Clusters, squared distances and centroids by comparing every vector with every centroid."""
    x = np.floor(np.array([v for _, v in rows], float) * 64).astype(int)
    order = sorted(range(len(rows)), key=lambda k: hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest())
    centres = x[order[:clusters]].copy()
    for k in range(rounds + 1):
        gaps = ((x[:, None] - centres) ** 2).sum(axis=2)
        nearest = gaps.argmin(axis=1)
        if k < rounds:
            for c in set(nearest):
                centres[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return {i: (c, d) for (i, _), c, d in zip(rows, nearest, gaps.min(axis=1))}, centres.tolist()


@pytest.mark.parametrize("clusters", [1, 2, 7])
def test_clusters_are_those_of_a_full_search(spark, clusters):
    rng = np.random.default_rng(clusters)
    # Few different values, so that many distances are equal.
    rows = [(k, (rng.integers(-2, 3, 6) / 64 + k % 3).tolist()) for k in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = centroids.clustered(df, clusters, rounds=4, components=6)
    want, centres = _k_means(rows, clusters, 4)
    assert {r.id: (r.cluster, r.distance) for r in got.assigned.collect()} == want
    assert got.centroids == centres


def test_odd_vectors_have_no_cluster(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, None], 0), (3, [NAN, 1.0], 0), (4, [INF, 1.0], 0), (5, [1.0], 0), (6, None, 0), (7, [], 0),
            (8, [1.0, 2.0], 0), (None, [5.0, -0.01], 0), (9, [1e300, 0.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    got = centroids.clustered(df, clusters=3, components=2)
    assert {(r.id, r.distance) for r in got.assigned.collect()} == {(1, 0), (8, 0), (None, 0)}
    none = centroids.clustered(df.limit(0), components=2)
    assert none.assigned.count() == 0 and none.centroids == []


def _links(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    return close


def _components(close):
    low = np.arange(len(close))
    while True:
        new = np.array([min([low[k], *low[close[k]]]) for k in range(len(close))])
        if (new == low).all():
            return low
        low = new


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 40])
def test_near_vectors_are_those_of_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 64))
    # A family of 200 near copies, with equal ones among them, small families, and a chain.
    x = np.concatenate([centres[0] + rng.normal(size=(200, 64)) * 0.2, np.repeat(centres[1:2], 30, axis=0),
                        np.repeat(centres, 5, axis=0) + rng.normal(size=(200, 64)) * 0.25,
                        [centres[2] * math.cos(t) + centres[3] * math.sin(t) for t in np.arange(0, 1.5, 0.3)]])
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(3)
    close = _links(x)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    assert got == {k: (n, c, c == k) for k, (n, c) in enumerate(zip(close.sum(axis=1), _components(close)))}


def test_links_found_at_the_least_similarity(spark):
    """Pairs that just reach the wanted cosine lie in different cells most often."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    other = rng.normal(size=x.shape)
    other -= (other * x).sum(axis=1)[:, None] * x
    y = 0.901 * x + math.sqrt(1 - 0.901**2) * other / np.linalg.norm(other, axis=1)[:, None]
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([x, y]))]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("n_links > 0").count()
    assert found >= 0.98 * len(rows)


def test_odd_vectors_are_linked_with_nothing(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [3.0, 0.1], "b"), (3, [0.0, 0.0], "c"), (4, [1.0, None], "d"), (5, [NAN, 1.0], "e"), (6, [INF, 0.0], "f"),
            (7, None, "g"), (8, [], "h"), (9, [1.0, 0.0, 0.0], "i"), (None, [1.0, 0.0], "j"), (10, [1e300, 0.0], "k"), (11, [-1.0, 0.0], "l")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()}
    assert got == {i: (2, 1) if i in (1, 2, 10) else (0, i) for i, *_ in rows}
    assert {r.id for r in near_vectors.drop_near_vectors(df).collect()} == set("acdefghijl")
    assert near_vectors.near_vectors(df.limit(0)).count() == 0
