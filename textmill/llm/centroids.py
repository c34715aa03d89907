"""Exact k-means of vectors in whole numbers, by shallot search.

Every vector remembers its nearest and second-nearest centroid, how far the
first is at most and any other one at least.  While these bounds leave no
doubt, a round doesn't look at the vector at all.  Otherwise its search starts
at the closer of the two and takes the other centroids in order of their
distance from there; a centroid beyond the sum of the distances to the start
and to the second-nearest so far can't be among the two nearest, nor can those
after it, and this limit falls while the search goes on (Borgelt, "Even Faster
Exact k-Means Clustering", 2020).  Only bounds are kept as floating-point
numbers; centroids that pass them are compared by squared distances in whole
numbers, so results are exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.store import stored

# Bounds are loosened by this share, far more than their rounding errors.
SLACK = 1e-9
# Up to this size, a squared distance between vectors of 256 components fits 64 bits.
LARGEST_COMPONENT = 1 << 26

class Clustering(NamedTuple):
    """``assigned`` has ``id``, ``cluster`` and ``distance`` (squared) of each vector, ``centroids`` the vector of each cluster."""

    assigned: DataFrame
    centroids: list[list[int]]


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    gap = x - y
    return np.einsum("ij,ij->i", gap, gap)


def two_nearest(x: np.ndarray, first: np.ndarray, second: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest and second-nearest centroid of each row of ``x`` with their squared distances.

    ``first`` and ``second`` are guesses.  Equally near centroids rank by their numbers.
    """
    k = len(centroids)
    apart = np.sqrt(np.array([squared(centroids, c) for c in centroids], float))
    around = np.argsort(apart, axis=1, kind="stable")
    near, next_ = squared(x, centroids[first]), squared(x, centroids[second])
    swap = (next_ < near) | (next_ == near) & (second < first)
    first, second = np.where(swap, second, first), np.where(swap, first, second)
    near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
    start, other, reach = first.copy(), second.copy(), np.sqrt(near)
    searching = np.arange(len(x))
    for rank in range(1, k):
        tried = around[start[searching], rank]
        limit = (reach[searching] + np.sqrt(next_[searching])) * (1 + SLACK)
        inside = apart[start[searching], tried] <= limit
        searching, tried = searching[inside], tried[inside]
        if not len(searching):
            break
        new = tried != other[searching]
        rows, tried = searching[new], tried[new]
        d = squared(x[rows], centroids[tried])
        best = (d < near[rows]) | (d == near[rows]) & (tried < first[rows])
        better = ~best & ((d < next_[rows]) | (d == next_[rows]) & (tried < second[rows]))
        at = rows[best]
        second[at], next_[at] = first[at], near[at]
        first[at], near[at] = tried[best], d[best]
        at = rows[better]
        second[at], next_[at] = tried[better], d[better]
    return first, second, near, next_


def assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray, last: bool) -> DataFrame:
    """``state`` after its vectors found their nearest centroids; these have ``moved`` by so much since the last round.

    ``distance`` is filled in for the ``last`` round only.
    """
    k = len(centroids)
    farthest = np.array([np.delete(moved, c).max(initial=0) for c in range(k)])
    names = state.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            first, second, upper, lower = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "second", "upper", "lower"))
            upper = (upper + moved[first]) * (1 + SLACK)
            lower = (lower - farthest[first]) * (1 - SLACK)
            doubt = np.flatnonzero(~(upper < lower))
            first[doubt], second[doubt], near, next_ = two_nearest(x[doubt], first[doubt], second[doubt], centroids)
            upper[doubt], lower[doubt] = np.sqrt(near), np.sqrt(next_) if k > 1 else np.inf
            distance = squared(x, centroids[first]) if last else np.zeros(len(x), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], *map(pa.array, (first, second, upper, lower, distance))], names=names)

    return state.mapInArrow(search, state.schema)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean vector; an empty cluster's centroid stays."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            cluster = batch["cluster"].to_numpy()
            np.add.at(total, cluster, x)
            count += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), size)), pa.array(np.tile(np.arange(size), k)), pa.array(total.ravel()), pa.array(np.repeat(count, size))],
            names=["cluster", "place", "total", "members"])

    partial = state.select("vector", "cluster").mapInArrow(sums, "cluster long, place long, total long, members long")
    exact = partial.groupBy("cluster", "place").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "members")])
    out = centroids.copy()
    for cluster, place, total, members in exact.where("members > 0").collect():  # one row per component of a centroid
        out[cluster, place] = int(total) // int(members)
    return out


def whole_vectors(vectors: DataFrame, components: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``, floor(``scale`` * x) of each component, of the usable rows."""
    x = F.col(vector_col)
    usable = (F.size(x) == components) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v * scale) > LARGEST_COMPONENT))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    return vectors.where(x.isNotNull() & usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64,
              seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Group vectors around ``clusters`` centroids in ``rounds`` rounds of k-means.

    Components count in whole steps of 1/``scale``.  Centroids start as the
    vectors whose ids, hashed with the ``seed``, come first; equal ids are
    told apart by their vectors, null ids come last.  Vectors that are null,
    have another number of components, or hold null, non-finite or huge
    ones (beyond 2**26 steps) are left out.  Repeated rows count each.  With fewer vectors than
    clusters, each starts a cluster; without vectors there are no rows and no
    centroids.  Other columns are ignored.
    """
    rows = whole_vectors(vectors, components, scale, id_col, vector_col)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = rows.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in starts], np.int64).reshape(-1, components)
    zero, unknown = F.lit(0), F.lit(float("inf"))
    state = rows.select("id", "vector", zero.alias("cluster"), F.lit(min(1, max(len(starts) - 1, 0))).alias("second"),
                        unknown.alias("upper"), F.lit(0.0).alias("lower"), zero.cast("long").alias("distance"))
    if not starts:
        return Clustering(state.select("id", "cluster", "distance"), [])
    moved = np.zeros(len(centroids))
    for k in range(rounds + 1):
        state = stored(assigned(state, centroids, moved, last=k == rounds), "cluster-round")
        if k < rounds:
            before, centroids = centroids, means(state, centroids)
            moved = np.sqrt(squared(before, centroids).astype(float))
    return Clustering(state.select("id", "cluster", "distance"), centroids.tolist())
