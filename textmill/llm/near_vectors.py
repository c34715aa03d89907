"""Near-duplicate vectors by cosine similarity inside the cells of a spherical k-means.

Vectors are assigned to cells, and only vectors that meet in a cell are
compared, in blocks by matrix products.  Of a pair with the wanted similarity,
the two may lie in different cells.  A vector therefore also visits the other
cells whose border it is close to: the part of a partner's difference that
points across a given border is small, because in many dimensions a difference
hardly ever points one way (``REACH`` standard deviations of it are covered).
Vectors whose cosine is below the wanted one are never linked.

Equal vectors are one class from the start, and only its smallest id is
compared.  From a block come how many vectors each one is linked with and one
link to the component it has there, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from xxhash import xxh3_128_digest

from textmill.llm.graph import components
from textmill.llm.store import stored

# A pair at the border of the wanted similarity is missed only if its difference points across a cell's border by more
# standard deviations than this, which happens to less than 1 in 100 of such pairs.
REACH = 2.5
MOST_CELLS = 4096
# The cells' centroids are fitted in so many rounds on about this many vectors for each.
SAMPLE, ROUNDS = 32, 4
# Cells with more members than this are compared in blocks; so many rows are multiplied at a time.
BLOCK, AT_ONCE = 16384, 256


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column of bytes, scaled to length 1."""
    data = np.frombuffer(b"".join(column.to_pylist()), f"<f{width}").astype(float).reshape(len(column), -1)
    data /= np.abs(data).max(axis=1, keepdims=True)
    return data / np.sqrt(np.einsum("ij,ij->i", data, data))[:, None]


def vector_bytes(vectors: DataFrame, id_col: str, vector_col: str, width: int) -> DataFrame:
    """``id``, ``vector`` as bytes (null for unusable ones) and its ``digest``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch["vector"]:
                x = np.array(vector.as_py() if vector.is_valid else [], float)  # a null component becomes nan
                usable = np.isfinite(x).all() and x.any()
                out.append((x + 0.0).astype(f"<f{width}").tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([o and xxh3_128_digest(o) for o in out], pa.binary()), pa.array(out, pa.binary())],
                names=["id", "digest", "vector"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(packed, "id long, digest binary, vector binary")


def cell_centroids(classes: DataFrame, n: int, width: int) -> np.ndarray:
    """The centroids of a spherical k-means of ``n`` vectors, fitted on a sample of bounded size.

    The number of cells grows with the square root of ``n``, so that a vector
    is compared with no more centroids than vectors.  The sample are the
    vectors whose hashed digests fall into a share of the range.
    """
    k = min(MOST_CELLS, max(1, math.isqrt(n) // 4))
    share = int(min(1.0, SAMPLE * k / n) * (1 << 30)) + 1
    sample = stored(classes.where(F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < share).select("vector"), "cell-sample")
    first = sample.orderBy(F.xxhash64("vector"), "vector").limit(k).toArrow()
    if not first.num_rows:
        first = classes.select("vector").limit(1).toArrow()
    centroids = matrix(first["vector"], width)
    for _ in range(ROUNDS):

        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch["vector"], width)
                    found, cell = np.unique((x @ centroids.T).argmax(axis=1), return_inverse=True)
                    total = np.zeros((len(found), centroids.shape[1]))
                    np.add.at(total, cell, x)
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(list(total), pa.list_(pa.float64()))], names=["cell", "total"])

        parts = sample.mapInArrow(sums, "cell long, total array<double>").select("cell", F.posexplode("total").alias("place", "part"))
        total = parts.groupBy("cell", "place").agg(F.sum("part").alias("total")).toArrow()  # one number per component of a centroid
        centroids = centroids.copy()
        centroids[total["cell"].to_numpy(), total["place"].to_numpy()] = total["total"].to_numpy()
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-300)
    return centroids


def in_cells(classes: DataFrame, columns: list[str], centroids: np.ndarray, similarity: float, width: int) -> DataFrame:
    """``columns`` of ``classes`` with the ``cell`` they lie in, and again for every other cell that they visit (``home`` false).

    Of two vectors in different cells, the one in the cell with the smaller number visits the other.
    """
    # The standard deviation of the part of a partner's difference that points across a border.
    margin = REACH * math.sqrt((1 - similarity**2) / centroids.shape[1])
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-30))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                near = matrix(part["vector"], width) @ centroids.T
                home = near.argmax(axis=1)
                # How far each vector is from the border between its own cell and each other one.
                depth = (near.max(axis=1)[:, None] - near) / apart[home]
                goes = (depth <= margin) & (np.arange(len(centroids)) > home[:, None])
                goes[np.arange(len(home)), home] = True
                row, cell = np.nonzero(goes)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c].take(pa.array(row)) for c in columns), pa.array(cell), pa.array(cell == home[row])], names=[*columns, "cell", "home"])

    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in classes.select(*columns).schema)
    return classes.select("vector", *(c for c in columns if c != "vector")).mapInArrow(placed, f"{fields}cell long, home boolean")


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that each of ``n`` numbers reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        new, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_in_cells(classes: DataFrame, n: int, similarity: float, width: int) -> DataFrame:
    """``id``, the number of vectors it is linked with in a block (``links``), and one it is connected with (``root``)."""
    centroids = cell_centroids(classes, n, width)
    # One row per cell, so at most MOST_CELLS.
    sizes = in_cells(classes, [], centroids, similarity, width).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = in_cells(classes, ["id", "copies", "vector"], centroids, similarity, width).join(F.broadcast(sizes), "cell")
    # A block meets itself and each other block of its cell once.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        table = table.sort_by("id")
        x, ids = matrix(table["vector"], width), table["id"].to_numpy()
        home, copies, block = (table[c].to_numpy() for c in ("home", "copies", "block"))
        # At least one of two members must be at home here.
        asking, asked = np.flatnonzero((block == low) & (home | (low < high))), np.flatnonzero(block == high)
        links, root = np.zeros(len(ids)), np.arange(len(ids))
        for at in range(0, len(asking), AT_ONCE):
            rows = asking[at : at + AT_ONCE]
            once = rows[:, None] < asked if low == high else home[rows][:, None]
            a, b = np.nonzero((x[rows] @ x[asked].T >= similarity) & (once | (~home[asked] if low == high else home[asked])))
            a, b = rows[a], asked[b]
            links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            apart = root[a] != root[b]
            root = roots(root[a[apart]], root[b[apart]], len(ids))[root]
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    return dealt.groupBy("cell", "low", "high").applyInArrow(compare, "id long, links long, root long")


def near_vectors(vectors: DataFrame, similarity: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The near-duplicate component of every vector: id, ``n_links``, ``component_id``, ``kept``.

    Vectors with a cosine of at least ``similarity`` are linked; ``n_links``
    counts the other vectors linked with one, ``component_id`` is the smallest
    id that it reaches over links, and that vector is kept.  Vectors that are
    null, empty or zero, or hold null or non-finite components, and rows with
    a null id are linked with nothing and stay.  Vectors of different lengths
    are never linked.  Rows that repeat an id count each.  Other columns are
    ignored.
    """
    width = 4 if vectors.schema[vector_col].dataType.elementType == FloatType() else 8
    every = stored(vector_bytes(vectors, id_col, vector_col, width), "vector-bytes")
    usable = every.where("vector is not null and id is not null")
    first = F.min(F.struct("id", "vector"))
    classes = stored(
        usable.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("copies")).select("digest", "first.*", "copies"), "vector-classes")
    found = None
    for size, n in sorted(map(tuple, classes.groupBy(F.octet_length("vector")).count().collect())):  # one row per vector length
        part = linked_in_cells(classes.where(F.octet_length("vector") == size), n, similarity, width)
        found = part if found is None else found.union(part)
    if found is None:
        links = classes.select("digest", F.lit(0).alias("links"), "id", F.col("id").alias("component"))
    else:
        found = stored(found, "vector-links")
        connected = stored(components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))), "vector-components")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        links = classes.join(counts, "id", "left").join(connected, F.col("id") == F.col("node"), "left").select(
            "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "id", F.coalesce("component", "id").alias("component"))
    linked = stored(links.select("digest", "links", "component"), "vector-classes-linked")
    out = every.select("id", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest")).join(linked, "digest", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_vectors(vectors: DataFrame, similarity: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with one row of each group of near-duplicates, all columns kept; needs ids that don't repeat."""
    dropped = near_vectors(vectors, similarity, id_col, vector_col).where("not kept").select(F.col(id_col).alias("dropped_id"))
    return vectors.join(dropped, vectors[id_col] == F.col("dropped_id"), "left_anti")
