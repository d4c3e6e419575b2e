"""Exact k-means over integer vectors, each assigned by the threshold algorithm.

For every dimension the centroids are kept in a list sorted by their value there. From a
vector's own value each list is walked outward, nearest centroid first, and every centroid
that comes up gets its exact distance. A centroid that no list has reached is in every
dimension at least as far away as that list's frontier, so once the sum of the frontiers'
squared distances exceeds the best exact distance, none of them can win or tie.

Rows are never grouped by cluster: each task adds up its own members, and only those sums,
whose number depends on clusters and dimensions alone, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.shared import for_python, stored

# Components beyond this would give distances that don't fit 64 bits.
LARGEST = 1 << 27
# Vectors whose walks are followed at once; they take some 50 bytes a dimension.
VECTORS_AT_ONCE = 4096
# Half the largest 64-bit integer: a frontier beyond the end of a list.
_BEYOND = np.iinfo(np.int64).max // 2


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0, dimensions: int | None = None,
                    id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Cluster arrays of integers by Lloyd's algorithm, in exact arithmetic.

    The first centroids are the vectors whose SHA-256 of ``seed:id`` comes first. In each of
    ``rounds`` rounds, every vector goes to its nearest centroid by squared Euclidean distance
    (the lowest-numbered one of several), and every centroid with members moves to their mean,
    rounded down. Returns a row per vector: ``vec_id``, ``cluster``, ``distance`` (squared, to
    the final centroid), ``cluster_inertia`` and ``inertia`` (distances summed over its cluster
    and over all), and ``centroid``.

    Vectors take part when they have ``dimensions`` components (those of the first seed, when
    not given), none null or beyond 2**27 either way. Repeated rows count each. With fewer
    vectors than ``clusters`` there are fewer centroids; without any, no rows.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | (F.abs(x) > LARGEST))
    source = for_python(vectors).select(F.col(id_column).cast("bigint").alias("vec_id"),
                                        F.col(vector_column).cast("array<bigint>").alias("vector")).filter(usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    if dimensions is None:
        first = source.orderBy(order, "vector").first()
        dimensions = len(first["vector"]) if first else 0
    source = source.filter(F.size("vector") == dimensions)
    seeds = [row["vector"] for row in source.orderBy(order, "vector").limit(clusters).collect()]
    centroids = np.array(seeds, np.int64).reshape(len(seeds), dimensions)
    for _ in range(rounds if seeds else 0):
        sums = (source.mapInArrow(_summer(centroids), "cluster int, dimension int, members bigint, total bigint")
                .groupBy("cluster", "dimension").agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
                .toPandas())
        centroids[sums["cluster"], sums["dimension"]] = sums["total"].to_numpy() // sums["members"].to_numpy()

    assigned = stored(source.mapInArrow(_assigner(centroids), "vec_id bigint, cluster int, distance bigint"))
    inertia = {row["cluster"]: row["inertia"]
               for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    table = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)]
    described = vectors.sparkSession.createDataFrame(
        table, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the lowest-numbered of
    equally near ones."""
    order = np.argsort(centroids, axis=0, kind="stable").T
    lists = np.sort(centroids, axis=0).T
    parts = [_walk(vectors[at:at + VECTORS_AT_ONCE], centroids, order, lists)
             for at in range(0, len(vectors), VECTORS_AT_ONCE)]
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.empty(0, np.int64), np.empty(0, np.int64))


def _walk(vectors: np.ndarray, centroids: np.ndarray, order: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count, dimension = len(centroids), np.arange(vectors.shape[1])
    cluster, best = np.full(len(vectors), count), np.full(len(vectors), np.iinfo(np.int64).max)
    scored = np.zeros((len(vectors), count), bool)
    # Next entry on either side of the vector's own value, in every list.
    above = np.stack([np.searchsorted(lists[d], vectors[:, d]) for d in dimension], axis=1) if len(dimension) else (
        np.zeros((len(vectors), 0), np.int64))
    below = above - 1
    walking = np.arange(len(vectors))
    for _ in range(count):
        x, up, down = vectors[walking], above[walking], below[walking]
        to_upper = np.where(up < count, lists[dimension, np.minimum(up, count - 1)] - x, _BEYOND)
        to_lower = np.where(down >= 0, x - lists[dimension, np.maximum(down, 0)], _BEYOND)
        upward = to_upper < to_lower
        met = order[dimension, np.where(upward, up, down)]
        above[walking] += upward
        below[walking] -= ~upward
        seen = np.zeros((len(walking), count), bool)
        seen[np.arange(len(walking))[:, None], met] = True
        if not len(dimension):
            seen[:] = True
        seen &= ~scored[walking]
        scored[walking] |= seen
        for c in np.flatnonzero(seen.any(axis=0)):  # in ascending order, so that ties keep the lower number
            at = np.flatnonzero(seen[:, c])
            rows, distance = walking[at], ((x[at] - centroids[c]) ** 2).sum(axis=1)
            nearer = (distance < best[rows]) | (distance == best[rows]) & (c < cluster[rows])
            cluster[rows[nearer]], best[rows[nearer]] = c, distance[nearer]
        frontier = (np.minimum(to_upper, to_lower) ** 2).sum(axis=1)
        walking = walking[(frontier <= best[walking]) & ~scored[walking].all(axis=1)]
        if not len(walking):
            break
    return cluster, best


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dimensions)


def _summer(centroids: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            cluster, _ = nearest_centroids(vectors, centroids)
            members += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                totals[c] += vectors[cluster == c].sum(axis=0)
        c, d = np.nonzero(np.broadcast_to(members[:, None], totals.shape))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()), pa.array(d, pa.int32()), pa.array(members[c]),
                                          pa.array(totals[c, d])], ["cluster", "dimension", "members", "total"])
    return add_up


def _assigner(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return assign
