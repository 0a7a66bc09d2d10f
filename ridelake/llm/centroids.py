"""K-means that skips distances by Ptolemy's inequality.

For any four points, the products of opposite sides bound the product of the
diagonals.  With two fixed pivots p and s this gives, for a vector v and a
centroid c,

    |v - c|  >=  ||v - p| |c - s|  -  |v - s| |c - p||  /  |p - s|

The distances from vectors to pivots are computed once and stored.  In each
round only those from centroids to pivots are new, and a centroid whose bound
exceeds the best distance found so far is skipped.  Bounds are rounded down and
the rest is compared in whole numbers, so the result is that of comparing all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.vectors import as_lists, matrix, whole_vectors
from ridelake.plans.storage import remove_created
from ridelake.session import materialize

PIVOTS = 6
#: Relative error that a bound may have; far above that of 64-bit floats.
SLACK = 1e-9
#: Vectors compared at once.
BLOCK = 4096


def squared_distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return ((points - to) ** 2).sum(-1)


def choose_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points far from each other, without repeats."""
    chosen = points[:1]
    while len(chosen) < count:
        nearest = np.min([squared_distances(points, p) for p in chosen], axis=0) if len(chosen) else np.zeros(1)
        if not nearest.any():
            break
        chosen = np.vstack([chosen, points[nearest.argmax()]])
    return chosen


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(points, p) for p in pivots], axis=1).astype(np.float64))


def least_distances(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For every vector and centroid: a squared distance that the true one isn't below."""
    theirs = pivot_distances(centroids, pivots)
    bound = np.zeros((len(to_pivots), len(centroids)))
    for p, s in combinations(range(len(pivots)), 2):
        one, other = np.outer(to_pivots[:, p], theirs[:, s]), np.outer(to_pivots[:, s], theirs[:, p])
        apart = np.sqrt(float(squared_distances(pivots[p], pivots[s])))
        np.maximum(bound, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bound)
    return bound**2 * (1 - SLACK)


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smallest on ties, and the squared distance to it."""
    least = least_distances(to_pivots, centroids, pivots)
    cluster = least.argmin(1)
    best = squared_distances(points, centroids[cluster])
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, number] <= best) & (cluster != number))
        found = squared_distances(points[left], centroid)
        better = (found < best[left]) | ((found == best[left]) & (number < cluster[left]))
        cluster[left[better]], best[left[better]] = number, found[better]
    return cluster, best


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, BLOCK) for batch in batches for i in range(0, batch.num_rows, BLOCK))


def _with_pivot_distances(batches: Iterable[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches):
        yield batch.append_column("to_pivots", as_lists(pivot_distances(matrix(batch), pivots)))


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = matrix(batch)
    to_pivots = batch.column("to_pivots").flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)
    return points, *nearest_centroids(points, to_pivots, centroids, pivots)


def _sums(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per centroid that has vectors: their number and their sum."""
    sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for batch in _blocks(batches):
        points, cluster, _ = _assigned(batch, centroids, pivots)
        np.add.at(sums, cluster, points)
        sizes += np.bincount(cluster, minlength=len(centroids))
    some = np.flatnonzero(sizes)
    if len(some):
        width = centroids.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(some, width)), pa.array(np.tile(np.arange(width), len(some))), pa.array(sums[some].ravel()), pa.array(np.repeat(sizes[some], width))], ["cluster", "place", "total", "size"])


def _labels(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches):
        _, cluster, distance = _assigned(batch, centroids, pivots)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def cluster_vectors(df: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``<id_col>, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each vector.

    Components are ``floor(scale * x)``.  The first centroids are the vectors
    whose id, after ``seed`` and a colon, has the smallest SHA-256.  After each
    round a centroid is the mean of its vectors, rounded down; one without
    vectors stays.  Distances are squared, and equal ones go to the smaller
    number.  ``cluster_inertia`` and ``inertia`` add them up per cluster and
    over all (null beyond 64 bits).

    Vectors that are null, of another length, or hold a null or non-finite
    component are left out.  Rows without an id never start a cluster, repeated
    rows all count, fewer rows than clusters give as many clusters as rows, and
    no rows give no rows.  Other columns are ignored.
    """
    spark, created = df.sparkSession, []
    id_type = df.schema[id_col].dataType.simpleString()
    points = materialize(whole_vectors(df, vector_col, dims, scale, id=id_col), "vectors", created)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.where("id is not null").orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    pivots = choose_pivots(centroids)
    stored = materialize(points.mapInArrow(lambda b: _with_pivot_distances(b, pivots), f"id {id_type}, vector array<int>, to_pivots array<double>"), "pivoted", created)
    for _ in range(rounds):
        now = centroids.copy()
        parts = stored.mapInArrow(lambda b, c=now: _sums(b, c, pivots), "cluster long, place long, total long, size long")
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
            centroids[r["cluster"], r["place"]] = r["total"] // r["size"]

    final = stored.mapInArrow(lambda b: _labels(b, centroids, pivots), f"id {id_type}, cluster int, distance long")
    final = materialize(final, "clusters")
    remove_created(spark, created)
    inertia = {r["cluster"]: r["n"] for r in final.groupBy("cluster").agg(F.try_sum("distance").alias("n")).collect()}
    total = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    facts = spark.createDataFrame([(c, n, digest(centroids[c])) for c, n in inertia.items()], "cluster int, cluster_inertia long, centroid_sha256 string")
    joined = final.join(F.broadcast(facts), "cluster")  # One row per cluster.
    return joined.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
