"""Cluster vectors around centroids, with Ptolemaic lower bounds on distances.

Vectors are rounded down to whole numbers, so sums and distances are exact and every run gives the same
clusters. The starting centroids also serve as pivots, in fixed pairs. Every vector's
distances to the pivots are computed once and kept. For a pair of pivots p and q, Ptolemy's inequality bounds
the distance of a vector x to a centroid c from below:

    |x c| * |p q|  >=  | |x p| * |c q|  -  |x q| * |c p| |

A vector is compared with the centroid that the bounds make nearest, and then only with those whose bound
does not exceed that distance. Bounds are lowered by more than their rounding error before they decide.

A round reads the kept vectors where they lie and adds up each cluster's vectors within the tasks, so nothing but
one row per task, cluster and component is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravel.session import checkpointed

SCALE = 64
LARGEST = 2.0**21  # of a component before scaling, so that squared distances fit 64 bits
SLACK = 1e-9  # by which bounds are lowered, relative to what they are computed from
BLOCK = 4_096  # vectors that a task compares at once


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id, point`` of the vectors that :func:`cluster_vectors` takes, as arrays of whole numbers."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))  # NaN is greater than any number
    usable = (F.size(value) == size) & finite
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(value, lambda x: F.floor(x * SCALE)).alias("point")
    )


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two arrays, row by row."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


@dataclass(frozen=True)
class PivotBounds:
    """Lower bounds on distances to the ``centroids``, from distances to the ``pivots``."""

    pivots: np.ndarray
    centroids: np.ndarray

    def pairs(self) -> list[tuple[int, int]]:
        """Each pivot with the one after it; equal ones bound nothing."""
        numbers = range(len(self.pivots))
        pairs = [(i, (i + 1) % len(numbers)) for i in numbers]
        return [(i, j) for i, j in pairs if (self.pivots[i] != self.pivots[j]).any()]

    def lower(self, to_pivots: np.ndarray) -> np.ndarray:
        """For every row of distances to the pivots, a lower bound on the distance to each centroid."""
        between = np.sqrt([[((c - p) ** 2).sum() for p in self.pivots] for c in self.centroids])
        bounds = np.zeros((len(to_pivots), len(self.centroids)))
        for i, j in self.pairs():
            apart = np.sqrt(((self.pivots[i] - self.pivots[j]) ** 2).sum())
            one, other = np.outer(to_pivots[:, i], between[:, j]), np.outer(to_pivots[:, j], between[:, i])
            bound = (np.abs(one - other) - SLACK * (one + other)) / apart
            np.maximum(bounds, bound * (1 - SLACK), out=bounds)
        return bounds

    def nearest(self, points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each point, the smaller one on ties, and the squared distance."""
        bounds = self.lower(to_pivots)
        cluster = bounds.argmin(axis=1)
        distance = squared_distances(points, self.centroids[cluster])
        for number, centroid in enumerate(self.centroids):
            close = np.flatnonzero((bounds[:, number] ** 2 * (1 - SLACK) <= distance) & (cluster != number))
            exact = squared_distances(points[close], centroid[None])
            better = (exact < distance[close]) | ((exact == distance[close]) & (number < cluster[close]))
            cluster[close[better]], distance[close[better]] = number, exact[better]
        return cluster, distance


def _starting_points(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose ids have the smallest digests; rows without id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(F.asc_nulls_last(digest), "point").limit(clusters).collect()
    return np.array([r.point for r in first], np.int64)


def _with_pivots(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with ``to_pivots``, their distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point = _matrix(batch.column("point"), pivots.shape[1])
            far = np.sqrt(np.stack([squared_distances(point, p[None]) for p in pivots], axis=1))
            offsets = np.arange(0, far.size + 1, len(pivots), dtype=np.int32)
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(offsets, far.ravel()))

    distances = T.StructField("to_pivots", T.ArrayType(T.DoubleType()))
    return points.mapInArrow(measure, T.StructType([*points.schema, distances]))


def _assigned(batches: Iterator[pa.RecordBatch], bounds: PivotBounds) -> Iterator[tuple]:
    """Blocks of ids, points, clusters and squared distances."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            point = _matrix(part.column("point"), bounds.centroids.shape[1])
            yield part.column("vec_id"), point, *bounds.nearest(point, _matrix(part.column("to_pivots"), len(bounds.pivots)))


def _moved(measured: DataFrame, bounds: PivotBounds) -> np.ndarray:
    """The centroids after one round: each cluster's mean, rounded down; a cluster without vectors stays."""
    clusters, size = bounds.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, seen = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64), 0

        def totals() -> pa.RecordBatch:
            number, at = np.divmod(np.arange(clusters * size), size)
            columns = [pa.array(number, pa.int32()), pa.array(at, pa.int32()), pa.array(sums.ravel()), pa.array(counts[number])]
            return pa.RecordBatch.from_arrays(columns, ["cluster", "at", "total", "n"])

        for _, point, cluster, _ in _assigned(batches, bounds):
            for number in np.unique(cluster):
                own = cluster == number
                sums[number] += point[own].sum(axis=0)
                counts[number] += own.sum()
            seen += len(point)
            if seen > 1 << 30:  # before a sum could leave 64 bits
                yield totals()
                sums[:], counts[:], seen = 0, 0, 0
        yield totals()

    parts = measured.mapInArrow(add, "cluster int, at int, total bigint, n bigint")
    whole = parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    centroids = bounds.centroids.copy()
    for row in whole.where("n > 0").collect():  # one row per cluster and component
        centroids[row.cluster, row.at] = int(row.total) // row.n
    return centroids


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, clusters: int = 16, size: int = 64, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Clusters of vectors: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Takes the rows whose ``embedding`` has exactly ``size`` components, none of them null, infinite, not a number
    or beyond two million in size; the others are left out. ``distance`` is the squared distance to the cluster's
    centroid in 64ths; the inertias add it up over the cluster and over all vectors. ``centroid_sha256`` is the
    digest of the final centroid's components. With fewer vectors than clusters, every vector starts one. Equal
    vectors share the first of their clusters. Other columns are ignored. Needs a checkpoint folder.
    """
    schema = "vec_id {}, cluster int, distance bigint".format(vectors.schema["vec_id"].dataType.simpleString())
    points = checkpointed(whole_vectors(vectors, size))
    pivots = _starting_points(points, clusters, seed)
    if not len(pivots):
        nothing = "cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], f"{schema}, {nothing}")
    measured = checkpointed(_with_pivots(points, pivots))
    centroids = pivots
    for _ in range(rounds):
        centroids = _moved(measured, PivotBounds(pivots, centroids))

    def assign(batches: Iterator[pa.RecordBatch], bounds: PivotBounds = PivotBounds(pivots, centroids)) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, bounds):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = checkpointed(measured.mapInArrow(assign, schema))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    of_cluster = [(r.cluster, r.cluster_inertia, _digest(centroids[r.cluster])) for r in inertia]
    totals = vectors.sparkSession.createDataFrame(of_cluster, "cluster int, cluster_inertia bigint, centroid_sha256 string")
    total: Column = F.lit(sum(r.cluster_inertia for r in inertia)).cast("bigint")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"
    )
