"""Clustering vectors around centroids, exactly and in whole numbers.

The nearest centroid is found by equal-average equal-variance search. Centroids
are sorted by the sum of their components, and a vector looks at them outward
from its own sum. The gap between two sums alone bounds the distance from below:
once it exceeds the best distance found, no centroid further out can be nearer.
Where it doesn't, the gap between the deviations tightens the bound, and only
centroids that pass both are compared component by component.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import written
from stationlake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
# Scaled components beyond this have squared distances that no long can hold.
MAX_COMPONENT = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, point) of the usable rows of `vectors` (vec_id, embedding): the components times `scale`, rounded down."""
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MAX_COMPONENT, F.lit(False))
    )
    return vectors.filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")
    )


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it for each row; of equally near ones the smallest number."""
    size, last = points.shape[1], len(centroids)

    def sums_and_spreads(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total, squares = rows.sum(axis=1).astype(float), size * (rows.astype(float) ** 2).sum(axis=1)
        return total, np.sqrt(np.maximum(squares - total**2, 0)), squares

    sums, spreads, squares = sums_and_spreads(centroids)
    order = np.argsort(sums, kind="stable")
    sums, spreads = np.append(sums[order], np.inf), np.append(spreads[order], 0)
    own, spread, own_squares = sums_and_spreads(points)
    # Bounds are floating point; this much keeps rounding from rejecting the nearest.
    slack = 1 + 1e-9 * (own_squares + squares.max())
    high = np.searchsorted(sums[:-1], own)
    low = high - 1
    best, cluster = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), last)
    left = np.arange(len(points))
    while len(left):
        below = np.where(low[left] >= 0, own[left] - sums[low[left]], np.inf)
        above = sums[high[left]] - own[left]
        down, gap = below <= above, np.minimum(below, above)
        limit = size * best[left].astype(float) + slack[left]
        going = np.isfinite(gap) & (gap**2 <= limit)
        left, down, gap, limit = left[going], down[going], gap[going], limit[going]
        at = np.where(down, low[left], high[left])
        low[left] -= down
        high[left] += ~down
        close = gap**2 + (spread[left] - spreads[at]) ** 2 <= limit
        rows, numbers = left[close], order[at[close]]
        distance = ((points[rows] - centroids[numbers]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (numbers < cluster[rows]))
        best[rows[better]], cluster[rows[better]] = distance[better], numbers[better]
    return cluster, best


def _points(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_points(batch.column(1), centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "cluster": cluster.astype(np.int32), "distance": distance})

    return run


def _cluster_sums(centroids: np.ndarray):
    """Count and component sums of each cluster's vectors in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _points(batch.column(0), centroids.shape[1])
                cluster, _ = nearest(points, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                np.add.at(sums, cluster, points)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cluster": found.astype(np.int32), "n": counts[found], "sums": list(sums[found])},
            schema=pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]),
        )

    return run


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of the vectors nearest to it, rounded down; centroids without vectors stay."""
    parts = points.select("point").mapInArrow(_cluster_sums(centroids), "cluster int, n long, sums array<long>")
    # One row for each cluster and component reaches the driver, whatever the number of vectors.
    means = (
        parts.select("cluster", "n", F.posexplode("sums").alias("component", "part"))
        .groupBy("cluster", "component").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        .collect()
    )
    moved = centroids.copy()
    for r in means:
        moved[r.cluster, r.component] = int(r.total) // r.n
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of the usable rows of `vectors`.

    `vectors` needs vec_id and embedding. Rows with another number of components,
    or with a NULL, non-finite or too large one, are left out. Repeated rows are
    clustered as often as they occur, rows without vec_id too, but they start no
    cluster. The first centroids are the vectors whose ids hash lowest; with
    fewer vectors there are fewer clusters. `distance` is squared, in scaled
    units; the inertias add it up over the cluster and over all vectors.
    """
    points = written(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.filter("vec_id IS NOT NULL").orderBy(rank, "vec_id", "point").limit(clusters).select("point").collect()
    if not chosen:
        return points.select(
            "vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))]
        )
    centroids = np.array([r.point for r in chosen], dtype=np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)
    found = written(points.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "assigned-vectors")
    inertias = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = sum(inertias.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = points.sparkSession.createDataFrame(
        [(i, n, whole, digests[i]) for i, n in inertias.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the whole `embeddings` table."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
