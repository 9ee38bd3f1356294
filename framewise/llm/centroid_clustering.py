"""Cluster vectors around centroids with exact integer distances, most of which a pivot table spares.

Every vector's distances to a few fixed pivots are measured once and stored.
Centroids move from round to round, but the triangle inequality bounds each
distance from below by what the two differ in their distances to any pivot.
Only centroids that this bound cannot rule out are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import read_table, settle

DIMENSIONS = 64
SCALE = 64  # components are counted in steps of 1 / SCALE
CENTROIDS = 16
ROUNDS = 3
PIVOTS = 8
SEED = 1
LARGEST = 2**26  # larger components would overflow a squared distance

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((points - centre) ** 2).sum(-1)


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from one another: each next one is the farthest from those chosen."""
    chosen = [points[0]]
    nearest = squared(points, points[0])
    while len(chosen) < count and nearest.any():
        chosen.append(points[nearest.argmax()])
        nearest = np.minimum(nearest, squared(points, chosen[-1]))
    return np.array(chosen)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(squared(points, p)) for p in pivots], axis=1)


def nearest_centroids(points: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid (ties: the smaller number), its squared distance, and how many were measured.

    `known` holds the points' distances to the pivots.
    """
    own = pivot_distances(centroids, pivots)
    least = np.abs(known[:, None, :] - own[None, :, :]).max(2)
    slack = 1e-9 * (1 + known.max(initial=0) + own.max())  # rounding of the stored distances
    cluster = least.argmin(1)
    best = squared(points, centroids[cluster])
    measured, first = len(points), cluster.copy()
    for number, centre in enumerate(centroids):
        open_ = np.flatnonzero((least[:, number] <= np.sqrt(best) + slack) & (first != number))
        found = squared(points[open_], centre)
        better = (found < best[open_]) | ((found == best[open_]) & (number < cluster[open_]))
        best[open_[better]], cluster[open_[better]] = found[better], number
        measured += len(open_)
    return cluster, best, measured


def usable(column: str, dimensions: int, scale: int) -> Column:
    """Vectors of the right length whose components are all finite, and not too large."""
    fine = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False)))
    return F.coalesce((F.size(column) == dimensions) & fine, F.lit(False))


def cluster_vectors(
    rows: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED
) -> DataFrame:
    """Each vector's cluster and squared distance, with its cluster's and the whole inertia.

    `rows` has vec_id and embedding; components become floor(scale * x). The
    `count` vectors whose ids have the smallest SHA-256 of '<seed>:<id>' are the
    first centroids. In each round every vector joins the nearest centroid, then
    centroids become the floored means of their vectors; empty ones stay.
    Repeated rows and ids each count. Null vectors, those of another length, with
    null or non-finite components, or with ones beyond LARGEST steps take no
    part. An inertia too large for a long is null. `centroid_sha256` hashes the
    centroid's components, joined by commas.
    """
    spark = rows.sparkSession
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = rows.select("vec_id", "embedding").where(usable("embedding", dimensions, scale)).select(F.col("vec_id").cast("long"), steps.alias("point"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(rank.asc_nulls_last(), "point").limit(count).select("point").collect()
    if not start:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.point for r in start], np.int64)
    pivots = choose_pivots(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pivot_distances(_points(batch.column("point")), pivots)
            column = pa.FixedSizeListArray.from_arrays(pa.array(known.ravel()), known.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns, column], [*batch.schema.names, "known"])

    table = settle(kept.mapInArrow(measure, "vec_id long, point array<int>, known array<double>"), "pivot-table")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = _points(batch.column("point"))
        known = batch.column("known").flatten().to_numpy().reshape(len(points), -1)
        return points, *nearest_centroids(points, known, centroids, pivots)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The floored means of what each centroid attracts. Every task sends one row of sums for each."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                points, cluster, _ = assigned(batch, centroids)
                sizes += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    sums[number] += points[cluster == number].sum(0)
            yield pa.record_batch([pa.array(range(len(sums)), pa.int32()), pa.array(sizes), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

        parts = table.mapInArrow(add_up, "cluster int, n long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(dimensions))).alias("sums"))
        after = centroids.copy()
        for row in totals.where("n > 0").collect():
            after[row.cluster] = [total // row.n for total in row.sums]
        return after

    for _ in range(rounds):
        centroids = moved(centroids)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = settle(table.mapInArrow(finish, "vec_id long, cluster int, distance long"), "clusters")
    spread = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def fitting(total: int) -> int | None:
        return total if total < 2**63 else None

    about = [
        (number, fitting(total), fitting(sum(spread.values())), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
        for number, total in spread.items()
    ]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid, so it is small at any size of the table.
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The clusters of all embeddings."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
