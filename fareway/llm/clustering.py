"""Centroid clustering of vectors, with Ptolemaic pivots that rule out most distances.

For pivots p and q, Ptolemy's inequality bounds the distance between a vector v and a centroid c from below:
|vp * cq - vq * cp| / pq. The distances to the pivots are computed once and stored with the vectors, so every
later pass gets its bounds from them alone. Only centroids whose bound does not exceed the best distance so far
are measured, exactly and in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.session import new_work_dir
from fareway.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
WIDTH = 64
SEED = 1
PIVOT_PAIRS = 4
#: Whole components are held within this size, so that squared distances fit 64 bits.
LARGEST = 2**27
#: Relative error that stored pivot distances (32 bits) and their products stay within.
SLACK = 1e-6


def whole_components(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) as integers, held within +-``LARGEST``."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances, row by row or of all rows to one vector."""
    return ((vectors - others) ** 2).sum(axis=-1)


def choose_pivots(starts: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Pairs of different vectors among ``starts``, far apart: each pivot is the farthest from those before it."""
    distinct = np.unique(starts, axis=0)
    chosen, nearest = [0], squared_distances(distinct, distinct[0])
    while len(chosen) < 2 * pairs and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(distinct, distinct[chosen[-1]]))
    return distinct[chosen[: len(chosen) // 2 * 2]].reshape(-1, 2, starts.shape[1])


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot, as (vector, pair, side)."""
    found = [[np.sqrt(squared_distances(vectors, pivot)) for pivot in pair] for pair in pivots]
    return np.array(found).reshape(len(pivots), 2, -1).transpose(2, 0, 1)


def lower_bounds(known: np.ndarray, centroid: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """What the distance of each vector to one centroid is at least, from their pivot distances.

    Every product may be off by ``SLACK`` of itself, and the bound is lowered by that much.
    """
    if not len(pivots):
        return np.zeros(len(known))
    a, b = known[:, :, 0] * centroid[:, 1], known[:, :, 1] * centroid[:, 0]
    apart = np.sqrt(squared_distances(pivots[:, 0], pivots[:, 1]))
    return ((np.abs(a - b) - SLACK * (a + b)) / apart).max(axis=1) * (1 - SLACK)


def nearest_centroids(
    vectors: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smaller one) and its squared distance."""
    to_pivots = pivot_distances(centroids, pivots)
    bounds = np.stack([lower_bounds(known, own, pivots) for own in to_pivots], axis=1)
    cluster = bounds.argmin(axis=1)
    best = squared_distances(vectors, centroids[cluster])
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bounds[:, number] <= np.sqrt(best) * (1 + SLACK)) & (cluster != number))
        distance = squared_distances(vectors[open_rows], centroid)
        nearer = (distance < best[open_rows]) | ((distance == best[open_rows]) & (number < cluster[open_rows]))
        best[open_rows[nearer]], cluster[open_rows[nearer]] = distance[nearer], number
    return cluster, best


def _matrix(column: pa.Array, width: int, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), width)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """Key, whole components and pivot distances of each vector, as bytes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                whole = whole_components(values, scale)
                known = pivot_distances(whole, pivots).astype("<f4").reshape(len(whole), -1)
                columns = [pa.array([row.tobytes() for row in table], pa.binary()) for table in (whole.astype("<i4"), known)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "components", "known"])

    key = vectors.schema[0].dataType.simpleString()
    return vectors.mapInArrow(measure, f"key {key}, components binary, known binary")


def _assigned(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray, sums: bool) -> DataFrame:
    """Each vector's cluster and squared distance, or (``sums``) component sums and sizes per batch and cluster."""
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1), width, "<i4").astype(np.int64)
            known = _matrix(batch.column(2), 2 * len(pivots), "<f4").astype(np.float64).reshape(len(vectors), -1, 2)
            cluster, distance = nearest_centroids(vectors, known, centroids, pivots)
            if sums:
                present = np.unique(cluster)
                totals = [np.append(vectors[cluster == c].sum(axis=0), (cluster == c).sum()) for c in present]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(present, pa.int32()), pa.array([t.tolist() for t in totals], pa.list_(pa.int64()))],
                    ["cluster", "totals"],
                )
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                    ["key", "cluster", "distance"],
                )

    key = measured.schema["key"].dataType.simpleString()
    schema = "cluster int, totals array<bigint>" if sums else f"key {key}, cluster int, distance bigint"
    return measured.mapInArrow(assign, schema)


def _moved(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    parts = _assigned(measured, centroids, pivots, sums=True).select("cluster", F.posexplode("totals").alias("place", "part"))
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect()
    moved, found = centroids.copy(), {(row.cluster, row.place): int(row.total) for row in totals}
    width = centroids.shape[1]
    for cluster in {row.cluster for row in totals}:
        moved[cluster] = [found[cluster, place] // found[cluster, width] for place in range(width)]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    width: int = WIDTH,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of each vector.

    ``vectors`` has a key and an array of numbers, in this order. Only arrays of ``width`` finite numbers take
    part; components become floor(scale * x). Clustering starts from the vectors whose keys have the smallest
    SHA-256 under ``seed`` (fewer vectors give fewer clusters, and vectors without a key come last), so it does
    not depend on how rows are spread. Repeated rows count as often as they occur. An inertia beyond 64 bits is null.
    """
    spark, (key, array) = vectors.sparkSession, vectors.columns[:2]
    finite = F.forall(array, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(key, array).where((F.size(array) == width) & finite)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    starts = kept.orderBy(digest.asc_nulls_last(), array).limit(clusters).collect()
    if not starts:
        empty = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        columns = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split(" ") for c in empty.split(", "))]
        return kept.select(key, *columns)
    centroids = whole_components(np.array([row[1] for row in starts]), scale)
    pivots = choose_pivots(centroids)
    folder = new_work_dir(spark, "clustering")
    _with_pivot_distances(kept, pivots, scale).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    for _ in range(rounds):
        centroids = _moved(measured, centroids, pivots)
    _assigned(measured, centroids, pivots, sums=False).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum")).collect()
    total = sum(row["sum"] for row in sums)
    facts = [
        (row.cluster, *(int(n) if n < 2**63 else None for n in (row["sum"], total)), centroids[row.cluster].tolist())
        for row in sums
    ]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(table), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's cluster, with a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, source_dir, "embeddings").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
