"""Centroid clustering of embeddings with a table of pivot distances.

Every vector's distances to a few fixed pivots are computed once and stored with
it (LAESA).  By the triangle inequality, a centroid is at least as far from a
vector as their distances to any pivot differ, so in each round most centroids
are ruled out from the table alone; only those left are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.tables import read_table, stored

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64  # grid steps of one unit
LARGEST = 1 << 27  # component whose squared distances surely fit 64 bits


def on_grid(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and ``v``, the vector as whole grid steps, for vectors of the right length without null or non-finite parts.

    Vectors with a component beyond ``LARGEST`` steps count as non-finite: no
    64-bit number holds their squared distances.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))  # NaN is larger than any
    return vectors.where((F.size("embedding") == dimensions) & whole).select("vec_id", steps.cast("array<int>").alias("v"))


def _matrix(column: pa.Array, width: int, kind=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _squared(v: np.ndarray, to: np.ndarray) -> np.ndarray:
    apart = v - to
    return np.einsum("ij,ij->i", apart, apart)


def nearest(v: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties: the smaller number), the squared distance, and how many distances were computed."""
    least = np.zeros((len(v), len(centroids)))
    for j, pivot in enumerate(pivots):
        far = np.sqrt(_squared(centroids, pivot).astype(float))
        np.maximum(least, np.abs(to_pivots[:, j, None] - far), out=least)
    least = np.maximum(least * (1 - 1e-9) - 1e-6, 0) ** 2  # rounding never rules out a centroid
    label = least.argmin(axis=1)
    distance = _squared(v, centroids[label])
    computed, first = len(v), label.copy()
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, c] <= distance) & (first != c))
        d = _squared(v[rows], centroid)
        closer = (d < distance[rows]) | ((d == distance[rows]) & (c < label[rows]))
        label[rows[closer]], distance[rows[closer]] = c, d[closer]
        computed += len(rows)
    return label, distance, computed


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
            scale: int = SCALE, seed: str = "1") -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance (squared) of every usable vector of ``vectors`` (vec_id, embedding), and the final centroids.

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256.  Each round moves every centroid to the floor of its vectors' mean;
    one without vectors stays.  See :func:`on_grid` for the vectors left out.
    Repeated rows count each; a null vec_id is no first centroid while others
    are left; fewer vectors than ``clusters`` give fewer centroids, none give no
    rows.  Only centroids and their sums reach the driver.
    """
    grid = stored(on_grid(vectors, dimensions, scale), "grid-vectors")
    start = grid.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v").limit(clusters).collect()
    id_type = grid.schema["vec_id"].dataType.simpleString()
    centroids = np.array([r.v for r in start], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return grid.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    pivots = centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), dimensions)
            table = np.stack([_squared(v, p) for p in pivots], axis=1)
            offsets = pa.array(np.arange(len(v) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))],
                ["vec_id", "v", "pivots"])

    measured = stored(grid.mapInArrow(measure, f"vec_id {id_type}, v array<int>, pivots array<long>"), "pivot-table")

    def assigned(batch: pa.RecordBatch, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v = _matrix(batch.column("v"), dimensions)
        label, distance, _ = nearest(v, np.sqrt(_matrix(batch.column("pivots"), len(pivots), float)), now, pivots)
        return v, label, distance

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], now=centroids) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros_like(now), np.zeros(len(now), np.int64)
            for batch in batches:
                v, label, _ = assigned(batch, now)
                n += np.bincount(label, minlength=len(now))
                for c in np.unique(label):
                    total[c] += v[label == c].sum(axis=0)
            yield pa.RecordBatch.from_pydict({"cluster": list(range(len(now))), "n": n, "total": total.tolist()},
                                             pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

        moved = measured.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(dimensions)]).alias("total"))
        centroids = centroids.copy()
        for r in moved.where("n > 0").collect():
            centroids[r.cluster] = np.array(r.total) // r.n

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, label, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return measured.mapInArrow(final, f"vec_id {id_type}, cluster int, distance long"), centroids


def run_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and squared distance, with the inertia of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    assigned = stored(assigned, "clusters")
    digests = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    per_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in per_cluster)
    facts = spark.createDataFrame([(r.cluster, r.cluster_inertia, total, digests[r.cluster][1]) for r in per_cluster],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
