"""K-means over integer vectors, where bounds from a few cached distances spare most comparisons.

A handful of pivots spans a simplex. The distances of a vector to the pivots, taken once, place it as an apex above
that simplex. Two apexes on the same side are never farther apart than their vectors, and on opposite sides never
nearer. A centroid whose lower bound exceeds another one's upper bound can't be the nearest; what is left is compared
by exact integer distances. Only the sums of each task and cluster are shuffled, whatever the size of a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import read_table, store

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, PIVOTS = 16, 3, 64, 64, 8
#: Squared distances of 64 components below this size fit into 64 bits.
LARGEST = 1 << 27
#: Vectors compared at once within a task.
SLICE = 2_000


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one point."""
    return ((vectors - point) ** 2).sum(axis=1)


class PivotSimplex:
    """Places vectors above the simplex that some of the given points span."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        self.pivots = points[:1]
        while len(self.pivots) < min(most, len(points)):
            self._span()
            height = self.apexes(points)[:, -1]
            if height.max() <= 1e-3 * np.sqrt(max(squared(points, self.pivots[0]).max(), 1)):
                break  # the other points lie in the span of the pivots
            self.pivots = np.append(self.pivots, points[height.argmax()][None], axis=0)
        self._span()

    def _span(self) -> None:
        apart = np.array([squared(self.pivots, p) for p in self.pivots], float)
        gram = (apart[0, 1:, None] + apart[0, None, 1:] - apart[1:, 1:]) / 2
        self.base, self.norms = np.linalg.cholesky(gram), apart[0, 1:]

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates within the span of the pivots, and last the height above it."""
        far = np.stack([squared(vectors, p) for p in self.pivots], axis=1).astype(float)
        inside = (far[:, :1] - far[:, 1:] + self.norms) / 2
        for k, row in enumerate(self.base):  # the base is triangular: each coordinate follows from those before it
            inside[:, k] = (inside[:, k] - (inside[:, :k] * row[:k]).sum(axis=1)) / row[k]
        height = np.sqrt(np.maximum(far[:, 0] - (inside ** 2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (of equal ones the first), its squared distance, and the comparisons made."""
    flat = ((apexes[:, None, :-1] - above[None, :, :-1]) ** 2).sum(axis=2)
    low = flat + (apexes[:, None, -1] - above[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + above[None, :, -1]) ** 2
    # the bounds are rounded, so they get some room
    row, col = np.nonzero(low <= high.min(axis=1, keepdims=True) + 1e-6 * (1 + high.max(axis=1, keepdims=True)))
    apart = np.full(low.shape, np.iinfo(np.int64).max)
    apart[row, col] = ((vectors[row] - centroids[col]) ** 2).sum(axis=1)
    cluster = apart.argmin(axis=1)
    return cluster, apart[np.arange(len(vectors)), cluster], len(row)


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale``, rounded down; other lengths, nulls and non-finite values go."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = vectors.where((F.size("embedding") == dimensions) & finite)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of every usable vector, stored, and the final centroids.

    The first centroids are the vectors whose ids, hashed with SHA-256, come first. Each round replaces a centroid by
    the mean of its vectors, rounded down; one without vectors stays. Of equally near centroids the first counts.
    Repeated rows all count and all come back, a null id is an id like any other, further columns are left out, and
    fewer vectors than ``clusters`` give fewer centroids. An empty table gives no rows. A component of 2^27 or more
    after scaling is an error: exact distances wouldn't fit.
    """
    whole = integer_vectors(vectors.select("vec_id", "embedding"), dimensions, scale)
    first = F.sha2(F.encode(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), "UTF-8"), 256)
    centroids = np.array([r.v for r in whole.orderBy(first, "v").limit(clusters).select("v").collect()], np.int64)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    simplex = PivotSimplex(centroids)
    width = len(simplex.pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"], dimensions)
            if len(v) and np.abs(v).max() >= LARGEST:
                raise OverflowError(f"a component is {np.abs(v).max()} after scaling; it must stay under {LARGEST}")
            above = simplex.apexes(v).ravel()
            ends = np.arange(len(v) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.ListArray.from_arrays(ends, above)], ["vec_id", "v", "apex"])

    placed = store(whole.mapInArrow(place, "vec_id bigint, v array<bigint>, apex array<double>"), "apexes")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        above = simplex.apexes(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                v = _matrix(part["v"], dimensions)
                yield part["vec_id"], v, *nearest(v, _matrix(part["apex"], width), centroids, above)[:2]

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)  # the last column counts
            for _, v, cluster, _ in assigned(batches, centroids):
                for k in np.unique(cluster):
                    total[k] += [*v[cluster == k].sum(axis=0), (cluster == k).sum()]
            at = np.indices(total.shape).reshape(2, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["cluster", "part", "total"])

        parts = placed.select("vec_id", "v", "apex").mapInArrow(sums, "cluster int, part int, total bigint")
        rows = parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        total = {(r.cluster, r.part): int(r.total) for r in rows}
        centroids = np.array([[total[k, j] // n for j in range(dimensions)] if (n := total[k, dimensions]) else c.tolist()
                              for k, c in enumerate(centroids)], np.int64)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return store(placed.mapInArrow(final, "vec_id bigint, cluster int, distance bigint"), "clusters"), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of each vector of the ``embeddings`` table, with its cluster's inertia and centroid."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    inertia = {r.cluster: r.s for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for k, c in enumerate(centroids.tolist())]
    known = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
