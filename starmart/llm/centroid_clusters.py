"""Exact k-means over integer vectors, with centroids filtered by n-simplex projection.

Some points, the pivots, span a simplex. The distances of a vector to them make it
the apex over that simplex: a few coordinates and a height. They are computed once
and stored beside the vector. The distance between two apexes never exceeds that of
their vectors, and with the heights on opposite sides it never falls below it. So a
centroid whose lower bound lies above the least upper bound can't be the nearest;
only the others are compared component by component, in integers.

Each round reads the stored vectors once and sends a count and the component sums of
each cluster per task, whatever the number of vectors in a cluster.

Defined results: vectors that are NULL, of another length, or hold a NULL or
non-finite component are left out, as are those with a component whose scaled value
reaches 2**26, since their squared distances need not fit a long. Repeated rows and
ids count each; a NULL id sorts as an empty one. With fewer vectors than clusters
each starts its own. Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table
from starmart.session import materialize

LARGEST = 1 << 26


def squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of each integer vector to ``point``."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class Simplex:
    """Pivots in general position, and apex coordinates over them."""

    def __init__(self, points: np.ndarray):
        self.pivots = points[:1]
        self.corners = np.zeros((0, 0))  # coordinates of all pivots but the first
        for point in points[1:]:
            apex = self.apexes(point[None])[0]
            # A pivot close to the span of the others would add only rounding errors.
            if apex[-1] > 0.05 * np.linalg.norm(apex):
                self.corners = np.pad(self.corners, ((0, 1), (0, 1)))
                self.corners[-1] = apex
                self.pivots = np.vstack([self.pivots, point])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates over the base and, last, the height of each vector."""
        to = np.stack([squares(vectors, p) for p in self.pivots], axis=1).astype(float)
        flat = np.zeros((len(to), len(self.corners)))
        for i, corner in enumerate(self.corners):  # a corner has zeros after place i
            along = (to[:, 0] + (corner ** 2).sum() - to[:, i + 1]) / 2
            flat[:, i] = (along - (flat[:, :i] * corner[:i]).sum(axis=1)) / corner[i]
        height = np.sqrt(np.maximum(to[:, 0] - (flat ** 2).sum(axis=1), 0))
        return np.column_stack([flat, height])


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray  # integers, one row per centroid
    apexes: np.ndarray

    def possible(self, apexes: np.ndarray) -> np.ndarray:
        """Which centroids (columns) can be the nearest of each apex (rows)."""
        flat = ((apexes[:, None, :-1] - self.apexes[None, :, :-1]) ** 2).sum(axis=2)
        own, other = apexes[:, None, -1], self.apexes[None, :, -1]
        lower, upper = flat + (own - other) ** 2, flat + (own + other) ** 2
        # Rounding moves a bound by far less than this share of the largest one.
        slack = 1e-5 * upper.max(axis=1, keepdims=True)
        return lower <= upper.min(axis=1, keepdims=True) + slack

    def nearest(self, vectors: np.ndarray, apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and the squared distance to it."""
        possible = self.possible(apexes)
        cluster = np.zeros(len(vectors), np.int64)
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        for number, point in enumerate(self.points):
            rows = np.flatnonzero(possible[:, number])
            distance = squares(vectors[rows], point)
            closer = distance < least[rows]  # ties stay with the smaller number
            cluster[rows[closer]] = number
            least[rows[closer]] = distance[closer]
        return cluster, least


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int, scale: int
                    ) -> DataFrame:
    """(id, vector) with each component x as floor(scale * x)."""
    def usable(x):
        # NaN compares as larger than any number.
        return F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False))

    whole = F.when(F.forall(vector_col, usable), F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")))
    return (rows.where(F.size(vector_col) == size)
            .select(F.col(id_col).alias("id"), whole.alias("vector")).where("vector is not null"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    size: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10,
                    seed: str = "3", pivot_rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector: ((id, cluster, distance), final centroids).

    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``.
    A round moves each centroid to the floor of the mean of its vectors. Every
    ``pivot_rounds`` rounds the centroids become the pivots: as long as they have moved
    little, their own heights are small and their bounds tight.
    """
    kept = integer_vectors(rows, id_col, vector_col, size, scale)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(place, "vector").limit(clusters).collect()
    kind = kept.schema["id"].dataType.simpleString()
    if not first:
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")
                           ), np.zeros((0, size), np.int64)
    points = np.array([r["vector"] for r in first], np.int64)

    def projected(vectors: DataFrame, simplex: Simplex) -> DataFrame:
        """The vectors with their apexes, stored."""
        width = len(simplex.pivots)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apexes = simplex.apexes(_matrix(batch.column("vector"), size).astype(np.int64))
                ends = pa.array(np.arange(0, apexes.size + 1, width, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))],
                    ["id", "vector", "apex"])

        return materialize(vectors.mapInArrow(run, f"id {kind}, vector array<int>, apex array<double>"))

    def assign(centroids: Centroids, batch: pa.RecordBatch):
        vectors = _matrix(batch.column("vector"), size).astype(np.int64)
        return vectors, *centroids.nearest(vectors, _matrix(batch.column("apex"), centroids.apexes.shape[1]))

    def totals(stored: DataFrame, centroids: Centroids) -> DataFrame:
        """Component sums of each cluster, with its count as component ``size``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(points), size + 1), np.int64)
            for batch in batches:
                vectors, cluster, _ = assign(centroids, batch)
                for number in range(len(points)):
                    own = vectors[cluster == number]
                    sums[number] += [*own.sum(axis=0), len(own)]
            number, component = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.ravel()) for a in (number, component, sums)],
                ["cluster", "component", "total"])

        return (stored.select("vector", "apex")
                .mapInArrow(run, "cluster bigint, component bigint, total bigint")
                .groupBy("cluster", "component").agg(F.sum("total").alias("total")))

    stored = kept
    for number in range(rounds):
        if number % pivot_rounds == 0:
            simplex = Simplex(points)
            stored = projected(stored.select("id", "vector"), simplex)
        sums = np.zeros((len(points), size + 1), np.int64)
        for cluster, component, total in totals(
                stored, Centroids(points, simplex.apexes(points))).collect():
            sums[cluster, component] = total
        counts = sums[:, size:]
        points = np.where(counts > 0, sums[:, :size] // np.maximum(counts, 1), points)
    last = Centroids(points, simplex.apexes(points))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(last, batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"])

    return stored.mapInArrow(label, f"id {kind}, cluster int, distance bigint"), points


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all embeddings into eight groups, with the spread of each."""
    assigned, points = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    assigned = materialize(assigned)
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, p.tolist())).encode()).hexdigest() for p in points]

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return assigned.select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        of_cluster([spread.get(i, 0) for i in range(len(points))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("bigint").alias("inertia"),
        of_cluster(digests).cast("string").alias("centroid_sha256"))
