"""Clusters of vectors around centroids, found by searching sorted neighbour lists.

Every centroid lists the others by their distance to it. A vector starts at
some centroid and reads its list; once it finds a closer centroid it goes on
in that one's list, and it stops when the next neighbour lies strictly beyond
twice the vector's distance: no later one can be closer or as close. Each
centroid is compared at most once.

All vectors of a batch search in step. Each task adds up its vectors per
cluster, and only these sums, one row for each cluster and dimension, reach
the driver between rounds.

Vectors that are null, hold a null or non-finite value or have another length
take no part. Values become whole numbers, and all arithmetic on them is
exact; values beyond 2**26 after scaling are an error, since squared distances
would leave 64 bits. Repeated rows count each for itself. An empty table, or
one without usable vectors, gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 26


class NeighbourLists:
    """Centroids as whole numbers, each with the others in order of distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; ties go to the smaller number."""
        total, k = len(vectors), len(self.centroids)
        at, place = np.zeros(total, np.int64), np.zeros(total, np.int64)
        best = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((total, k), bool)
        visited[:, 0] = True
        searching = np.arange(total)
        while len(searching):
            here, there = at[searching], place[searching]
            # Both distances are squared, so twice the distance is four times the value.
            searching = searching[self.apart[here, there] <= 4 * best[searching]]
            found = self.order[at[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, found]
            asked, found = searching[new], found[new]
            visited[asked, found] = True
            distance = ((vectors[asked] - self.centroids[found]) ** 2).sum(axis=1)
            closer = (distance < best[asked]) | (distance == best[asked]) & (found < at[asked])
            asked = asked[closer]
            at[asked], best[asked], place[asked] = found[closer], distance[closer], 0
            searching = searching[place[searching] < k]
        return at, best


def _whole(values: pa.Array, scale: float) -> np.ndarray:
    """floor(scale * value) for each value of the vectors, one vector a row."""
    vectors = np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(vectors) and np.abs(vectors).max() > LARGEST:
        raise ValueError(f"scaled values may not exceed {LARGEST}")
    return vectors.astype(np.int64).reshape(len(values), -1)


def _usable(vectors: DataFrame, vector: str, dimensions: int) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter((F.size(vector) == dimensions) & finite)


def first_centroids(vectors: DataFrame, k: int, dimensions: int, *, key: str, vector: str, scale: float, seed: int) -> np.ndarray:
    """The k vectors whose keys hash lowest."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    rows = _usable(vectors, vector, dimensions).select(drawn.alias("drawn"), F.col(vector).alias("v"))
    table = rows.orderBy("drawn", "v").limit(k).toArrow()
    return _whole(table["v"].combine_chunks(), scale) if table.num_rows else np.empty((0, dimensions), np.int64)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray, *, vector: str, scale: float) -> tuple[np.ndarray, list[int], list[int]]:
    """Per cluster the sum of its vectors, their number and their summed distances."""
    lists = NeighbourLists(centroids)
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 2), np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), scale)
            nearest, distance = lists.nearest(whole)
            np.add.at(sums, nearest, np.column_stack([whole, np.ones_like(nearest), distance]))
        cluster, column = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (cluster, column, sums[cluster, column]))], ["cluster", "part", "total"])

    partial = vectors.select(vector).mapInArrow(add, "cluster long, part long, total long")
    totals = np.zeros((k, dimensions + 2), object)
    for cluster, part, total in partial.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[cluster, part] = int(total)
    return totals[:, :-2], totals[:, -2].tolist(), totals[:, -1].tolist()


def cluster_vectors(
    vectors: DataFrame, k: int, *, rounds: int = 5, dimensions: int = 64, key: str = "vec_id", vector: str = "embedding",
    scale: float = 256.0, seed: int = 2,
) -> DataFrame:
    """``key``, ``cluster``, squared ``distance`` to its centroid, inertia of the cluster and of all, and the centroid's SHA-256.

    In each round the centroids move to the rounded-down mean of their vectors;
    those without vectors stay. ``key`` may repeat.
    """
    used = _usable(vectors, vector, dimensions).select(key, vector)
    centroids = first_centroids(vectors, k, dimensions, key=key, vector=vector, scale=scale, seed=seed)
    inertia: list[int] = []
    if len(centroids):
        for _ in range(rounds):
            sums, sizes, _ = cluster_sums(used, centroids, vector=vector, scale=scale)
            means = [total // size if size else old for total, size, old in zip(sums, sizes, centroids)]
            centroids = np.array(means, np.int64)
        inertia = cluster_sums(used, centroids, vector=vector, scale=scale)[2]
    schema = used.select(
        key, *(F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))),
        F.lit("").alias("centroid_sha256")).schema
    return used.mapInArrow(_assignment(centroids, inertia, scale, schema.names), schema)


def _assignment(
    centroids: np.ndarray, inertia: list[int], scale: float, names: list[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's row of the result."""
    lists = NeighbourLists(centroids)
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], pa.string())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = lists.nearest(_whole(batch.column(1), scale))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(np.array(inertia, np.int64)[cluster]),
                    pa.array(np.full(len(cluster), sum(inertia), np.int64)), digests.take(pa.array(cluster))], names)

    return assign
