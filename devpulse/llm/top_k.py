"""Exact top-k search by inner product, reading sorted lists without random access.

For each dimension the vectors of a block are listed by their value, and all
lists are read in step: from the top for queries whose value there is
positive, from the bottom where it is negative. What has been read bounds
every vector's score from below, and with the values reached so far from
above. A vector leaves once its upper bound is under the k-th best lower
bound; reading stops when few are left, and their final scores are resolved.

Vectors that are null, or hold a null or non-finite value, take no part.
Vectors only meet others of their own length. Ties go to the smaller key, and
repeated keys are candidates each for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
#: Parts of the lists read before the bounds are compared, and queries compared at once.
DEPTHS, QUERIES_AT_ONCE = (0.125, 0.25, 0.5), 256


def usable(vector: Column) -> Column:
    """Whether all values are there and finite."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


class SortedLists:
    """The vectors of a block, listed by value in every dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._sorted = np.sort(vectors, axis=0)
        self._read: dict[float, tuple[np.ndarray, ...]] = {}

    def read(self, part: float) -> tuple[np.ndarray, ...]:
        """Least and greatest possible values after reading a part of each list from the top, then from the bottom."""
        if part not in self._read:
            x, depth = self.vectors, int(part * len(self.vectors))
            top, bottom = self._sorted[-1 - depth], self._sorted[depth]
            self._read[part] = (np.where(x >= top, x, self._sorted[0]), np.maximum(x, top),
                                np.where(x <= bottom, x, self._sorted[-1]), np.minimum(x, bottom))
        return self._read[part]

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Per query (row), which vectors can still be among its k best."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        alive = np.ones((len(queries), len(self.vectors)), bool)
        if len(self.vectors) <= 4 * k:
            return alive
        for part in DEPTHS:
            low_top, high_top, low_bottom, high_bottom = self.read(part)
            low = up @ low_top.T + down @ low_bottom.T
            high = up @ high_top.T + down @ high_bottom.T
            alive &= high >= np.partition(low, -k, axis=1)[:, -k, None]
            if alive.sum() <= 8 * k * len(queries):
                break
        return alive


def best_of_block(keys: np.ndarray, vectors: np.ndarray, query_keys: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """(query key, key, score) of each query's k best vectors of a block, others than its own."""
    order = np.argsort(keys, kind="stable")
    keys, lists = keys[order], SortedLists(vectors[order])
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[start:start + QUERIES_AT_ONCE]
        for own, query, alive in zip(query_keys[start:], some, lists.candidates(some, k + 1)):
            left = np.flatnonzero(alive & (keys != own))
            scores = lists.vectors[left] @ query
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), own), keys[left[best]], scores[best]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0),) * 3


def top_k(
    vectors: DataFrame, queries: Column, *, k: int = 20, key: str = "vec_id", vector: str = "embedding",
    scale: float = 64.0,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` of the k best matches of each query row.

    Values become whole numbers, floor(``scale`` * value). ``queries`` tells
    the query rows; all rows but a query's own are its candidates. Blocks of
    queries meet blocks of vectors, each pair in a task of its own.
    """
    whole = vectors.filter(queries.isNotNull() | F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), queries.alias("asks"),
        F.col(vector).cast("array<double>").alias("v")).filter(usable(F.col("v"))).withColumn(
        "v", F.transform("v", lambda x: F.floor(x * scale).cast("double"))).withColumn("n", F.size("v"))
    total, asking = vectors.agg(F.count("*"), F.count_if(queries)).first()
    blocks, query_blocks = 1 + total // BLOCK_VECTORS, 1 + asking // BLOCK_QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n, seed: F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(n)).cast("int")
    left = whole.select("key", "v", "n", spread(blocks, 0).alias("block"), every(query_blocks).alias("asked"))
    right = whole.filter("asks").select("key", "v", "n", spread(query_blocks, 1).alias("asked"), every(blocks).alias("block"))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        if not candidates.num_rows or not asked.num_rows:
            rows = (np.empty(0),) * 3
        else:
            rows = best_of_block(candidates["key"].to_numpy(), matrix(candidates), asked["key"].to_numpy(), matrix(asked), k)
        return pa.table({name: pa.array(column.astype(np.int64)) for name, column in zip(("query_id", "key", "score"), rows)})

    near = left.groupBy("n", "block", "asked").cogroup(right.groupBy("n", "block", "asked")).applyInArrow(
        search, "query_id long, key long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return near.withColumn("rank", ranked).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("key").alias(key), "score")
