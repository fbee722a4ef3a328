"""Clusters of embeddings around centroids, with distances read from lookup tables.

Vectors are turned into whole numbers first. A dimension then holds few different values, so
each round tabulates the squared difference between every value that occurs in a dimension
and every centroid. A vector's distances are sums of table entries, one per dimension, which
NumPy gathers for many vectors at once. All arithmetic is exact, so the clusters do not
depend on how the table is partitioned.

Tasks return one sum of vectors per centroid and batch. Only the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table

CLUSTERS, ROUNDS, STEPS, DIMENSIONS = 16, 3, 64, 64
LARGEST = 2 ** 26           # squared distances of longer vectors might not fit 64 bits


def whole_numbers(vector: Column, steps: int) -> Column:
    """floor(steps * x) of each component, held between -LARGEST and LARGEST."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * steps))).cast("int"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector (rows) to each centroid (columns)."""
    sums = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, of_centroids in zip(vectors.T, centroids.T, strict=True):
        occurring, place = np.unique(values, return_inverse=True)
        table = (occurring[:, None] - of_centroids) ** 2
        sums += table[place]
    return sums


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _sums(centroids: np.ndarray) -> Callable:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per centroid and dimension: the sum of the vectors nearest to it, and their number."""
        for batch in batches:
            vectors = _matrix(batch)
            nearest = squared_distances(vectors, centroids).argmin(axis=1)
            clusters = np.unique(nearest)
            totals = np.concatenate([vectors[nearest == c].sum(axis=0) for c in clusters]) if len(clusters) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_pydict({
                "cluster": np.repeat(clusters, centroids.shape[1]).astype(np.int32),
                "dimension": np.tile(np.arange(centroids.shape[1], dtype=np.int32), len(clusters)), "total": totals,
                "n": np.repeat(np.bincount(nearest)[clusters] if len(clusters) else clusters, centroids.shape[1]).astype(np.int64)})
    return sums


def _assign(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_matrix(batch), centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": distances.argmin(axis=1).astype(np.int32),
                                              "distance": distances.min(axis=1)})
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, steps: int = STEPS,
                    dimensions: int = DIMENSIONS, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of each vector, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors take part
    if they have exactly ``dimensions`` components, none of them NULL or not finite. Component
    x counts as floor(steps * x); beyond 2^26 either way it counts as 2^26. The first centroids
    are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. In each round every vector
    joins its nearest centroid, ties going to the smaller number, and centroids move to the
    mean of their vectors, rounded down; those without vectors stay. Repeated rows and rows
    that share an id are vectors of their own. A row without id can belong to a cluster, but
    is a first centroid only if there are too few others. With fewer vectors than ``clusters``
    each one starts a cluster; without any, both results are empty.
    """
    fit = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    held = stage_table(vectors.where(fit).select("vec_id", whole_numbers(F.col("embedding"), steps).alias("numbers")), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = held.orderBy(draw.asc_nulls_last(), "numbers").limit(clusters).select("numbers").collect()
    if not first:
        return held.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []

    centroids = np.array([row.numbers for row in first], np.int64)
    for _ in range(rounds):
        sums = held.select("numbers").mapInArrow(_sums(centroids), "cluster int, dimension int, total long, n long")
        centroids = centroids.copy()
        for row in sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            centroids[row.cluster, row.dimension] = row.total // row.n
    return held.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), centroids.tolist()
