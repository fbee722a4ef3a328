"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Each tree gives every vector a string of 63 bits and keeps the strings as a sorted array.
A bit says on which side of a plane the vector lies; planes halve the space between two
vectors drawn from the data. A query descends to the strings that share its longest prefix.
All trees then ascend together, one bit at a time, and with each bit dropped the matching
range of every array grows, until the ranges hold enough candidates. The candidates'
inner products are computed exactly.

Planes group vectors by distance. So that the largest inner products are the shortest
distances, vectors are hashed with one more coordinate, which brings all to equal length.

Vectors are indexed in shards, each a forest that fits in a task; every query visits all
shards, in blocks of queries, and the best of each shard are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table

TREES, BITS = 24, 63
SHARD, QUERIES = 20_000, 20_000
CANDIDATES = 1.5            # matches over all trees, as a multiple of a shard's vectors


class Forest:
    """Sorted hash strings of the rows of ``vectors`` for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        rng = np.random.default_rng(seed)
        pairs = rng.integers(0, len(vectors), (2, trees * BITS))
        planes = vectors[pairs[0]] - vectors[pairs[1]]
        flat = ~planes.any(axis=1)
        planes[flat] = rng.normal(size=(int(flat.sum()), vectors.shape[1]))
        self.planes, self.offsets = planes, np.einsum("ij,ij->i", planes, vectors[pairs[0]] + vectors[pairs[1]]) / 2
        self.vectors, self.trees = vectors, trees
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as whole numbers, first bit highest: one row per tree."""
        out = np.empty((self.trees, len(vectors)), np.int64)
        for t in range(self.trees):
            own = slice(t * BITS, (t + 1) * BITS)
            out[t] = (vectors @ self.planes[own].T > self.offsets[own]) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
        return out

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query the rows that share its longest prefixes, ``enough`` or more over
        all trees (a row counts once per tree)."""
        strings = self.strings(queries)
        lows = np.zeros((self.trees, len(queries)), np.int64)
        highs = np.full((self.trees, len(queries)), len(self.vectors), np.int64)
        climbing = np.arange(len(queries))
        for dropped in range(BITS):
            prefix = strings[:, climbing] >> dropped << dropped
            low = np.stack([np.searchsorted(s, p, "left") for s, p in zip(self.sorted, prefix, strict=True)])
            high = np.stack([np.searchsorted(s, p + (1 << dropped) - 1, "right") for s, p in zip(self.sorted, prefix, strict=True)])
            done = (high - low).sum(axis=0) >= enough
            lows[:, climbing[done]], highs[:, climbing[done]] = low[:, done], high[:, done]
            climbing = climbing[~done]
            if not len(climbing):
                break
        marked = np.zeros(len(self.vectors), bool)
        for q in range(len(queries)):
            for t in range(self.trees):
                marked[self.order[t, lows[t, q]:highs[t, q]]] = True
            yield np.flatnonzero(marked)
            marked[:] = False


def _of_equal_length(held: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with one more coordinate, so that for each query the order of the held vectors
    by distance is that by inner product."""
    held, queries = held / np.abs(held).max(), queries / np.abs(queries).max(axis=1, keepdims=True)
    squares = np.einsum("ij,ij->i", held, held)
    longest = squares.max()
    queries = queries * np.sqrt(longest / np.einsum("ij,ij->i", queries, queries))[:, None]
    return np.column_stack([held, np.sqrt(longest - squares)]), np.column_stack([queries, np.zeros(len(queries))])


def _search(k: int, trees: int, candidates: float) -> Callable:
    def search(group: pa.Table) -> pa.Table:
        ids = group.column("vec_id").to_numpy()
        flat = group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors, asks = flat.reshape(len(ids), -1), group.column("asks").to_numpy()
        found = {"query_id": [], "vec_id": [], "score": []}
        if asks.any() and not asks.all():
            held, held_ids = vectors[~asks], ids[~asks]
            ranked = np.argsort(held_ids, kind="stable")
            held, held_ids = held[ranked], held_ids[ranked]
            repeated = (held_ids[1:] == held_ids[:-1]).any()
            # A row matches once per tree; more rows than the k largest ids have hold k ids besides the query's.
            per_id = np.sort(np.unique(held_ids, return_counts=True)[1])
            enough = max(int(candidates * len(held)), trees * int(per_id[-k - 1:].sum()))
            hashed, hashed_queries = _of_equal_length(held, vectors[asks])
            for query_id, query, rows in zip(ids[asks], vectors[asks], Forest(hashed, trees).candidates(hashed_queries, enough), strict=True):
                rows = rows[held_ids[rows] != query_id]
                scores, row_ids = (held[rows] * query).sum(axis=1), held_ids[rows]
                if repeated and len(rows):
                    first = np.flatnonzero(np.diff(row_ids, prepend=row_ids[0] - 1))
                    scores, row_ids = np.maximum.reduceat(scores, first), row_ids[first]
                best = np.argsort(-scores, kind="stable")[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(row_ids[best])
                found["score"].append(scores[best])
        types = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, types[c]), *parts]).astype(types[c]) for c, parts in found.items()})
    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = TREES, candidates: float = CANDIDATES,
            shard: int = SHARD) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found
    for each row that ``is_query`` selects, among all rows but those with the query's id.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Nearest means
    the largest inner product, ties going to the smaller id. Rows take no part if their id
    or vector is NULL or if the vector is zero or holds a NULL or a number that is not
    finite. All vectors must have the same length. Of queries that share an id one is kept;
    of other rows that share an id, each can be found, but only the nearest is reported.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    fit = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("numbers", lambda x: x != 0)
    rows = vectors.select("vec_id", is_query.alias("asks"), numbers.alias("numbers")).where(F.col("vec_id").isNotNull() & fit)
    rows = stage_table(rows.groupBy("vec_id", F.col("numbers").alias("vector")).agg(F.max("asks").alias("asks")), "vectors")
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n_rows // shard)), max(1, -(-n_queries // QUERIES))
    place = F.xxhash64("vec_id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("vec_id", "vector", F.lit(False).alias("asks"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asking = rows.where("asks").dropDuplicates(["vec_id"]).select(
        "vec_id", "vector", F.lit(True).alias("asks"), every(shards).alias("shard"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    found = held.unionByName(asking).groupBy("shard", "block").applyInArrow(
        _search(k, trees, candidates), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
