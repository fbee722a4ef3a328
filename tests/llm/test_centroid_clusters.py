import hashlib
import math
import random

import numpy as np

from helpers import table
from orderstar.llm import centroid_clusters as c
from orderstar.llm import queries

ROWS = "vec_id long, embedding array<float>, numbers string"


def expected(vectors, clusters=16, rounds=3):
    """Clusters and distances by plain arithmetic, vector by vector."""
    numbers = {k: [math.floor(64 * x) for x in v] for k, v in vectors.items()}
    ranked = sorted(numbers, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [numbers[k] for k in ranked[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, m)), i) for i, m in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in numbers.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[i])] if i in members else m for i, m in enumerate(centroids)]
    return {k: nearest(v)[::-1] for k, v in numbers.items()}, centroids


def as_floats(vector):
    return [float(x) for x in np.array(vector, np.float32)]


def test_matches_plain_arithmetic(spark):
    rng = random.Random(5)
    vectors = {k: as_floats([rng.gauss(k % 5, 1) for _ in range(64)]) for k in range(300)}
    vectors |= {1000 + k: vectors[k] for k in range(20)} | {2000: [-3.0] * 64, 2001: as_floats([1e5] * 64)}
    df = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], ROWS).repartition(7)
    found, centroids = c.cluster_vectors(df)
    assert ({r.vec_id: (r.cluster, r.distance) for r in found.collect()}, centroids) == expected(vectors)


def test_odd_vectors(spark):
    """Only whole vectors of the right length take part, repeated rows each for itself."""
    good = [0.5] * 64
    rows = [(1, good, "a"), (1, good, "a"), (None, good, None), (2, None, ""), (3, [], ""), (4, good[1:], ""), (5, good + [0.5], ""),
            (6, good[1:] + [None], ""), (7, good[1:] + [float("nan")], ""), (8, good[1:] + [float("-inf")], ""), (9, [3e38] * 64, "")]
    found, centroids = c.cluster_vectors(spark.createDataFrame(rows, ROWS))
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (9, 0)]
    assert [32] * 64 in centroids and [c.LARGEST] * 64 in centroids
    none, centroids = c.cluster_vectors(spark.createDataFrame(rows[3:7], ROWS))
    assert none.columns == ["vec_id", "cluster", "distance"] and none.count() == 0 and centroids == []


def test_query_reports_inertia_and_centroids(spark, tmp_path):
    rng = random.Random(6)
    vectors = {k: as_floats([rng.uniform(-1, 1) for _ in range(64)]) for k in range(60)}
    spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], ROWS).write.parquet(f"{tmp_path}/embeddings.parquet")
    nearest, centroids = expected(vectors)
    inertia = {i: sum(d for n, d in nearest.values() if n == i) for i in range(16)}
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in centroids]
    rows = [(k, i, d, inertia[i], sum(inertia.values()), digest[i]) for k, (i, d) in nearest.items()]
    assert table(queries.cluster_vectors(spark, str(tmp_path))) == sorted(rows, key=repr)
