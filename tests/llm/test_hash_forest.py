import numpy as np
from pyspark.sql import functions as F

from orderstar.llm import hash_forest

VECTORS = "vec_id long, embedding array<float>, shard string"


def brute_force(ids, vectors, queries, k):
    for q in queries:
        scores = (vectors * vectors[q]).sum(axis=1)
        order = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != ids[q])
        yield ids[q], [i for _, i in order[:k]]


def test_recall_on_embeddings(spark, sf_mid):
    rows = spark.read.parquet(sf_mid + "/embeddings.parquet")
    local = rows.orderBy("vec_id").toPandas()
    vectors = np.stack(local.embedding).astype(float)
    found = hash_forest.nearest(rows, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = []
    for query, best in brute_force(local.vec_id.tolist(), vectors, np.flatnonzero(local.vec_id % 20 == 0), 20):
        mine = found[found.query_id == query]
        assert mine["rank"].tolist() == list(range(1, 21))
        assert mine.score.tolist() == sorted(mine.score, reverse=True)
        hits.append(len(set(mine.vec_id) & set(best)) / 20)
    assert np.mean(hits) >= 0.9


def test_few_vectors_ties_and_odd_rows(spark):
    rows = [(0, [1.0, 0.0], "a"), (3, [2.0, 0.0], "a"), (2, [2.0, 0.0], "b"), (1, [-1.0, 5.0], None), (4, None, ""), (5, [0.0, 0.0], ""),
            (6, [float("nan"), 1.0], ""), (7, [None, 1.0], ""), (8, [float("inf"), 1.0], ""), (None, [1.0, 1.0], ""), (20, [0.5, 0.5], "")]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hash_forest.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [
        (0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 20, 0.5), (0, 4, 1, -1.0), (20, 1, 1, 2.0), (20, 2, 2, 1.0), (20, 3, 3, 1.0), (20, 4, 0, 0.5)]
    assert hash_forest.nearest(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_shards_agree_with_one_forest_that_searches_all(spark):
    rng = np.random.default_rng(0)
    rows = [(n, [float(x) for x in v], "") for n, v in enumerate(rng.normal(size=(300, 8)))]
    vectors = spark.createDataFrame(rows, VECTORS)
    results = [{tuple(r)[:3] for r in hash_forest.nearest(vectors, F.col("vec_id") % 20 == 0, candidates=99, shard=s).collect()} for s in (60, 1000)]
    assert results[0] == results[1]


def test_recall_on_vectors_of_differing_length(spark, sf_mid):
    local = spark.read.parquet(sf_mid + "/embeddings.parquet").orderBy("vec_id").toPandas()
    lengths = np.random.default_rng(3).lognormal(0, 0.6, len(local))
    vectors = np.stack(local.embedding).astype(float) * lengths[:, None]
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(local.vec_id, vectors, strict=True)], "vec_id long, embedding array<double>")
    found = hash_forest.nearest(rows, F.col("vec_id") % 20 == 0).toPandas()
    hits = [len(set(found.vec_id[found.query_id == query]) & set(best)) / 20
            for query, best in brute_force(local.vec_id.tolist(), vectors, np.flatnonzero(local.vec_id % 20 == 0), 20)]
    assert np.mean(hits) >= 0.9


def test_repeated_rows_take_no_places(spark):
    rng = np.random.default_rng(1)
    rows = [(n, [float(x) for x in v], "") for n, v in enumerate(rng.normal(size=(60, 8)))]
    near = [(1, [x * (1 + n / 100) for x in rows[0][1]], "") for n in range(30)]
    vectors = spark.createDataFrame(rows + near + rows[2:4] * 25, VECTORS)
    found = hash_forest.nearest(vectors, F.col("vec_id") == 0, candidates=99).orderBy("rank").collect()
    scores = {n: float(np.dot(rows[0][1], v)) for n, v, _ in rows[1:]} | {1: float(np.dot(rows[0][1], near[-1][1]))}
    assert [r.vec_id for r in found] == sorted(scores, key=lambda n: -scores[n])[:20]


def test_equal_vectors_leave_room_for_others(spark):
    rng = np.random.default_rng(2)
    rows = [(n, [8.0] * 8 if n < 18 else [float(x) for x in rng.normal(size=8)], "") for n in range(240)]
    found = hash_forest.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
    assert found.count() == 20
