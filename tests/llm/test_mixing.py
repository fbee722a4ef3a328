import math

import numpy as np
from pyspark.sql import functions as F

from helpers import odd_documents, table
from orderstar.llm import mixing


def test_poisson_steps(spark):
    for rate in (0.01, 1.0, 7.5, 300.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
        want = np.cumsum([math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(steps))])
        assert np.allclose(steps, want) and steps[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, F.lit(None)).otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 3.0), (None, 1.0), ("large", 4.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).select("doc.*", "copy").cache()
    share = {r.source: r["count"] / 30_000 for r in mixed.groupBy("source").count().collect()}
    for source, want in (("small", 3 / 8), (None, 1 / 8), ("large", 4 / 8)):
        assert abs(share[source] - want) < 0.015
    copies = mixed.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    for r in copies:  # a mean of 3.75 copies
        if r["count"] < 7:
            assert abs(r[1] / 3000 - math.exp(-3.75) * 3.75 ** r["count"] / math.factorial(r["count"])) < 0.03
    assert table(mixed) == table(mixing.mix_sources(docs.repartition(7), weights).select("doc.*", "copy"))


def test_a_tiny_source_with_a_large_weight(spark):
    """Each of 20 documents is repeated about 100,000 times."""
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("small").alias("source"))
    counts = [r["count"] for r in mixing.mix_sources(docs, epochs=1e5).groupBy("doc.doc_id").count().collect()]
    assert len(set(counts)) > 10 and all(abs(n - 1e5) < 5 * math.sqrt(1e5) for n in counts)
    assert 0.3 < np.var(counts) / 1e5 < 2.5


def test_odd_documents(spark):
    docs = odd_documents(spark)
    mixed = mixing.mix_sources(docs, epochs=20.0)
    assert {r.doc_id for r in mixed.select("doc.*").collect()} == {None, 1, 2, 3, 4, 5}
    assert mixed.select("doc.*").columns == docs.columns
    assert mixing.mix_sources(docs.where("false")).count() == 0
