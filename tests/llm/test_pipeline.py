import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline as p
from helpers import odd_documents


def test_stages_over_odd_documents(spark):
    docs = odd_documents(spark).withColumn("n_chars", F.length("text").cast("long"))
    for name, stage in p.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
        assert stage(spark, docs.where("false"), "").count() == 0
    assert p.tokenize(spark, docs, "").where("round_trip").count() == docs.count()


def test_whole_run(spark, sf_small):
    result = p.run(spark, sf_small).collect()
    assert len(result) > 50 and all(r.round_trip for r in result)
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in result)
