"""Connected components of a table of links between ids of any orderable type.

Every round links each id to the smallest id that it or its neighbours know, then lets ids
skip over intermediate ones, so chains shorten by half and few rounds are needed. Smallest
neighbours come from an aggregation that combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, of every id in the two
    columns of ``links``. NULLs are ignored, and an id linked with itself alone is a
    component of its own."""
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    links = stage_table(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    known = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select("id", F.least("id", "least").alias("component"))
    known = stage_table(known.withColumn("moved", F.col("id") != F.col("component")), "components")
    while not known.where("moved").isEmpty():
        labels = known.select("id", "component")
        # What the neighbours know, told to the id and to its present component.
        told = links.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("heard"))
        told = told.join(labels, "id").select("id", "component", "heard")
        heard = told.select("id", "heard").unionByName(told.select(F.col("component").alias("id"), "heard"))
        best = labels.join(heard.groupBy("id").agg(F.min("heard").alias("heard")), "id").select(
            "id", "component", F.least("component", "heard").alias("best"))
        best = stage_table(best, "component-steps")
        further = best.select(F.col("id").alias("best"), F.col("best").alias("further"))
        known = stage_table(best.join(further, "best").select(
            "id", F.col("further").alias("component"), (F.col("further") != F.col("component")).alias("moved")), "components")
    return known.select("id", "component")
