"""Connected components of a link table, by alternating large-star and small-star steps.

Each step joins nodes with their smallest neighbour, which is an aggregation with map-side
combine, so a node with very many links is never gathered in one task. The number of steps
grows with the logarithm of the largest component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over (a, b) links with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
    return small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with links, from the
    first two columns of ``links``, whole numbers. Self-links and NULLs are ignored."""
    a, b = (F.col(c) for c in links.columns[:2])
    current = stage_table(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), a.isNotNull() & b.isNotNull())
                          .where("a > b").select("a", "b").distinct(), "links")
    state = None
    while True:
        # An unchanged link table is a set of stars around the smallest nodes.
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select("b", "b").toDF("node", "component").distinct())
        state, current = now, stage_table(_stars(current), "links")
