"""Mixing document sources to target weights by Poisson replication.

Each source has a target share of the mixture. The ratio of the text it should supply to
the text it has is its repetition rate, and each of its documents appears a Poisson
distributed number of times with that mean. The numbers come from hashes, so a rerun or a
retried task gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import broadcastable
from orderstar.sources.files import stage_table

FLATTENING = 0.7
LARGEST_RATE = 1_000           # copies of more than this are drawn in several parts


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, flattening: float = FLATTENING,
                     epochs: float = 1.0) -> DataFrame:
    """``source`` and ``rate``, the mean number of copies of its documents.

    ``weights`` has columns ``source`` and ``weight``; sources it lacks, or with a weight
    of 0 or less, are left out of the mixture. Without it, a source weighs its size in
    characters to the power ``flattening``, which lifts small sources. The mixture has
    ``epochs`` times the characters of ``docs``. Documents without a source form one.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).cast("double").alias("size")).where("size > 0")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(flattening)))
    else:
        given = weights.where("weight > 0").select(F.col("source").alias("given_source"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("given_source"))).drop("given_source")
    weighed = stage_table(weighed, "source-weights")
    sums = weighed.agg(F.sum("size"), F.sum("weight")).first()
    whole = sizes.agg(F.sum("size")).first()[0] if weights is not None else sums[0]
    return weighed.select("source", (F.col("weight") / F.lit(sums[1]) * F.lit(whole) * epochs / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... as far as they differ from 1."""
    most = (rate + 12 * F.sqrt(rate) + 25).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln(rate) - F.ln(k)
        return F.struct(log.alias("log"), F.concat(state["steps"], F.array(
            F.element_at(state["steps"], -1) + F.exp(log))).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["steps"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, flattening: float = FLATTENING,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixture in random order: each document as the struct ``doc`` once per copy, with
    ``copy`` counted from 1. A document may have no copy.

    Empty and NULL texts follow the rate of their source, and a source with no text at all
    is left out. Rows that repeat both id and text get equally many copies. The rates are
    broadcast if Spark measures them small enough; otherwise the join splits large sources.
    """
    rates = stage_table(repetition_rates(docs, weights, flattening, epochs)
                        .withColumn("parts", F.ceil(F.col("rate") / LARGEST_RATE).cast("int"))
                        .select(F.col("source").alias("rated"), "parts", poisson_steps(F.col("rate") / F.col("parts")).alias("steps")), "source-rates")
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(F.broadcast(rates) if broadcastable(rates) else rates, F.col("doc.source").eqNullSafe(F.col("rated")))
    draw = F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    uniform = lambda draw: F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    drawn = joined.select("doc", uniform(draw).alias("u"), "steps", "parts", draw.alias("draw"))
    passed = lambda u: F.size(F.filter("steps", lambda step: step <= u))
    # The sum of Poisson distributed numbers is one, too.
    further = F.transform(F.sequence(F.lit(2), F.col("parts")), lambda part: uniform(F.xxhash64(F.col("draw"), part)))
    further = F.aggregate(further, F.lit(0), lambda n, u: n + passed(u))
    copies = drawn.select("doc", "draw", (passed(F.col("u")) + F.when(F.col("parts") > 1, further).otherwise(0)).alias("n")).where("n > 0")
    each = copies.select("doc", "draw", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    order = F.xxhash64(F.lit("order"), F.col("draw"), F.col("copy"))
    return each.select("doc", "copy", order.alias("order")).repartition("order").sortWithinPartitions("order").drop("order")
