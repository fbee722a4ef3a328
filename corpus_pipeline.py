"""Training corpus from a document table: filter, deduplicate, mix and tokenise.

Each stage takes (spark, docs, folder) and returns the documents for the next one, which
reads them from the table that the stage is written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import bpe, line_dedup, line_quality, mixing, near_duplicates
from orderstar.sources.files import stage_table


def _with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like running text, without menu, decoration and notice lines."""
    return _with_size(line_quality.clean_documents(docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words and more that earlier ones hold."""
    return _with_size(line_dedup.dedup_documents(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out by the target weight of their source, shuffled."""
    return mixing.mix_sources(docs).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (binary, four bytes each) and whether they decode to
    its text."""
    tokens = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"), bpe.round_trip(F.col("text")).alias("tokens"))
    return tokens.select("doc_id", "source", "tokens.ids", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                         (F.col("tokens.decoded") == F.col("bytes")).alias("round_trip"))


STAGES = [
    ("quality", filter_quality),
    ("passages", remove_repeated_passages),
    ("near_duplicates", remove_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), f"corpus-{name}")
    return docs
