"""Text preparation jobs over a folder of Parquet tables, one function of
``(spark, folder)`` each, with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import (
    bpe, centroid_clusters, hash_forest, licenses, line_dedup, line_quality, mixing, near_duplicates, secret_scan,
    spelling_variants, tensored_minhash, warc,
)
from orderstar.session import fresh_work_path
from orderstar.sources.files import stage_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages and list the records read back from the archives. Digests and
    sizes of responses are those of the payloads read."""
    target = fresh_work_path(spark, "pages-warc")
    warc.write_archives(warc.mark_revisits(_table(spark, folder, "pages")), target, "2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, target)
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"), "record_type", "refers_to")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of each document's token ids, and of the text decoded from them."""
    tokens = bpe.encode_and_decode(_table(spark, folder, "documents"))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that earlier documents hold."""
    done = line_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return done.select("doc.doc_id", F.col("clean_text").alias("text"), "n_removed")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts, all spans as text, and a digest of those that are
    reported wherever they stand."""
    spans = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return spans.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(listed(of_kind(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and near-duplicate group of each document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return line_quality.judge_documents(_table(spark, folder, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return hash_forest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled mixture of all sources in which small sources are repeated."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc.*", "copy")


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding and its squared distance to the centroid, with the sum of
    these distances over the cluster and over all, and a digest of the centroid."""
    found, centroids = centroid_clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    found = stage_table(found, "clusters")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_clusters = spark.createDataFrame(
        [(i, inertia.get(i), sum(inertia.values()), ",".join(map(str, numbers))) for i, numbers in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, numbers string")
    # One row per centroid, so small enough to broadcast at any size of the table.
    return found.join(F.broadcast(of_clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("numbers", 256).alias("centroid_sha256"))


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of all documents, each with the more frequent word it is a variant of."""
    return spelling_variants.group_spellings(_table(spark, folder, "documents"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of three-word shingles and group of each document, and whether it is the one of
    its group that stays."""
    return tensored_minhash.similar_groups(_table(spark, folder, "documents"))
