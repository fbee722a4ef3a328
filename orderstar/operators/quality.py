"""Data-quality views of the order feed: quarantine, duplicate conflicts, orphans and
arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_date
from orderstar.functions.money import cents_to_amount, to_cents
from orderstar.operators.dedup import split_repeated
from orderstar.operators.joins import broadcastable, hot_keys, salted_join
from orderstar.operators.star import DELIVERED
from orderstar.schemas import LOAD_ORDER, ORDER_COLUMNS
from orderstar.session import run_concurrently

# Quarantine reasons, checked in this order; the first that holds is recorded.
QUARANTINE_RULES = [
    ("missing order_id", lambda: F.col("order_id").isNull()),
    ("missing customer_id", lambda: F.col("customer_id").isNull()),
    ("missing product_id", lambda: F.col("product_id").isNull()),
    ("bad order_date", lambda: parse_date("order_date").isNull()),
    ("missing quantity", lambda: F.col("quantity").isNull()),
    ("missing revenue", lambda: F.col("revenue").isNull()),
    ("missing status", lambda: F.col("status").isNull()),
]


def quarantine_reason():
    """The first failing rule's reason, NULL for a valid row."""
    expr = None
    for reason, cond in QUARANTINE_RULES:
        expr = F.when(cond(), reason) if expr is None else expr.when(cond(), reason)
    return expr


def write_split(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write passing rows to ``path/passed=true`` and quarantined rows, with their reason, to
    ``path/passed=false``, replacing earlier ones. Returns both as stored: (valid rows
    unchanged, quarantined rows with a ``reason``).

    Each part is written by its own pass over the feed: one write into both folders would
    first sort all rows by folder, in memory that grows with the size of the input files."""
    tagged = feed.withColumn("reason", quarantine_reason())
    run_concurrently(lambda: tagged.where("reason IS NULL").write.mode("overwrite").parquet(f"{path}/passed=true"),
                     lambda: tagged.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{path}/passed=false"))
    stored = feed.sparkSession.read.schema(tagged.withColumn("passed", F.lit(True)).schema).parquet(path)
    return stored.where("passed").drop("reason", "passed"), stored.where("NOT passed").drop("passed")


def duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Order ids on more than one row: copies, distinct versions, first and last status.

    Ids on one row are set aside first, by a pass over the ids alone. Then two partial
    aggregations: per (order_id, business tuple) and per order_id, so a hot id is combined
    on the map side before any shuffle.
    """
    load_key = F.struct(*[F.col(c) for c in LOAD_ORDER], F.col("status"))
    # The struct minimum and maximum make these sort-based aggregations; leading with a
    # hash of the order id gives the sorts a discriminating 8-byte prefix.
    _, repeated = split_repeated(feed.where(F.col("order_id").isNotNull()), ["order_id"])
    per_version = (repeated.withColumn("__h", F.xxhash64("order_id"))
                   .groupBy("__h", *ORDER_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min(load_key).alias("first"), F.max(load_key).alias("last")))
    per_order = per_version.groupBy("__h", "order_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_order.where(F.col("copies") > 1).select(
        "order_id", "copies", "versions",
        F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status"))


def late_arrivals(feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per arrival month: rows, undated rows, rows later than ``late_days``, largest delay."""
    delay = F.datediff(F.to_date("ingested_at"), parse_date("order_date"))
    return (feed.select(F.date_format("ingested_at", "yyyy-MM").alias("arrival_month"),
                        delay.alias("delay"))
            .groupBy("arrival_month")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("delay").isNull()).alias("undated"),
                 F.count_if(F.col("delay") > late_days).alias("late_rows"),
                 F.max("delay").alias("max_delay_days")))


def orphan_orders(clean_orders: DataFrame, dim_customers_df: DataFrame,
                  dim_products_df: DataFrame) -> DataFrame:
    """Clean orders whose customer or product has no dimension row, per kind and
    delivered flag, with their revenue."""
    known_c = dim_customers_df.select("customer_id").distinct().withColumn("__c", F.lit(True))
    known_p = dim_products_df.select("product_id").distinct().withColumn("__p", F.lit(True))
    orders = clean_orders.select("order_id", "customer_id", "product_id", "status", "revenue")
    partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_c = {} if broadcastable(known_c) else hot_keys(orders, "customer_id", partitions)
    hot_p = {} if broadcastable(known_p) else hot_keys(orders, "product_id", partitions)
    flagged = (salted_join(orders, known_c, "customer_id", hot_c, "left", ["order_id"])
               .transform(lambda df: salted_join(df, known_p, "product_id", hot_p, "left", ["order_id"]))
               .select((F.col("status") == DELIVERED).alias("delivered"), "revenue",
                       F.col("__c").isNull().alias("c_orphan"),
                       F.col("__p").isNull().alias("p_orphan")))
    flagged = flagged.withColumn("delivered", F.coalesce("delivered", F.lit(False)))
    kinds = F.filter(F.array(F.when(F.col("c_orphan"), F.lit("customer")),
                             F.when(F.col("p_orphan"), F.lit("product"))),
                     lambda k: k.isNotNull())
    return (flagged.select(F.explode(kinds).alias("kind"), "delivered", "revenue")
            .groupBy("kind", "delivered")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(to_cents("revenue")).alias("cents"))
            .select("kind", "delivered", "orders", cents_to_amount("cents").alias("revenue")))


def status_transitions(feed: DataFrame) -> DataFrame:
    """Per (first status, latest status) pair of the order rows, normalised: the number
    of orders. One partial aggregation per order id, then a small one per pair."""
    from orderstar.functions.text import normalize_title
    key = F.struct(*[F.col(c) for c in LOAD_ORDER], F.col("status"))
    per_order = (feed.where(F.col("order_id").isNotNull())
                 .withColumn("__h", F.xxhash64("order_id"))
                 .groupBy("__h", "order_id")
                 .agg(F.min(key).alias("first"), F.max(key).alias("latest")))
    return (per_order.select(normalize_title(F.col("first.status")).alias("first_status"),
                             normalize_title(F.col("latest.status")).alias("latest_status"))
            .groupBy("first_status", "latest_status").agg(F.count(F.lit(1)).alias("orders")))
