"""Structured Streaming over order rows as they arrive.

The stream reduces each micro-batch to the first and the latest row, in load order, of
every order in it, and ``foreachBatch`` writes these rows into their own ``epoch=<id>``
folder, replacing that folder if Spark replays the epoch after a failure. Together with
the checkpoint this makes the log exactly-once: a restart neither loses nor double counts.
The first of an order's first rows is its first row overall, and likewise for the latest,
so the result does not depend on how the stream is cut into micro-batches or on the order
files are picked up. The published views (first rows, monthly delivered revenue, status
breakdown) read that log; ``compact_order_state`` folds the epochs read so far into one
base so the views do not slow down as the log grows.

A row may arrive arbitrarily late and must still count, so every order has to be
remembered for good. The log does that on shared storage: no executor holds one entry per
order in memory, as a keyed streaming aggregation would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.dates import parse_date
from orderstar.functions.money import cents_to_amount, to_cents
from orderstar.functions.text import normalize_title
from orderstar.operators.dedup import repeated_marks, split_marked, split_repeated
from orderstar.operators.star import DELIVERED
from orderstar.plans.incremental import FEED_COLUMNS, FEED_SCHEMA
from orderstar.schemas import LOAD_ORDER
from orderstar.sources import files

_ROW_COLUMNS = [c for c in FEED_COLUMNS if c not in LOAD_ORDER]


def feed_stream(spark: SparkSession, source_dir: str, batch_bytes: int = 1 << 40) -> DataFrame:
    """Order rows read as a stream from Parquet drop files in ``source_dir``, in
    micro-batches of about ``batch_bytes`` (one file at least)."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)


def write_drop_files(feed: DataFrame, dest: str) -> None:
    """Append order rows to ``dest`` as Parquet files, one per partition, so a file stream
    can replay them."""
    feed.select(*FEED_COLUMNS).write.mode("append").parquet(dest)


def _row() -> Column:
    return F.struct(*[F.col(c) for c in LOAD_ORDER], *[F.col(c) for c in _ROW_COLUMNS])


def _ends(rows: DataFrame) -> DataFrame:
    """Per order id: its first and latest row in load order. A hot id is combined on the map side."""
    return rows.groupBy("order_id").agg(F.min(_row()).alias("first"), F.max(_row()).alias("latest"))


def order_state(rows: DataFrame) -> DataFrame:
    """Per non-NULL order id of stored rows: its first and latest row in load order."""
    alone, repeated = split_repeated(rows.where(F.col("order_id").isNotNull()), ["order_id"])
    return alone.select("order_id", _row().alias("first"), _row().alias("latest")).unionByName(_ends(repeated))


def end_rows(rows: DataFrame) -> DataFrame:
    """The rows that are the first or the latest of their non-NULL order id, once each."""
    rows = rows.where(F.col("order_id").isNotNull()).select(*FEED_COLUMNS)
    marks = files.stage_table(repeated_marks(rows, ["order_id"]), "repeated-orders")
    alone, repeated = split_marked(rows, ["order_id"], marks)
    ends = _ends(repeated).select(F.explode(F.array_distinct(F.array("first", "latest"))).alias("row"))
    return alone.unionByName(ends.select("row.*"))


def _epoch_writer(log_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        end_rows(batch).write.mode("overwrite").parquet(f"{log_dir}/epoch={epoch_id}")
    return write


def start_order_state(stream: DataFrame, log_dir: str, checkpoint_dir: str,
                      available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start logging the first and latest row per order of every micro-batch."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_epoch_writer(log_dir)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _epoch_number(name: str) -> int:
    return int(name.split("=", 1)[1])


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return [e for e in files.list_subfolders(spark, folder)
            if e.startswith(prefix) and files.is_committed(spark, f"{folder}/{e}")]


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The newest compacted base (if any) and the committed epochs after it."""
    bases = _committed(spark, f"{log_dir}/_base", "upto=")
    upto = max((_epoch_number(b) for b in bases), default=-1)
    epochs = [e for e in _committed(spark, log_dir, "epoch=") if _epoch_number(e) > upto]
    paths = [f"{log_dir}/{e}" for e in epochs]
    if upto >= 0:
        paths.append(f"{log_dir}/_base/upto={upto}")
    if not paths:
        raise RuntimeError(f"no committed epoch under {log_dir}")
    return spark.read.schema(FEED_SCHEMA).parquet(*paths)


def read_order_state(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current (order_id, first, latest) per order."""
    return order_state(_read_log(spark, log_dir))


def compact_order_state(spark: SparkSession, log_dir: str) -> int:
    """Write the current state as a base covering every committed epoch so far; later
    reads skip those epochs. Nothing is deleted. Returns the number of orders."""
    epochs = _committed(spark, log_dir, "epoch=")
    if not epochs:
        return 0
    base = f"{log_dir}/_base/upto={max(_epoch_number(e) for e in epochs)}"
    files.write_parquet(end_rows(_read_log(spark, log_dir)), base)
    return spark.read.schema(FEED_SCHEMA).parquet(base).select("order_id").distinct().count()


def first_rows(state: DataFrame) -> DataFrame:
    """Each order's first row with all order columns."""
    cols = [F.col(f"first.{c}").alias(c) for c in FEED_COLUMNS if c != "order_id"]
    return state.select("order_id", *cols).select(*FEED_COLUMNS)


def monthly_delivered_revenue(state: DataFrame) -> DataFrame:
    """Per month of the order date: first rows whose normalised status is Delivered."""
    first = first_rows(state)
    counted = first.where((normalize_title("status") == DELIVERED) & parse_date("order_date").isNotNull())
    return (counted.groupBy(F.date_format(parse_date("order_date"), "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(to_cents("revenue")).alias("cents"))
            .select("year_month", "orders", cents_to_amount("cents").alias("revenue")))


def status_breakdown(state: DataFrame) -> DataFrame:
    """Orders and revenue by each order's latest normalised status."""
    latest = state.select(normalize_title(F.col("latest.status")).alias("status"),
                          F.col("latest.revenue").alias("revenue"))
    return (latest.groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(to_cents("revenue")).alias("cents"))
            .select("status", "orders", cents_to_amount("cents").alias("revenue")))
