"""Streaming daily delivered revenue that is final once a day's waiting time is over.

An order row counts for its order day if it arrives at most ``late_days`` days after it. Spark's
state store keeps each order's latest row per day, and a watermark on the arrival times closes
a day as soon as no row can arrive in time. All of the day's orders leave the state in the
same micro-batch, which writes the day's row; the state thus holds open days only.

Days are grouped by their closing time, which runs ahead of the arrival times and may run far
ahead for orders dated in the future. So the arrival times join the stream as rows of their
own: with two watermarks, Spark goes by the slower one.

Rows that do not count are set aside with the reason by a stream of their own. Both streams
continue from their checkpoints; a replayed micro-batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.functions.dates import parse_date
from orderstar.functions.money import cents_to_amount, to_cents
from orderstar.functions.text import normalize_title
from orderstar.operators.star import DELIVERED
from orderstar.plans.incremental import FEED_SCHEMA
from orderstar.schemas import LOAD_ORDER
from orderstar.sources import files

LATE_DAYS = 7
DAILY = "order_date date, orders bigint, revenue double"


def set_aside_reason(late_days: int) -> Column:
    """Why an order row does not count, NULL if it does."""
    day = parse_date("order_date")
    return (F.when(F.col("order_id").isNull(), "missing order_id").when(day.isNull(), "bad order_date")
            .when(F.datediff(F.to_date("ingested_at"), day) > late_days, "late"))


def latest_by_day(stream: DataFrame, late_days: int) -> DataFrame:
    """``closes``, ``order_id`` and ``latest`` (a struct) per order and day, and rows without
    order id that carry the arrival times."""
    arrived, closes = F.to_date("ingested_at"), F.date_add(parse_date("order_date"), late_days + 1)
    latest = F.struct(*LOAD_ORDER, "status", "revenue")

    def rows(counts: Column) -> DataFrame:
        return stream.select(F.when(counts, closes).otherwise(arrived).cast("timestamp").alias("closes"),
                             F.when(counts, F.col("order_id")).alias("order_id"), F.when(counts, latest).alias("latest"))

    orders, arrivals = rows(set_aside_reason(late_days).isNull()), rows(F.lit(False))
    both = orders.withWatermark("closes", "0 seconds").union(arrivals.withWatermark("closes", "0 seconds"))
    return both.groupBy("closes", "order_id").agg(F.max("latest").alias("latest"))


def start_daily_revenue(stream: DataFrame, out_dir: str, checkpoint_dir: str, late_days: int = LATE_DAYS) -> StreamingQuery:
    """Write each day's row to ``out_dir`` when the day closes. ``stream`` holds order rows in
    order of arrival."""
    def write(batch: DataFrame, epoch: int) -> None:
        counted = batch.where(F.col("order_id").isNotNull() & (normalize_title("latest.status") == DELIVERED))
        days = counted.groupBy(F.date_sub("closes", late_days + 1).alias("order_date")).agg(
            F.count(F.lit(1)).alias("orders"), cents_to_amount(F.sum(to_cents("latest.revenue"))).alias("revenue"))
        days.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    return (latest_by_day(stream, late_days).writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write).trigger(availableNow=True).start())


def start_set_aside(stream: DataFrame, out_dir: str, checkpoint_dir: str, late_days: int = LATE_DAYS) -> StreamingQuery:
    """Write the rows that never count to ``out_dir``, with the ``reason``. The row that ends a
    stream belongs to no drop file and is none of them."""
    aside = stream.where("batch_file IS NOT NULL").withColumn("reason", set_aside_reason(late_days)).where("reason IS NOT NULL")
    return aside.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(out_dir, "parquet")


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """``order_date``, ``orders`` and ``revenue`` of the days closed so far."""
    parts = [f"{out_dir}/{p}" for p in files.list_subfolders(spark, out_dir) if files.is_committed(spark, f"{out_dir}/{p}")]
    return spark.read.schema(DAILY).parquet(*parts) if parts else spark.createDataFrame([], DAILY)


def write_end_of_stream(spark: SparkSession, source_dir: str) -> None:
    """Append a row without order that arrives after all others, so that every day closes."""
    end = spark.range(1).select(*(F.lit("9999-01-01" if c == "ingested_at" else None).cast(t).alias(c)
                                  for c, t in (column.split() for column in FEED_SCHEMA.split(", "))))
    end.write.mode("append").parquet(source_dir)
