"""Distinct buyers of any span of months, from one small stored summary per month.

A summary is a theta sketch of the month's customer ids: exact for few buyers, of bounded size
for many. Sketches of several months can be united and intersected, so every period is
answered without reading orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.operators.star import delivered
from orderstar.sources import files

# Sketches keep 2^14 ids at most (128 KB); estimates are off by about 1 % then.
SKETCH_SIZE = 14
SUMMARY = "year_month string, buyers binary"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``year_month`` and ``buyers`` (a sketch) of every month stored under ``path``."""
    parts = [f"{path}/{p}" for p in files.list_subfolders(spark, path) if files.is_committed(spark, f"{path}/{p}")]
    return spark.read.schema(SUMMARY).parquet(*parts) if parts else spark.createDataFrame([], SUMMARY)


def add_summaries(clean_orders: DataFrame, path: str) -> int:
    """Store a summary of each month of delivered orders that has none yet; those stored
    stay as they are. Returns the number of months added."""
    spark = clean_orders.sparkSession
    orders = delivered(clean_orders).select(F.date_format("order_date", "yyyy-MM").alias("year_month"), "customer_id").dropna()
    orders = orders.join(read_summaries(spark, path), "year_month", "left_anti")
    summaries = orders.groupBy("year_month").agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))
    return files.write_parquet(summaries, f"{path}/part-{len(files.list_subfolders(spark, path)):06d}")


def buyers_any_period(summaries: DataFrame) -> DataFrame:
    """``first_month``, ``last_month``, ``buyers`` and ``returning`` of every span of the
    stored months: estimates of the buyers in it, and of those who had bought before it.

    Spans that begin in the same month are united step by step. A calendar has few months, so
    all this is small however many orders there are.
    """
    # As many values as there are calendar months.
    months = F.array(*(F.lit(row.year_month) for row in summaries.select("year_month").distinct().collect())).cast("array<string>")
    month = F.col("year_month")
    spans = summaries.select(F.explode(F.filter(months, lambda first: first <= month)).alias("first_month"), month.alias("last_month"), "buyers")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.select("first_month", "last_month", F.theta_union_agg("buyers", SKETCH_SIZE).over(so_far).alias("span"))
    earlier = summaries.select(F.explode(F.filter(months, lambda first: first > month)).alias("first_month"), "buyers").groupBy("first_month").agg(
        F.theta_union_agg("buyers", SKETCH_SIZE).alias("earlier"))
    both = F.when(F.col("earlier").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("span", "earlier"))).otherwise(0)
    buyers = F.theta_sketch_estimate("span")
    return spans.join(earlier, "first_month", "left").select(
        "first_month", "last_month", buyers.cast("long").alias("buyers"), F.least(both, buyers).cast("long").alias("returning"))
