"""Days on which a category sold far more or less than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.money import to_cents
from orderstar.operators.star import delivered
from orderstar.sources.files import stage_table

DAYS, LIMIT = 28, 5


def _middle_two(values: Column) -> Column:
    """Twice the median of an array of DAYS whole numbers."""
    ranked = F.sort_array(values)
    return F.get(ranked, F.lit((DAYS - 1) // 2)) + F.get(ranked, F.lit(DAYS // 2))


def daily_revenue_anomalies(fact: DataFrame, limit: float = LIMIT) -> DataFrame:
    """``category``, ``order_date``, ``revenue``, ``usual`` and ``spread`` of unusual days.

    Usual is the median of a category's delivered revenue on the DAYS days before, and spread
    the median distance from it. A day is unusual if it is off by more than ``limit`` times a
    spread above 0. Days without sales count, from the first to the last order date. Medians
    are computed in whole parts of a cent, so the comparison is exact. After the first
    aggregation there is one row per category and day.
    """
    sales = delivered(fact).dropna(subset=["category", "order_date"]).groupBy("category", "order_date").agg(
        F.coalesce(F.sum(to_cents("net_revenue")), F.lit(0)).alias("cents"))
    sales = stage_table(sales, "daily-revenue")
    first, last = sales.agg(F.min("order_date"), F.max("order_date")).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    days = sales.select("category").distinct().select("category", calendar.alias("order_date")).join(
        sales, ["category", "order_date"], "left").fillna(0, ["cents"])

    before = Window.partitionBy("category").orderBy("order_date").rowsBetween(-DAYS, -1)
    days = days.withColumn("before", F.collect_list("cents").over(before)).where(F.size("before") == DAYS)
    days = days.withColumn("usual", _middle_two(F.col("before")))  # in half cents
    distances = F.transform("before", lambda cents: F.abs(2 * cents - F.col("usual")))
    days = days.withColumn("spread", _middle_two(distances))  # in quarter cents
    off = 2 * F.abs(2 * F.col("cents") - F.col("usual"))
    return days.where((F.col("spread") > 0) & (off > limit * F.col("spread"))).select(
        "category", "order_date", (F.col("cents") / 100).alias("revenue"), (F.col("usual") / 200).alias("usual"), (F.col("spread") / 400).alias("spread"))
