"""Price changes: the unit price behind each order next to the product's previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_date
from orderstar.sources.files import stage_table


def price_drift(kept_orders: DataFrame) -> DataFrame:
    """``order_id``, ``product_id``, ``order_date``, ``unit_price``, ``previous_price`` and
    ``price_ratio`` of deduplicated order rows of every status.

    The unit price is what one piece would have cost without the discount; rows that miss a
    value, have no valid date or give everything away are left out. A product's orders follow
    each other by date, then id. They are put in sequence within each day first, and the last
    price of a day leads to the first one of the next day, so a best seller is spread over
    tasks.
    """
    pieces = F.col("quantity") * (1 - F.coalesce("discount", F.lit(0.0)))
    rows = kept_orders.withColumns({"order_date": parse_date("order_date"), "pieces": pieces})
    rows = rows.where("pieces != 0").select("order_id", "product_id", "order_date", (F.col("revenue") / F.col("pieces")).alias("unit_price")).dropna()
    rows = stage_table(rows, "unit-prices")

    in_day = Window.partitionBy("product_id", "order_date").orderBy("order_id")
    later = rows.withColumn("previous_price", F.lag("unit_price").over(in_day)).where("previous_price IS NOT NULL")
    order = F.struct("order_id", "unit_price")
    days = rows.groupBy("product_id", "order_date").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    by_day = Window.partitionBy("product_id").orderBy("order_date")
    first = days.select("first.order_id", "product_id", "order_date", "first.unit_price", F.lag("last.unit_price").over(by_day).alias("previous_price"))
    ratio = F.when(F.col("previous_price") != 0, F.col("unit_price") / F.col("previous_price"))
    return first.unionByName(later).withColumn("price_ratio", ratio)
