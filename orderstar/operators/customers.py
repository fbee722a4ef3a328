"""What customers buy: scores of every buyer and what is bought next.

Both start from delivered clean orders. One customer, such as a shared guest account, may
hold a large share of all orders, so no step gathers the orders of a customer in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.money import cents_to_amount, to_cents
from orderstar.operators.quantiles import exact_cuts
from orderstar.operators.star import delivered
from orderstar.sources.files import stage_table

SCORES = 5
NEXT_PRODUCTS = 10


def _score(table: DataFrame, column: str) -> Column:
    """1 to SCORES by the share of rows with a lower value. Equal values score alike."""
    cuts = exact_cuts(table, column, SCORES)
    return sum((F.when(F.col(column) > cut, 1).otherwise(0) for cut in cuts), F.lit(1)).cast("int")


def customer_rfm(clean_orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per buyer: days since the latest delivered order, number of orders and revenue, each
    with a score from 1 (worst fifth of the buyers) to 5.

    ``as_of`` defaults to the latest order date; later orders are left out. Orders without
    customer, date or revenue do not count. The scores need only four exact cut values per
    measure, so buyers are never sorted as a whole.
    """
    orders = delivered(clean_orders).dropna(subset=["customer_id", "order_date", "revenue"])
    if as_of is not None:
        orders = orders.where(F.col("order_date") <= F.lit(as_of))
    buyers = stage_table(orders.groupBy("customer_id").agg(
        F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("orders"), F.sum(to_cents("revenue")).alias("cents")), "buyers")
    as_of = as_of or buyers.agg(F.max("latest")).first()[0]
    buyers = buyers.withColumn("age", F.datediff("latest", F.lit(as_of).cast("date")))
    return buyers.select(
        "customer_id", (-F.col("age")).alias("recency_days"), "orders", cents_to_amount("cents").alias("revenue"),
        _score(buyers, "age").alias("recency_score"), _score(buyers, "orders").alias("frequency_score"),
        _score(buyers, "cents").alias("monetary_score"))


def _next_steps(orders: DataFrame) -> DataFrame:
    """``product_id`` and ``next_product_id`` of each order that its customer follows up.

    Orders are put in sequence within each day first; then the last product of a day leads
    to the first one of the customer's next day. A customer has few days, whatever the
    number of orders.
    """
    in_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    steps = orders.select("product_id", F.lead("product_id").over(in_day).alias("next_product_id"))
    days = orders.groupBy("customer_id", "order_date").agg(
        F.min_by("product_id", "order_id").alias("first"), F.max_by("product_id", "order_id").alias("last"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    across = days.select(F.col("last").alias("product_id"), F.lead("first").over(by_day).alias("next_product_id"))
    return steps.unionByName(across).where(F.col("next_product_id").isNotNull())


def next_purchase(clean_orders: DataFrame, n: int = NEXT_PRODUCTS) -> DataFrame:
    """The ``n`` products that buyers of each product most often ordered next, with the
    share of the product's steps and the lift over the next product's share of all steps.

    Customers' delivered orders follow each other by date, then order id. Orders without
    id, customer, product or date do not count.
    """
    needed = ["order_id", "customer_id", "product_id", "order_date"]
    orders = stage_table(delivered(clean_orders).select(*needed).dropna(), "dated-orders")
    pairs = stage_table(_next_steps(orders).groupBy("product_id", "next_product_id").agg(F.count(F.lit(1)).alias("steps")), "next-steps")
    total = pairs.agg(F.sum("steps")).first()[0]
    leaving = pairs.groupBy("product_id").agg(F.sum("steps").alias("leaving"))
    arriving = pairs.groupBy("next_product_id").agg(F.sum("steps").alias("arriving"))
    best = Window.partitionBy("product_id").orderBy(F.desc("steps"), "next_product_id")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    share = F.col("steps") / F.col("leaving")
    return top.join(leaving, "product_id").join(arriving, "next_product_id").select(
        "product_id", "rank", "next_product_id", "steps", share.alias("share"), (share / (F.col("arriving") / F.lit(total))).alias("lift"))
