"""Erasure of the personal data of customers that have been inactive for long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_date
from orderstar.operators.cleaning import UNKNOWN
from orderstar.operators.dedup import key_marks, split_marked
from orderstar.operators.joins import lookup_side, salted_join
from orderstar.operators.star import hot_customers

PERSONAL = ["name", "email", "phone", "city", "age", "signup_date"]


def latest_order_date(order_feed: DataFrame) -> dt.date | None:
    return order_feed.agg(F.max(parse_date("order_date"))).first()[0]


def inactive_customers(customers: DataFrame, order_feed: DataFrame, as_of: dt.date | None, keep_days: int) -> DataFrame:
    """Ids of clean customers whose signup and last order, whatever its status, lie more than
    ``keep_days`` days before ``as_of``. Customers without any valid date stay."""
    orders = order_feed.groupBy("customer_id").agg(F.max(parse_date("order_date")).alias("last_order"))
    days = F.datediff(F.lit(as_of).cast("date"), F.greatest("signup_date", "last_order"))
    return customers.select("customer_id", "signup_date").join(orders, "customer_id", "left").where(days > keep_days).select("customer_id")


def _marked(erased: DataFrame) -> DataFrame:
    return erased.select("customer_id").distinct().withColumn("erased", F.lit(True))


def erase_customers(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Clean customers; of those in ``erased`` only id and segment are left. A column
    ``erased`` tells which."""
    gone = F.coalesce("erased", F.lit(False))
    blank = {c: F.when(~gone, F.col(c)) for c in PERSONAL}
    return customers.join(_marked(erased), "customer_id", "left").withColumns({**blank, "erased": gone}).select(*customers.columns, "erased")


def erase_orders(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """Clean orders; those of ``erased`` customers do not tell where they were shipped. Orders of
    most others stay where they are."""
    marked = _marked(erased)
    others, possible = split_marked(orders, ["customer_id"], key_marks(marked.select("customer_id")))
    hot = hot_customers(possible, marked)
    joined = salted_join(possible, lookup_side(marked), "customer_id", hot, "left", ["order_id", "product_id"])
    city = F.when(F.col("erased"), F.lit(UNKNOWN)).otherwise(F.col("shipping_city"))
    return others.unionByName(joined.withColumn("shipping_city", city).select(*orders.columns))
