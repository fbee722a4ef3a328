"""Table steps for building test inputs and re-pricing orders.

Defects and duplicates are chosen by a rule on the id's digits, never by row position,
so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import digits_key
from orderstar.operators.dedup import keep_last
from orderstar.operators.joins import broadcastable, hot_keys, salted_join

# Defects planted in customer rows: (column, id modulus, remainder).
EMAIL_RULE = (33, 0)
AGE_RULE = (25, 0)
SIGNUP_RULE = (101, 3)
CITY_RULE = (7, 0)
DUPLICATE_RULE = (50, 1)
DUPLICATE_LINE_OFFSET = 1_000_000_000
UNKNOWN_PRODUCT_PRICE = 100.0


def _hit(key, rule) -> F.Column:
    m, r = rule
    return F.pmod(key, F.lit(m)) == r


def inject_defects(customers: DataFrame) -> DataFrame:
    """Bad emails, missing ages, junk signup dates and padded lower-case cities."""
    k = digits_key("customer_id")
    return customers.withColumns({
        "email": F.when(_hit(k, EMAIL_RULE), F.lit("not-an-email")).otherwise(F.col("email")),
        "age": F.when(_hit(k, AGE_RULE), F.lit(None).cast("double")).otherwise(F.col("age")),
        "signup_date": F.when(_hit(k, SIGNUP_RULE), F.lit("not-a-date")).otherwise(F.col("signup_date")),
        "city": F.when(_hit(k, CITY_RULE), F.concat(F.lit("  "), F.lower("city"), F.lit(" ")))
                 .otherwise(F.col("city")),
    })


def append_duplicates(customers: DataFrame) -> DataFrame:
    """Every row, plus a later copy (line_no + 10^9) of rows chosen by the id rule."""
    copies = (customers.where(F.coalesce(_hit(digits_key("customer_id"), DUPLICATE_RULE), F.lit(False)))
              .withColumn("line_no", F.col("line_no") + DUPLICATE_LINE_OFFSET))
    return customers.unionByName(copies)


def price_orders(feed: DataFrame, products: DataFrame,
                 default_price: float = UNKNOWN_PRODUCT_PRICE) -> DataFrame:
    """Revenue recomputed from the latest catalogue listing's price, quantity and the raw
    discount, rounded half to even at two decimals; the default price for an unknown
    product. The catalogue side is reduced to one row per product before the join, and
    best sellers are salted when the catalogue is too large to broadcast."""
    latest = (keep_last(products.where(F.col("product_id").isNotNull()), "product_id", ["line_no"])
              .select("product_id", F.col("sell_price").alias("__price"), F.lit(True).alias("__known")))
    partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = {} if broadcastable(latest) else hot_keys(feed, "product_id", partitions)
    joined = salted_join(feed, latest, "product_id", hot, "left", ["batch_file", "line_no"])
    price = F.when(F.col("__known"), F.col("__price")).otherwise(F.lit(default_price))
    revenue = price * F.col("quantity") * (1 - F.col("discount"))
    return joined.select("batch_file", "line_no", "order_id",
                         (F.rint(revenue * 100) / 100).alias("priced_revenue"))
