"""The six pre-aggregations built with the star schema.

They read delivered orders, leave out NULL group keys and keep sums unrounded (the
exact cent total as a double, 0 when a group has no revenue value). The top-10 tables
aggregate first and join the dimension after, so the join carries one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.money import cents_to_amount, round2_even, to_cents
from orderstar.operators.star import delivered

TOP_N = 10


def _revenue_total(alias: str = "revenue"):
    """Unrounded revenue total, 0 when no value is non-NULL."""
    return F.coalesce(cents_to_amount(F.sum(to_cents("net_revenue"))), F.lit(0.0)).alias(alias)


def agg_monthly_revenue(fact: DataFrame) -> DataFrame:
    return (delivered(fact).where(F.col("year_month").isNotNull())
            .groupBy("year_month")
            .agg(F.count("order_id").alias("orders"), _revenue_total()))


def agg_category_revenue(fact: DataFrame) -> DataFrame:
    return (delivered(fact).where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(_revenue_total(), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def agg_top_customers(fact: DataFrame, dim_customers_df: DataFrame, n: int = TOP_N) -> DataFrame:
    spend = (delivered(fact).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(_revenue_total("total_spent")))
    joined = spend.join(dim_customers_df.select("customer_id", "name", "city", "segment"),
                        "customer_id")
    return (joined.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
            .limit(n)
            .select("customer_id", "total_spent", "name", "city", "segment"))


def agg_top_products(fact: DataFrame, dim_products_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per product id, paired with every listing of it; top rows by revenue."""
    per_product = (delivered(fact).where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), _revenue_total()))
    joined = per_product.join(dim_products_df.select("product_id", "product_name", "category"),
                              "product_id")
    return (joined.orderBy(F.col("revenue").desc(), F.col("product_id").asc(),
                           F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last())
            .limit(n)
            .select("product_id", "units", "revenue", "product_name", "category"))


def agg_quarterly_growth(fact: DataFrame) -> DataFrame:
    """Revenue per quarter and its change from the previous listed quarter.

    The window has no partition key, which is safe here: it runs over the per-quarter
    aggregate (a few rows per year), never over fact rows.
    """
    keys = ["order_year", "order_quarter"]
    per_quarter = (delivered(fact)
                   .where(F.col("order_year").isNotNull() & F.col("order_quarter").isNotNull())
                   .groupBy(*keys).agg(_revenue_total("quarterly_revenue")))
    w = Window.orderBy(*keys)
    delta = F.col("quarterly_revenue") - F.lag("quarterly_revenue").over(w)
    return per_quarter.withColumn("delta", round2_even(delta)).orderBy(*keys)


def agg_segment_revenue(fact: DataFrame) -> DataFrame:
    return (delivered(fact).where(F.col("segment").isNotNull())
            .groupBy("segment").agg(_revenue_total("net_revenue")))


PRE_AGGREGATIONS = {
    "agg_monthly_revenue": lambda f, c, p: agg_monthly_revenue(f),
    "agg_category_revenue": lambda f, c, p: agg_category_revenue(f),
    "agg_top_customers": lambda f, c, p: agg_top_customers(f, c),
    "agg_top_products": lambda f, c, p: agg_top_products(f, p),
    "agg_quarterly_growth": lambda f, c, p: agg_quarterly_growth(f),
    "agg_segment_revenue": lambda f, c, p: agg_segment_revenue(f),
}
