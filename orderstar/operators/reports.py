"""The ten published reports over the star schema.

All but the status breakdown read delivered orders only. Money is summed as exact
cents and rounded half away from zero (``functions.money``); group keys that are NULL
are kept as their own group. Reports that join a dimension aggregate the fact by the
join key first, so the join moves one row per key instead of one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.money import cents_to_amount, mean_cents_to_amount, to_cents
from orderstar.operators.star import delivered

TOP_N = 10


def _money_aggs(prefix: str = "") -> list[Column]:
    """Cents total and the number of non-NULL revenue values."""
    return [
        F.sum(to_cents("net_revenue")).alias(prefix + "cents"),
        F.count("net_revenue").alias(prefix + "n_rev"),
    ]


def report_total_kpis(fact: DataFrame) -> DataFrame:
    """One row: distinct orders and buyers, revenue, mean order value, units."""
    d = delivered(fact)
    return d.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        *_money_aggs(),
        F.sum("quantity").alias("total_units"),
    ).select(
        "total_orders", "total_customers",
        cents_to_amount("cents").alias("total_revenue"),
        mean_cents_to_amount("cents", "n_rev").alias("avg_order_value"),
        "total_units",
    )


def _grouped_orders_revenue(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("order_id").alias("orders"),
        F.sum(to_cents("net_revenue")).alias("cents"),
    ).select(*keys, "orders", cents_to_amount("cents").alias("revenue"))


def report_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Delivered orders and revenue per year_month, ascending (NULL month first)."""
    return _grouped_orders_revenue(delivered(fact), ["year_month"]).orderBy(
        F.col("year_month").asc_nulls_first())


def report_top_customers(fact: DataFrame, dim_customers_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top customers by delivered spend among customers of the dimension; ties by id."""
    spend = (delivered(fact).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum(to_cents("net_revenue")).alias("cents")))
    joined = spend.join(dim_customers_df.select("customer_id", "name", "city", "segment"),
                        "customer_id")
    return (joined.orderBy(F.col("cents").desc_nulls_last(), F.col("customer_id").asc())
            .limit(n)
            .select("name", "city", "segment", cents_to_amount("cents").alias("total_spent")))


def _product_listing_counts(dim_products_df: DataFrame) -> DataFrame:
    """Per product_id: number of listings and one listing's name and category."""
    return dim_products_df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min(F.struct("product_name", "category")).alias("listing"),
    )


def report_best_selling_products(fact: DataFrame, dim_products_df: DataFrame,
                                 n: int = TOP_N) -> DataFrame:
    """Top products by delivered revenue (not units). Every fact row pairs with every
    listing of its product, so totals are multiplied by the number of listings."""
    per_product = (delivered(fact).where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum("quantity").alias("units"), *_money_aggs()))
    joined = per_product.join(_product_listing_counts(dim_products_df), "product_id")
    k = F.col("listings")
    ranked = joined.select(
        "product_id",
        F.col("listing.product_name").alias("product_name"),
        F.col("listing.category").alias("category"),
        (F.col("units") * k).alias("units_sold"),
        (F.col("cents") * k).alias("cents"),
    )
    return (ranked.orderBy(F.col("cents").desc_nulls_last(), F.col("product_id").asc())
            .limit(n)
            .select("product_name", "category", "units_sold",
                    cents_to_amount("cents").alias("revenue")))


def report_category_analysis(fact: DataFrame) -> DataFrame:
    """Per fact category (NULL kept): orders, units, revenue, mean order value."""
    return (delivered(fact).groupBy("category")
            .agg(F.count("order_id").alias("orders"), F.sum("quantity").alias("units"),
                 *_money_aggs())
            .select("category", "orders", "units",
                    cents_to_amount("cents").alias("revenue"),
                    mean_cents_to_amount("cents", "n_rev").alias("avg_order_value"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()))


def report_quarterly_growth(fact: DataFrame) -> DataFrame:
    """Delivered revenue per year and quarter, ascending; no growth column."""
    keys = ["order_year", "order_quarter"]
    return (delivered(fact).groupBy(*keys)
            .agg(F.sum(to_cents("net_revenue")).alias("cents"))
            .select(*keys, cents_to_amount("cents").alias("quarterly_revenue"))
            .orderBy(F.col("order_year").asc_nulls_first(), F.col("order_quarter").asc_nulls_first()))


def report_status_breakdown(fact: DataFrame) -> DataFrame:
    """Orders and revenue per status over all orders, most orders first."""
    return (_grouped_orders_revenue(fact, ["status"])
            .orderBy(F.col("orders").desc(), F.col("status").asc_nulls_last()))


def report_channel_performance(fact: DataFrame) -> DataFrame:
    """Delivered orders and revenue per channel, highest revenue first."""
    return (_grouped_orders_revenue(delivered(fact), ["channel"])
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("channel").asc_nulls_last()))


def report_customer_segments(fact: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Distinct buyers and delivered revenue per segment of known customers."""
    per_customer = (delivered(fact).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum(to_cents("net_revenue")).alias("cents")))
    joined = per_customer.join(dim_customers_df.select("customer_id", "segment"), "customer_id")
    return (joined.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("cents").alias("cents"))
            .select("segment", "customers", cents_to_amount("cents").alias("revenue")))


def report_price_tier_revenue(fact: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """Delivered orders and revenue per price tier of the matching product listings."""
    per_product = (delivered(fact).where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count("order_id").alias("orders"),
                        F.sum(to_cents("net_revenue")).alias("cents")))
    joined = per_product.join(dim_products_df.select("product_id", "price_tier"), "product_id")
    return (joined.groupBy("price_tier")
            .agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
            .select("price_tier", "orders", cents_to_amount("cents").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("price_tier").asc_nulls_last()))


# Report file names and how each is computed from (fact, dim_customers, dim_products).
REPORTS = {
    "01_total_kpis": lambda f, c, p: report_total_kpis(f),
    "02_monthly_revenue": lambda f, c, p: report_monthly_revenue(f),
    "03_top_10_customers": lambda f, c, p: report_top_customers(f, c),
    "04_best_selling_products": lambda f, c, p: report_best_selling_products(f, p),
    "05_category_analysis": lambda f, c, p: report_category_analysis(f),
    "06_quarterly_growth": lambda f, c, p: report_quarterly_growth(f),
    "07_status_breakdown": lambda f, c, p: report_status_breakdown(f),
    "08_channel_performance": lambda f, c, p: report_channel_performance(f),
    "09_customer_segments": lambda f, c, p: report_customer_segments(f, c),
    "10_price_tier_revenue": lambda f, c, p: report_price_tier_revenue(f, p),
}
