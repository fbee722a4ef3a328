"""Dashboard datasets and further order analytics over the star schema.

Money is summed as exact cents (NULL when a group has no revenue value) and rounded half
away from zero. Queries that need a dimension attribute aggregate the fact by the join
key first and join the much smaller per-key result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.money import cents_to_amount, share_pct, to_cents
from orderstar.operators.quantiles import approx_quantiles
from orderstar.operators.star import DELIVERED, delivered

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
TOP_N = 10
TOP_PER_CATEGORY = 3
# A sketch keeps 2 to this power hashes and is exact up to about as many buyers.
SKETCH_SIZE = 14


def _cents():
    return F.sum(to_cents("net_revenue")).alias("cents")


def payment_breakdown(fact: DataFrame) -> DataFrame:
    """Orders and revenue per payment method over all orders (NULL kept)."""
    return (fact.groupBy("payment_method")
            .agg(F.count("order_id").alias("orders"), _cents())
            .select("payment_method", "orders", cents_to_amount("cents").alias("revenue")))


def weekday_heatmap(fact: DataFrame) -> DataFrame:
    """Delivered revenue per calendar month number and weekday, one column per weekday.

    The pivot values are fixed, so Spark needs no extra pass to discover them.
    """
    d = delivered(fact).where(F.col("order_month").isNotNull())
    pivoted = (d.groupBy("order_month").pivot("day_of_week", WEEKDAYS)
               .agg(F.sum(to_cents("net_revenue"))))
    return pivoted.select("order_month", *[cents_to_amount(F.col(w)).alias(w) for w in WEEKDAYS])


def category_share(fact: DataFrame) -> DataFrame:
    """Each category's delivered revenue and its share of the total (exact arithmetic).

    The grand total is a window sum over the per-category aggregate, one row per
    category, never over order rows.
    """
    per_cat = delivered(fact).groupBy("category").agg(_cents())
    total = F.sum("cents").over(Window.partitionBy())
    return (per_cat.withColumn("total", total)
            .select("category", cents_to_amount("cents").alias("revenue"),
                    F.when(F.col("total") != 0, share_pct("cents", "total")).alias("share_pct")))


def category_tier_rollup(fact: DataFrame) -> DataFrame:
    """Delivered revenue by category and price tier with category subtotals and a grand
    total; ``level`` (0 total, 1 category, 2 category and tier) tells a subtotal from a
    real NULL key."""
    return (delivered(fact).rollup("category", "price_tier")
            .agg(_cents(), F.grouping_id().alias("gid"))
            .select(F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
                    .cast("int").alias("level"),
                    "category", "price_tier", cents_to_amount("cents").alias("revenue")))


def _per_customer(fact: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = ["customer_id"] + (extra_keys or [])
    return (delivered(fact).where(F.col("customer_id").isNotNull())
            .groupBy(*keys).agg(F.count("order_id").alias("orders"), _cents()))


def age_group_revenue(fact: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Distinct buyers and delivered revenue per age group of known customers."""
    joined = _per_customer(fact).join(dim_customers_df.select("customer_id", "age_group"), "customer_id")
    return (joined.groupBy("age_group")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("cents").alias("cents"))
            .select("age_group", "customers", cents_to_amount("cents").alias("revenue")))


def top_cities(fact: DataFrame, dim_customers_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """The cities of known customers with the highest delivered revenue."""
    joined = _per_customer(fact).join(dim_customers_df.select("customer_id", "city"), "customer_id")
    per_city = joined.groupBy("city").agg(F.sum("cents").alias("cents"))
    return (per_city.orderBy(F.col("cents").desc_nulls_last(), F.col("city").asc_nulls_last())
            .limit(n).select("city", cents_to_amount("cents").alias("revenue")))


def table_page(df: DataFrame, key: str, page: int, size: int) -> DataFrame:
    """Rows (page - 1) * size + 1 to page * size in ascending key order.

    Each task keeps its first ``page * size`` rows, so the cost grows with the page
    number; for paging through a large table use ``table_page_after``.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be 1 or more")
    return df.orderBy(F.col(key).asc_nulls_first()).offset((page - 1) * size).limit(size)


def table_page_after(df: DataFrame, key: str, after, size: int) -> DataFrame:
    """The ``size`` rows that follow key value ``after`` in ascending key order (the
    first page when ``after`` is None). The filter reaches the scan and each task keeps
    at most ``size`` rows, whatever the position in the table; the key must be unique
    and not NULL."""
    if size < 1:
        raise ValueError("size must be 1 or more")
    rows = df if after is None else df.where(F.col(key) > F.lit(after))
    return rows.orderBy(F.col(key).asc()).limit(size)


def top_products_per_category(fact: DataFrame, n: int = TOP_PER_CATEGORY) -> DataFrame:
    """The products with the highest delivered revenue in each category.

    The ranking window is partitioned by category and runs over per-product aggregates;
    Spark keeps only the top rows per category on each task before the shuffle.
    """
    per_product = (delivered(fact)
                   .where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
                   .groupBy("category", "product_id")
                   .agg(F.sum("quantity").alias("units"), _cents()))
    w = Window.partitionBy("category").orderBy(F.col("cents").desc_nulls_last(), F.col("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "units",
                    cents_to_amount("cents").alias("revenue")))


def customer_order_summary(clean_orders: DataFrame) -> DataFrame:
    """Per customer id of the clean orders: order counts, first and last order date and
    delivered revenue."""
    is_delivered = F.col("status") == DELIVERED
    return (clean_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(is_delivered).alias("delivered_orders"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.sum(F.when(is_delivered, to_cents("revenue"))).alias("cents"))
            .select("customer_id", "orders", "delivered_orders", "first_order_date",
                    "last_order_date", cents_to_amount("cents").alias("delivered_revenue")))


def cohort_revenue(fact: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Delivered revenue and buyers per signup-year cohort and order year."""
    per = _per_customer(fact, ["order_year"])
    joined = per.join(dim_customers_df.select("customer_id", "customer_since_year"), "customer_id")
    return (joined.groupBy("customer_since_year", "order_year")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
                 F.sum("cents").alias("cents"))
            .select("customer_since_year", "order_year", "customers", "orders",
                    cents_to_amount("cents").alias("revenue")))


def approx_distinct_buyers(fact: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per month: exact order count and an estimate of distinct buyers.

    The estimate comes from a theta sketch of the customer ids, within about 1 % for large
    months and exact for small ones, in one aggregation.
    """
    d = delivered(fact).where(F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
    return d.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", sketch_size)).cast("bigint").alias("buyers"))


def approx_revenue_quartiles(clean_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate Q1, median and Q3 of clean order revenue with the exact value count."""
    q = approx_quantiles(clean_orders, "revenue", [0.25, 0.5, 0.75], accuracy)
    return q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "n_values")


# Discount bands, closed on the right; a zero discount has its own band.
DISCOUNT_BANDS = [(0.0, 0.1, "0-10%"), (0.1, 0.2, "10-20%"), (0.2, 0.4, "20-40%"), (0.4, 1.0, "40-100%")]


def discount_band(col: str = "discount"):
    """Band label of a clamped discount; 'none' for 0 and NULL for a missing discount."""
    c = F.col(col)
    expr = F.when(c == 0, "none")
    for lo, hi, label in DISCOUNT_BANDS:
        expr = expr.when((c > lo) & (c <= hi), label)
    return expr


# These take clean orders with financials, one row per order.

def revenue_by_shipping_city(orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per shipping city, the city text trimmed and
    title-cased so spelling variants of one city fall together ('Unknown' kept)."""
    from orderstar.functions.text import normalize_title
    d = delivered(orders).withColumn("shipping_city", normalize_title("shipping_city"))
    return (d.groupBy("shipping_city").agg(F.count("order_id").alias("orders"), _cents())
            .select("shipping_city", "orders", cents_to_amount("cents").alias("revenue")))


def discount_impact(orders: DataFrame) -> DataFrame:
    """Delivered orders, units, revenue and discount given per discount band. Orders given
    away (a discount of 1) have no list price to tell the discount from, so they add none."""
    d = delivered(orders).withColumn("discount_band", discount_band())
    return (d.groupBy("discount_band")
            .agg(F.count("order_id").alias("orders"), F.sum("quantity").alias("units"), _cents(),
                 F.sum(F.when(F.col("discount") < 1, to_cents("discount_amount"))).alias("given"))
            .select("discount_band", "orders", "units", cents_to_amount("cents").alias("revenue"),
                    cents_to_amount("given").alias("discount_given")))


def repeat_purchase_rate(orders: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Per signup-year cohort of known customers: buyers with a delivered order, those
    with two or more, and the repeat share in percent (half away from zero)."""
    per = _per_customer(orders)
    joined = per.join(dim_customers_df.select("customer_id", "customer_since_year"), "customer_id")
    grouped = joined.groupBy("customer_since_year").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"))
    return grouped.select("customer_since_year", "buyers", "repeat_buyers",
                          share_pct("repeat_buyers", "buyers").alias("repeat_pct"))


# Margin bands of a product listing, by margin percent: [lower, upper) and label.
MARGIN_BANDS = [(None, 0, "negative"), (0, 20, "0-20%"), (20, 40, "20-40%"), (40, 60, "40-60%"),
                (60, None, "60%+")]


def margin_band(col: str = "margin_pct"):
    """Band label of a margin percent; NULL for a missing margin."""
    c = F.col(col)
    expr = None
    for lo, hi, label in MARGIN_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def margin_band_revenue(orders: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """Delivered orders and revenue per margin band of the matching product listings
    (an order counts once per listing of its product). Orders are aggregated per product
    before the join."""
    per_product = (delivered(orders).where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count("order_id").alias("orders"), _cents()))
    listings = dim_products_df.select("product_id", margin_band().alias("margin_band"))
    return (per_product.join(listings, "product_id")
            .groupBy("margin_band")
            .agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
            .select("margin_band", "orders", cents_to_amount("cents").alias("revenue")))
