"""Star schema: customer and product dimensions and the order fact.

The fact denormalises product category, price tier and customer segment with two left
equi-joins. Small dimensions are broadcast, and so are any catalogue and any customer list that
fit into memory, which saves moving all orders. When a dimension is too large for that, the hot ids (one
product or the guest customer may carry a large share of all orders) are salted
(``operators.joins``) so no task gets a hot id's whole order history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import date_parts, resolve_as_of, tenure
from orderstar.functions.rules import age_group, discount_amount, price_tier
from orderstar.operators.joins import broadcastable, fits_in_memory, hot_keys, lookup_side, packed_join, salted_join
from orderstar.schemas import (
    CLEAN_ORDER_COLUMNS, DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_ORDER_COLUMNS,
)

DELIVERED = "Delivered"


def with_age_group(df: DataFrame, column: str = "age") -> DataFrame:
    return df.withColumn("age_group", age_group(column))


def with_tenure(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return df.withColumns(tenure("signup_date", resolve_as_of(as_of)))


def with_price_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("price_tier", price_tier("sell_price"))


def with_date_parts(df: DataFrame, column: str = "order_date") -> DataFrame:
    return df.withColumns(date_parts(column))


def with_financials(df: DataFrame) -> DataFrame:
    """``discount_amount`` and ``net_revenue`` (a copy of revenue, already net of discount)."""
    return df.withColumns({
        "discount_amount": discount_amount("revenue", "discount"),
        "net_revenue": F.col("revenue"),
    })


def dim_customers(clean_customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Clean customers with age group, tenure and signup year; email and phone left out."""
    dim = clean_customers.select("customer_id", "name", "city", "segment", "age", "signup_date")
    return with_tenure(with_age_group(dim), as_of).select(*DIM_CUSTOMER_COLUMNS)


def dim_products(clean_products: DataFrame) -> DataFrame:
    """Clean catalogue rows with their price tier; repeated ids kept."""
    return with_price_tier(clean_products).select(*DIM_PRODUCT_COLUMNS)


def enrich_product(orders: DataFrame, dim_products_df: DataFrame,
                   hot_products: dict | None = None) -> DataFrame:
    """Left join on product_id adding category and price_tier. A product listed twice
    gives its orders two rows; an order without a match keeps one row with NULLs.
    ``hot_products`` (from ``joins.hot_keys``) spreads the best sellers' orders over
    salts."""
    right = dim_products_df.select("product_id", "category", "price_tier")
    right = lookup_side(right, in_memory=not hot_products and fits_in_memory(right))
    return salted_join(orders, right, "product_id", hot_products or {}, "left", ["order_id"])


def enrich_segment(orders: DataFrame, dim_customers_df: DataFrame,
                   hot_customers: dict | None = None, in_memory: str | None = None) -> DataFrame:
    """Left join on customer_id adding the dimension's segment. With ``in_memory`` the
    customers are broadcast in that form and no order moves (see ``joins.memory_form``)."""
    right = dim_customers_df.select("customer_id", "segment")
    if in_memory == "packed":
        return packed_join(orders, right, "customer_id")
    right = lookup_side(right, in_memory == "rows")
    return salted_join(orders, right, "customer_id", hot_customers or {}, "left",
                       ["order_id", "product_id"])


def fact_orders(clean_orders: DataFrame, dim_customers_df: DataFrame | None,
                dim_products_df: DataFrame, hot_products: dict | None = None,
                hot_customers: dict | None = None, customers_in_memory: str | None = None) -> DataFrame:
    """One row per clean order and matching product listing (one row without a match).
    Without the customer dimension the segment is NULL and its join is saved."""
    fact = clean_orders.select(*CLEAN_ORDER_COLUMNS)
    fact = (fact.withColumn("segment", F.lit(None).cast("string")) if dim_customers_df is None
            else enrich_segment(fact, dim_customers_df, hot_customers, customers_in_memory))
    # Customers are the larger dimension. Orders move for them before they get more columns and rows.
    fact = enrich_product(fact, dim_products_df, hot_products)
    # Derived columns come last, so that the joins need not move them.
    return with_financials(with_date_parts(fact)).select(*FACT_ORDER_COLUMNS)


def _hot(orders: DataFrame, dimension: DataFrame | None, key: str) -> dict:
    if dimension is None or broadcastable(dimension):
        return {}
    return hot_keys(orders, key, int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def hot_customers(orders: DataFrame, dim_customers_df: DataFrame | None) -> dict:
    """Hot customer ids of ``orders``, as ``join_hot_keys`` finds them."""
    return _hot(orders, dim_customers_df, "customer_id")


def join_hot_keys(orders: DataFrame, dim_customers_df: DataFrame | None,
                  dim_products_df: DataFrame) -> tuple[dict, dict]:
    """Hot product and customer ids of ``orders`` for the fact's joins, looked up only
    for a dimension too large to broadcast (a broadcast join has no skew to fix)."""
    hot_products = {} if fits_in_memory(dim_products_df) else _hot(orders, dim_products_df, "product_id")
    return hot_products, hot_customers(orders, dim_customers_df)


def delivered(fact: DataFrame) -> DataFrame:
    """Fact rows whose cleaned status is exactly 'Delivered'."""
    return fact.where(F.col("status") == DELIVERED)
