"""Cleaning of the raw customer, product and order tables.

Each cleaning recipe is a chain of narrow column rules plus, for customers and orders,
one keyed deduplication (a shuffle on the id). The two global statistics (the median
age and the revenue quartiles) are computed exactly with ``exact_quantiles`` before the
clean plan is returned, so the returned DataFrame is an ordinary lazy plan with the
statistics folded in as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_date
from orderstar.functions.rules import clip_range, invalidate_email, margin_pct, valid_email
from orderstar.functions.text import normalize_title, strip_text
from orderstar.operators.dedup import keep_first, keep_first_of_stored
from orderstar.operators.quantiles import exact_median, exact_quantiles
from orderstar.sources.files import stage_table
from orderstar.schemas import (
    CLEAN_CUSTOMER_COLUMNS, CLEAN_ORDER_COLUMNS, CLEAN_PRODUCT_COLUMNS, LOAD_ORDER,
)

UNKNOWN = "Unknown"
IQR_FACTOR = 1.5


# Customers ----------------------------------------------------------------------------

def dedup_customers(customers: DataFrame) -> DataFrame:
    """First row per customer_id in file order (lowest line_no)."""
    return keep_first(customers, "customer_id", ["line_no"])


def impute_median(df: DataFrame, column: str = "age") -> tuple[DataFrame, float | None]:
    """Fill NULLs of ``column`` with its exact median; returns the frame and the median."""
    median = exact_median(df, column)
    if median is None:
        return df, None
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(median)))), median


def clean_customers_with_median(customers: DataFrame,
                                impute_age: bool = True) -> tuple[DataFrame, float | None]:
    """Clean customers and return the median age that was filled in.

    ``impute_age=False`` leaves missing ages missing and skips the median passes; use it
    only for results that never read ``age``.
    """
    if impute_age:
        kept, median = impute_median(dedup_customers(customers), "age")
    else:
        kept, median = dedup_customers(customers), None
    cleaned = kept.withColumns({
        "email": invalidate_email("email"),
        "signup_date": parse_date("signup_date"),
        "city": normalize_title("city"),
        "segment": strip_text("segment"),
    })
    return cleaned.select(*CLEAN_CUSTOMER_COLUMNS), median


def clean_customers(customers: DataFrame, impute_age: bool = True) -> DataFrame:
    """First row per id, median-filled age, invalid emails nulled, signup date parsed,
    city trimmed and title-cased, segment trimmed."""
    return clean_customers_with_median(customers, impute_age)[0]


# Products -----------------------------------------------------------------------------

def valid_price(col: str = "sell_price"):
    """Keep a price above 0 or a missing one."""
    return F.col(col).isNull() | (F.col(col) > 0)


def drop_invalid_price(products: DataFrame) -> DataFrame:
    return products.where(valid_price())


def fill_constant(df: DataFrame, columns: list[str], value: str = UNKNOWN) -> DataFrame:
    """Replace NULLs of the given text columns with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def clean_products(products: DataFrame) -> DataFrame:
    """Fill missing brands, drop non-positive prices, add margin percent. Repeated
    product ids are kept: the catalogue is not deduplicated."""
    out = fill_constant(drop_invalid_price(products), ["brand"])
    out = out.withColumn("margin_pct", margin_pct("sell_price", "cost_price"))
    return out.select(*CLEAN_PRODUCT_COLUMNS)


# Orders -------------------------------------------------------------------------------

def dedup_orders(feed: DataFrame) -> DataFrame:
    """First row per order_id in load order; NULL order ids form one group."""
    return keep_first_of_stored(feed, "order_id", LOAD_ORDER)


@dataclass(frozen=True)
class Fences:
    """Interquartile outlier fences of a column."""

    q1: float
    q3: float

    @property
    def low(self) -> float:
        return self.q1 - IQR_FACTOR * (self.q3 - self.q1)

    @property
    def high(self) -> float:
        return self.q3 + IQR_FACTOR * (self.q3 - self.q1)


def iqr_fences(df: DataFrame, column: str = "revenue", cache: bool = True) -> Fences | None:
    """Exact Q1 and Q3 (linear interpolation) of the non-NULL values; None if none."""
    (q1, q3), n = exact_quantiles(df, column, [0.25, 0.75], cache=cache)
    return None if n == 0 else Fences(q1, q3)


def outlier_flag(column: str, fences: Fences | None):
    """1 strictly outside the fences, else 0 (NULL values included)."""
    if fences is None:
        return F.lit(0)
    c = F.col(column)
    return F.when((c < fences.low) | (c > fences.high), 1).otherwise(0)


def flag_iqr_outliers(df: DataFrame, column: str = "revenue",
                      fences: Fences | None = None) -> DataFrame:
    """Add ``is_outlier``; drops nothing."""
    if fences is None:
        fences = iqr_fences(df, column)
    return df.withColumn("is_outlier", outlier_flag(column, fences))


def clean_orders_with_fences(feed: DataFrame, stage: bool = True,
                             flag_outliers: bool = True) -> tuple[DataFrame, Fences | None]:
    """Clean order rows and return the revenue fences used for the outlier flag.

    With ``stage`` the kept rows are written once to the shared working folder, so the
    quartile passes and the returned plan read them instead of repeating the dedup
    shuffle. ``flag_outliers=False`` leaves ``is_outlier`` NULL and skips the quartile
    passes (and the staging they need); use it only for results that never read the flag.
    """
    kept = dedup_orders(feed)
    fences = None
    if flag_outliers:
        if stage:
            kept = stage_table(kept.drop(*LOAD_ORDER), "kept-orders")
        fences = iqr_fences(kept, "revenue", cache=not stage)
    flag = outlier_flag("revenue", fences) if flag_outliers else F.lit(None).cast("int")
    return clean_kept_orders(kept, flag), fences


def clean_kept_orders(kept: DataFrame, flag: Column) -> DataFrame:
    """The column rules of ``clean_orders`` on deduplicated rows, ``flag`` being the outlier flag."""
    return kept.withColumns({
        "discount": clip_range("discount", 0.0, 1.0),
        "shipping_city": F.coalesce(F.col("shipping_city"), F.lit(UNKNOWN)),
        "status": normalize_title("status"),
        "is_outlier": flag,
        "order_date": parse_date("order_date"),
    }).select(*CLEAN_ORDER_COLUMNS)


def clean_orders(feed: DataFrame, stage: bool = True, flag_outliers: bool = True) -> DataFrame:
    """First row per order, clamped discount, filled shipping city, normalised status,
    revenue outlier flag (quartiles over the kept rows of every status), parsed date."""
    return clean_orders_with_fences(feed, stage, flag_outliers)[0]


# Audit --------------------------------------------------------------------------------

def cleaning_audit(customers: DataFrame, products: DataFrame, feed: DataFrame,
                   kept_orders: DataFrame | None = None, fences: Fences | None = None) -> DataFrame:
    """Counts documenting every cleaning step as (table_name, metric, value).

    Each table costs one aggregation over its raw rows and one over its kept rows. A caller
    that has deduplicated the feed already passes the stored rows and their fences.
    """
    spark = customers.sparkSession
    kept_c = dedup_customers(customers)
    median = exact_median(kept_c, "age")
    c_in = customers.agg(F.count(F.lit(1))).first()[0]
    c_stats = kept_c.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(~F.coalesce(valid_email("email"), F.lit(False))).alias("bad_email"),
    ).first()
    p_stats = products.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~valid_price()).alias("dropped"),
    ).first()
    o_in = feed.agg(F.count(F.lit(1))).first()[0]
    kept_o = kept_orders if kept_orders is not None else stage_table(dedup_orders(feed), "kept-orders")
    fences = fences or iqr_fences(kept_o, "revenue", cache=False)
    o_stats = kept_o.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("clipped"),
        F.count_if(outlier_flag("revenue", fences) == 1).alias("outliers"),
    ).first()
    rows = [
        ("customers", "rows_in", c_in),
        ("customers", "duplicates_removed", c_in - c_stats["rows_out"]),
        ("customers", "median_age", median),
        ("customers", "emails_invalidated", c_stats["bad_email"]),
        ("customers", "rows_out", c_stats["rows_out"]),
        ("products", "rows_in", p_stats["rows_in"]),
        ("products", "invalid_price_dropped", p_stats["dropped"]),
        ("products", "rows_out", p_stats["rows_in"] - p_stats["dropped"]),
        ("orders", "rows_in", o_in),
        ("orders", "duplicates_removed", o_in - o_stats["rows_out"]),
        ("orders", "discounts_clipped", o_stats["clipped"]),
        ("orders", "outliers", o_stats["outliers"]),
        ("orders", "rows_out", o_stats["rows_out"]),
    ]
    return spark.createDataFrame(
        [(t, m, None if v is None else float(v)) for t, m, v in rows],
        "table_name string, metric string, value double",
    )
