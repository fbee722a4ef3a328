"""The batch refresh: ingest, clean, transform, load and report.

Stages hand lazy DataFrames to each other; only the sinks run jobs. The full refresh
writes each heavy intermediate once (the clean tables, then the star) and reads it back,
so later stages never recompute cleaning and the lineage stays short. Every output is
written with replace semantics, so a rerun over the same inputs (also after a stop
midway) leaves the same outputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import resolve_as_of
from orderstar.operators import aggregates, cleaning, erasure, profile, star
from orderstar.operators.changes import table_changes
from orderstar.operators.joins import memory_form
from orderstar.operators.reports import REPORTS
from orderstar.plans.reconciliation import assert_reconciled, report_reconciliation
from orderstar.schemas import (
    CLEAN_CUSTOMER_COLUMNS, CLEAN_ORDER_COLUMNS, CLEAN_PRODUCT_COLUMNS, DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS, FACT_ORDER_COLUMNS, LOAD_ORDER, REQUIRED_COLUMNS,
    STAR_SCHEMAS,
)
from orderstar.session import run_concurrently
from orderstar.sources import files

KINDS = ["customers", "products", "orders"]
CLEAN_NAMES = {"customers": "customers_clean", "products": "products_clean", "orders": "orders_clean"}
STAR_TABLES = ["dim_customers", "dim_products", "fact_orders"]
STAR_COLUMNS = {"dim_customers": DIM_CUSTOMER_COLUMNS, "dim_products": DIM_PRODUCT_COLUMNS,
                "fact_orders": FACT_ORDER_COLUMNS}
CLEAN_COLUMNS = {"customers": CLEAN_CUSTOMER_COLUMNS, "products": CLEAN_PRODUCT_COLUMNS,
                 "orders": CLEAN_ORDER_COLUMNS}
# The fact is stored partitioned by order year, so year filters prune files.
FACT_PARTITION = ["order_year"]
# The list of customers whose personal data must not be stored again.
ERASED = "erased_customers"


class ReportFailure(RuntimeError):
    """One or more reports failed; the others were written."""


# Ingest ---------------------------------------------------------------------------------

def validate(raw: dict[str, DataFrame]) -> None:
    """Check the required columns of customers, products and orders, in that order;
    raise at the first table that lacks any, naming them. No job runs."""
    for kind in KINDS:
        profile.require_columns(raw[kind], _table_name(kind), REQUIRED_COLUMNS[kind])


def _table_name(kind: str) -> str:
    return "order_feed" if kind == "orders" else kind


def ingest_all(raw: dict[str, DataFrame]) -> DataFrame:
    """Validate the three raw tables, then profile them: rows, columns and columns with
    NULLs per table (one aggregation pass per table)."""
    validate(raw)
    return profile.ingest_profile({_table_name(k): raw[k] for k in KINDS})


# Clean ----------------------------------------------------------------------------------

@dataclass
class Cleaned:
    """Clean tables with the statistics they were cleaned by. ``kept_orders`` are the order
    rows left after deduplication, stored once without their load columns."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    median_age: float | None = None
    fences: cleaning.Fences | None = None
    kept_orders: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products, "orders": self.orders}


def clean_all(raw: dict[str, DataFrame]) -> Cleaned:
    """Clean customers, products and orders; the raw frames are not modified."""
    def orders():
        kept = files.stage_table(cleaning.dedup_orders(raw["orders"]).drop(*LOAD_ORDER), "kept-orders")
        return kept, cleaning.iqr_fences(kept, cache=False)

    (customers, median), (kept, fences) = run_concurrently(
        lambda: cleaning.clean_customers_with_median(raw["customers"]), orders)
    return Cleaned(customers, cleaning.clean_products(raw["products"]), cleaning.clean_kept_orders(kept, cleaning.outlier_flag("revenue", fences)),
                   median, fences, kept)


def store_clean(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean the raw tables and store them as Parquet, with the counts of every cleaning step
    beside them as ``cleaning_audit``. Returns rows in and out per table."""
    spark = raw["customers"].sparkSession
    cleaned = clean_all(raw)
    write = lambda df, name: lambda: files.write_parquet(df, f"{out_dir}/{name}")
    audit = lambda: files.write_parquet(cleaning.cleaning_audit(
        raw["customers"], raw["products"], raw["orders"], cleaned.kept_orders, cleaned.fences), f"{out_dir}/cleaning_audit")
    run_concurrently(audit, *(write(df, CLEAN_NAMES[kind]) for kind, df in cleaned.tables().items()))
    stored = {kind: spark.read.parquet(f"{out_dir}/{CLEAN_NAMES[kind]}") for kind in KINDS}
    return clean_counts(raw, Cleaned(**stored))


def erased_customers(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """``customer_id`` and ``erased_on`` of customers erased from ``out_dir``, None if there
    is no such list."""
    path = f"{out_dir}/{ERASED}"
    return spark.read.schema("customer_id string, erased_on date").parquet(path) if files.path_exists(spark, path) else None


def without_erased(cleaned: Cleaned, erased: DataFrame | None) -> Cleaned:
    """The clean tables without personal data of ``erased`` customers."""
    if erased is None:
        return cleaned
    return replace(cleaned, customers=erasure.erase_customers(cleaned.customers, erased).drop("erased"),
                   orders=erasure.erase_orders(cleaned.orders, erased))


def clean_counts(raw: dict[str, DataFrame], cleaned: Cleaned) -> DataFrame:
    """Rows in and out per table. The raw counts and clean counts are single
    aggregations each."""
    spark = cleaned.customers.sparkSession
    rows = []
    for kind in KINDS:
        rows_in = raw[kind].agg(F.count(F.lit(1))).first()[0]
        rows_out = cleaned.tables()[kind].agg(F.count(F.lit(1))).first()[0]
        rows.append((kind, int(rows_in), int(rows_out)))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


# Transform ------------------------------------------------------------------------------

def transform_all(cleaned: Cleaned, as_of: dt.date | str | None = None, stage_fact: bool = False) -> dict[str, DataFrame]:
    """The two dimensions, the order fact and the six pre-aggregations. With ``stage_fact``
    the fact is built once for all of them, otherwise anew for each that is used."""
    dc = star.dim_customers(cleaned.customers, resolve_as_of(as_of))
    dp = star.dim_products(cleaned.products)
    in_memory = memory_form(cleaned.customers)
    hot_p, hot_c = star.join_hot_keys(cleaned.orders, None if in_memory else dc, dp)
    fact = star.fact_orders(cleaned.orders, dc, dp, hot_p, hot_c, in_memory)
    if stage_fact:
        fact = files.stage_table(fact, "fact-orders")
    out = {"dim_customers": dc, "dim_products": dp, "fact_orders": fact}
    for name, build in aggregates.PRE_AGGREGATIONS.items():
        out[name] = build(fact, dc, dp)
    return out


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table with its row count (one aggregation per table)."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, int(df.agg(F.count(F.lit(1))).first()[0])) for name, df in tables.items()]
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


# Load -----------------------------------------------------------------------------------

def warehouse_load(star_tables: dict[str, DataFrame], warehouse_dir: str) -> dict[str, int]:
    """Store the dimensions and the fact as Parquet tables, replacing earlier contents."""
    def write(name):
        part = FACT_PARTITION if name == "fact_orders" else None
        return lambda: files.write_parquet(star_tables[name], f"{warehouse_dir}/{name}", part)

    counts = run_concurrently(*[write(name) for name in STAR_TABLES])
    return dict(zip(STAR_TABLES, counts))


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The stored star, with each table's own column order and types. The schema is
    declared: an empty table has no files to take it from."""
    return {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{warehouse_dir}/{name}").select(*STAR_COLUMNS[name])
            for name in STAR_TABLES}


def warehouse_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Ids added, removed or changed between two stars, as ``operators.changes`` compares
    them, with their ``table_name``."""
    parts = [table_changes(old[name], new[name], STAR_COLUMNS[name][0]).select(F.lit(name).alias("table_name"), "*") for name in STAR_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_export(star_tables: dict[str, DataFrame], reports_dir: str,
                  fail_on_error: bool = False) -> DataFrame:
    """Run the ten reports and write each as one CSV file with a header.

    A failing report is recorded and the others still run. Returns (report, row_count,
    error); with ``fail_on_error`` it raises after trying every report.
    """
    fact = star_tables["fact_orders"]
    dc, dp = star_tables["dim_customers"], star_tables["dim_products"]
    spark = fact.sparkSession

    def export(name, build):
        def run():
            try:
                count = files.write_csv(build(fact, dc, dp), f"{reports_dir}/{name}.csv", single_file=True)
                return (name, count, None)
            except Exception as exc:
                return (name, None, f"{type(exc).__name__}: {exc}")
        return run

    # The reports are independent small jobs; submitting them together keeps the
    # cluster busy while each one is planned.
    rows = run_concurrently(*[export(name, build) for name, build in REPORTS.items()])
    result = spark.createDataFrame(rows, "report string, row_count bigint, error string")
    failed = [r[0] for r in rows if r[2] is not None]
    if fail_on_error and failed:
        raise ReportFailure(f"reports failed: {', '.join(failed)}")
    return result


def read_reports(spark: SparkSession, reports_dir: str) -> dict[str, DataFrame]:
    """The exported reports as text columns, by name."""
    return {name: files.read_csv_strings(spark, f"{reports_dir}/{name}.csv") for name in REPORTS}


def clean_csv_sink(cleaned: Cleaned | dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write the clean tables as CSV audit copies with headers, replacing earlier ones."""
    tables = cleaned.tables() if isinstance(cleaned, Cleaned) else cleaned

    def write(kind):
        return lambda: files.write_csv(tables[kind], f"{out_dir}/{CLEAN_NAMES[kind]}")

    counts = run_concurrently(*[write(k) for k in KINDS])
    return {CLEAN_NAMES[k]: n for k, n in zip(KINDS, counts)}


def read_clean_csv(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """A clean CSV copy read back by header and cast to the clean types."""
    types = CLEAN_TYPES[kind]
    df = files.read_csv_strings(spark, f"{out_dir}/{CLEAN_NAMES[kind]}")
    return df.select(*[F.col(c).cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()])


CLEAN_TYPES = {
    "customers": {"customer_id": "string", "name": "string", "email": "string", "phone": "string",
                  "city": "string", "segment": "string", "age": "double", "signup_date": "date"},
    "products": {"product_id": "string", "product_name": "string", "category": "string",
                 "brand": "string", "cost_price": "double", "sell_price": "double",
                 "margin_pct": "double"},
    "orders": {"order_id": "string", "customer_id": "string", "product_id": "string",
               "order_date": "date", "quantity": "bigint", "discount": "double", "revenue": "double",
               "shipping_city": "string", "status": "string", "channel": "string",
               "payment_method": "string", "is_outlier": "int"},
}


# Full refresh ---------------------------------------------------------------------------

def refresh_star(raw: dict[str, DataFrame], out_dir: str, as_of: dt.date | str | None = None,
                 cleaned: Cleaned | None = None) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Validate and clean the raw tables, store the clean tables and their CSV copies, build
    and store the star. Customers erased from ``out_dir`` stay erased. ``cleaned`` is the result
    of ``clean_all``, if at hand. Returns the stored star and the row count of each stored output."""
    spark = raw["customers"].sparkSession
    validate(raw)
    erased = erased_customers(spark, out_dir)
    cleaned = without_erased(cleaned or clean_all(raw), erased)

    # Stage the clean tables once; everything downstream reads the stored copy. Orders are
    # stored already, unless personal data was taken out of them since.
    def stage(kind):
        path = f"{out_dir}/staging/{CLEAN_NAMES[kind]}"

        def run():
            files.write_parquet(cleaned.tables()[kind], path)
            return path
        return run

    kinds = [k for k in KINDS if k != "orders" or erased is not None]
    paths = run_concurrently(*[stage(k) for k in kinds])
    staged = cleaned.tables() | {k: spark.read.parquet(p).select(*CLEAN_COLUMNS[k]) for k, p in zip(kinds, paths)}
    staged_clean = Cleaned(staged["customers"], staged["products"], staged["orders"],
                           cleaned.median_age, cleaned.fences)
    counts = clean_csv_sink(staged_clean, f"{out_dir}/clean")
    counts |= warehouse_load(transform_all(staged_clean, as_of), f"{out_dir}/warehouse")
    return read_warehouse(spark, f"{out_dir}/warehouse"), counts


def run_full_refresh(raw: dict[str, DataFrame], out_dir: str,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Store the clean tables and the star, export the ten reports, check that they agree.
    Returns (output_name, row_count) per stored output. Every report is tried before the run
    fails because one did, or because they disagree."""
    stored, counts = refresh_star(raw, out_dir, as_of)
    exported = report_export(stored, f"{out_dir}/reports", fail_on_error=True)
    assert_reconciled(report_reconciliation(*(stored[name] for name in ("fact_orders", "dim_customers", "dim_products")),
                                            read_reports(exported.sparkSession, f"{out_dir}/reports")))
    counts |= {r["report"]: r["row_count"] for r in exported.collect()}
    order = [CLEAN_NAMES[k] for k in KINDS] + STAR_TABLES + list(REPORTS)
    return exported.sparkSession.createDataFrame([(n, counts[n]) for n in order], "output_name string, row_count bigint")


# Ad-hoc SQL ----------------------------------------------------------------------------

def register_star(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register the stored star as temporary views named after its tables."""
    for name, df in read_warehouse(spark, warehouse_dir).items():
        df.createOrReplaceTempView(name)
    return list(STAR_TABLES)


def adhoc_sql(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run a user's query (Spark SQL dialect) over the stored star's views."""
    register_star(spark, warehouse_dir)
    return spark.sql(sql)
