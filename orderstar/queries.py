"""Named queries over a folder of raw tables.

Each function takes a session and the folder holding ``customers``, ``products``,
``order_feed`` and ``landing_files`` (Parquet) and returns the query's DataFrame. They
are thin: the work is in ``operators``, ``plans``, ``sources`` and ``streaming``. Queries
that write tables put them under the session's shared working folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions import dates, rules, text
from orderstar.operators import (
    aggregates, anomalies, buyers, cleaning, customers, defects, event_fields, forecast, history, insights, prices, profile, quality,
    reports, sessions, star,
)
from orderstar.operators.joins import memory_form
from orderstar.plans import (
    audited_refresh as audited, customer_erasure as customer_erasures, incremental, landing_refresh as landed, pipeline, reconciliation, revenue_ledger,
)
from orderstar.schemas import DATE_PART_COLUMNS
from orderstar.session import fresh_work_path, run_concurrently
from orderstar.sources import landing
from orderstar.sources.files import stage_table
from orderstar.sources.tables import read_checked, read_raw, read_table
from orderstar.streaming import daily_revenue, orders as orders_stream


def _raw(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return read_raw(spark, sf_dir)


def _clean_customers(spark, sf_dir, impute_age=True):
    return cleaning.clean_customers(read_table(spark, sf_dir, "customers"), impute_age)


def _clean_products(spark, sf_dir):
    return cleaning.clean_products(read_table(spark, sf_dir, "products"))


def _clean_orders(spark, sf_dir, flag_outliers=True):
    return cleaning.clean_orders(read_table(spark, sf_dir, "order_feed"), flag_outliers=flag_outliers)


def _dims(spark, sf_dir, as_of=None, impute_age=True):
    dc = star.dim_customers(_clean_customers(spark, sf_dir, impute_age), as_of)
    dp = star.dim_products(_clean_products(spark, sf_dir))
    return dc, dp


def _star(spark, sf_dir, as_of=None, impute_age=False, flag_outliers=False, segment=False):
    """The star schema built from the raw tables.

    The median age and the revenue quartiles need their own passes over the data and
    feed only ``age`` and ``is_outlier``. Reports read neither, so by default they are
    skipped (age stays as loaded, the flag NULL); queries that output those columns ask
    for them. When both are needed they are computed at the same time. The customer
    segment takes an order-sized join and is NULL unless asked for.
    """
    (dc, dp), orders = run_concurrently(lambda: _dims(spark, sf_dir, as_of, impute_age),
                                        lambda: _clean_orders(spark, sf_dir, flag_outliers))
    # Hot ids are looked up on the raw feed: a cheap scan, and a hot id there is hot
    # after cleaning too (the choice only affects balance, never the result).
    in_memory = memory_form(read_table(spark, sf_dir, "customers")) if segment else None
    hot_p, hot_c = star.join_hot_keys(read_table(spark, sf_dir, "order_feed"), dc if segment and not in_memory else None, dp)
    fact = star.fact_orders(orders, dc if segment else None, dp, hot_p, hot_c, in_memory)
    return fact, dc, dp


def _priced_orders(spark, sf_dir):
    """Clean orders with financials, one row per order."""
    return star.with_financials(_clean_orders(spark, sf_dir, flag_outliers=False))


def _today() -> dt.date:
    return dt.date.today()


# Reports ------------------------------------------------------------------------------

def report_total_kpis(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return reports.report_total_kpis(fact)


def report_monthly_revenue(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return reports.report_monthly_revenue(fact)


def report_top_customers(spark, sf_dir):
    fact, dc, _ = _star(spark, sf_dir)
    return reports.report_top_customers(fact, dc)


def report_best_selling_products(spark, sf_dir):
    fact, _, dp = _star(spark, sf_dir)
    return reports.report_best_selling_products(fact, dp)


def report_category_analysis(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return reports.report_category_analysis(fact)


def report_quarterly_growth(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return reports.report_quarterly_growth(fact)


def report_status_breakdown(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return reports.report_status_breakdown(fact)


def report_channel_performance(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return reports.report_channel_performance(fact)


def report_customer_segments(spark, sf_dir):
    fact, dc, _ = _star(spark, sf_dir)
    return reports.report_customer_segments(fact, dc)


def report_price_tier_revenue(spark, sf_dir):
    fact, _, dp = _star(spark, sf_dir)
    return reports.report_price_tier_revenue(fact, dp)


# Pre-aggregations -----------------------------------------------------------------------

def agg_monthly_revenue(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return aggregates.agg_monthly_revenue(fact)


def agg_category_revenue(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return aggregates.agg_category_revenue(fact)


def agg_top_customers(spark, sf_dir):
    fact, dc, _ = _star(spark, sf_dir)
    return aggregates.agg_top_customers(fact, dc)


def agg_top_products(spark, sf_dir):
    fact, _, dp = _star(spark, sf_dir)
    return aggregates.agg_top_products(fact, dp)


def agg_quarterly_growth(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return aggregates.agg_quarterly_growth(fact)


def agg_segment_revenue(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir, segment=True)
    return aggregates.agg_segment_revenue(fact)


# Star schema --------------------------------------------------------------------------

def dim_customers(spark, sf_dir):
    return star.dim_customers(_clean_customers(spark, sf_dir), _today())


def dim_products(spark, sf_dir):
    return star.dim_products(_clean_products(spark, sf_dir))


def fact_orders(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir, _today(), impute_age=True, flag_outliers=True, segment=True)
    return fact


def delivered_orders(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir, _today(), impute_age=True, flag_outliers=True, segment=True)
    return star.delivered(fact)


# Cleaning -----------------------------------------------------------------------------

def clean_customers(spark, sf_dir):
    return _clean_customers(spark, sf_dir)


def clean_products(spark, sf_dir):
    return _clean_products(spark, sf_dir)


def clean_orders(spark, sf_dir):
    return _clean_orders(spark, sf_dir)


# Single cleaning steps ----------------------------------------------------------------

def dedup_keep_first(spark, sf_dir):
    return cleaning.dedup_orders(read_table(spark, sf_dir, "order_feed"))


def impute_median(spark, sf_dir):
    kept = cleaning.dedup_customers(read_table(spark, sf_dir, "customers"))
    return cleaning.impute_median(kept, "age")[0].select("customer_id", "age")


def invalidate_email(spark, sf_dir):
    return read_table(spark, sf_dir, "customers").select(
        "customer_id", "line_no", rules.invalidate_email("email").alias("email"))


def parse_date(spark, sf_dir):
    texts = _distinct_texts(read_table(spark, sf_dir, "order_feed").select(F.col("order_date").alias("raw")),
                            read_table(spark, sf_dir, "customers").select(F.col("signup_date").alias("raw")))
    return texts.select("raw", dates.parse_date("raw").alias("parsed"))


def normalize_title(spark, sf_dir):
    texts = _distinct_texts(read_table(spark, sf_dir, "customers").select(F.col("city").alias("raw")),
                            read_table(spark, sf_dir, "order_feed").select(F.col("status").alias("raw")))
    return texts.select("raw", text.normalize_title("raw").alias("normalized"))


def strip_text(spark, sf_dir):
    texts = _distinct_texts(read_table(spark, sf_dir, "customers").select(F.col("segment").alias("raw")))
    return texts.select("raw", text.strip_text("raw").alias("stripped"))


def fill_constant(spark, sf_dir):
    products = read_table(spark, sf_dir, "products")
    return cleaning.fill_constant(products, ["brand"]).select("product_id", "line_no", "brand")


def drop_invalid_price(spark, sf_dir):
    return cleaning.drop_invalid_price(read_table(spark, sf_dir, "products")).select(
        "product_id", "line_no", "sell_price")


def margin_pct(spark, sf_dir):
    return read_table(spark, sf_dir, "products").select(
        "product_id", "line_no", rules.margin_pct("sell_price", "cost_price").alias("margin_pct"))


def clip_range(spark, sf_dir):
    return read_table(spark, sf_dir, "order_feed").select(
        "batch_file", "line_no", "order_id", rules.clip_range("discount", 0.0, 1.0).alias("discount"))


def flag_iqr_outliers(spark, sf_dir):
    kept = stage_table(cleaning.dedup_orders(read_table(spark, sf_dir, "order_feed")).select("order_id", "revenue"), "kept-orders")
    return cleaning.flag_iqr_outliers(kept, "revenue").select("order_id", "revenue", "is_outlier")


def cleaning_audit(spark, sf_dir):
    raw = _raw(spark, sf_dir)
    return cleaning.cleaning_audit(raw["customers"], raw["products"], raw["orders"])


def _distinct_texts(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("raw").isNotNull()).distinct()


# Single star-schema steps -------------------------------------------------------------

def age_group(spark, sf_dir):
    return star.with_age_group(_clean_customers(spark, sf_dir)).select("customer_id", "age", "age_group")


def customer_tenure(spark, sf_dir):
    return star.with_tenure(_clean_customers(spark, sf_dir, impute_age=False), _today()).select(
        "customer_id", "tenure_days", "customer_since_year")


def price_tier(spark, sf_dir):
    return star.with_price_tier(_clean_products(spark, sf_dir)).select(
        "product_id", "sell_price", "price_tier")


def date_parts(spark, sf_dir):
    return star.with_date_parts(_clean_orders(spark, sf_dir, flag_outliers=False)).select("order_id", "order_date", *DATE_PART_COLUMNS)


def enrich_product(spark, sf_dir):
    dp = star.dim_products(_clean_products(spark, sf_dir))
    hot_p, _ = star.join_hot_keys(read_table(spark, sf_dir, "order_feed"), None, dp)
    return star.enrich_product(_clean_orders(spark, sf_dir, flag_outliers=False), dp, hot_p).select(
        "order_id", "product_id", "category", "price_tier")


def enrich_segment(spark, sf_dir):
    dc = star.dim_customers(_clean_customers(spark, sf_dir, impute_age=False), _today())
    hot_c = star.hot_customers(read_table(spark, sf_dir, "order_feed"), dc)
    return star.enrich_segment(_clean_orders(spark, sf_dir, flag_outliers=False), dc, hot_c).select(
        "order_id", "customer_id", "segment")


def order_financials(spark, sf_dir):
    return star.with_financials(_clean_orders(spark, sf_dir, flag_outliers=False)).select(
        "order_id", "discount_amount", "net_revenue")


# Profiles and validation ----------------------------------------------------------------

def _raw_by_table(spark, sf_dir):
    raw = _raw(spark, sf_dir)
    return {"customers": raw["customers"], "products": raw["products"], "order_feed": raw["orders"]}


def table_profile(spark, sf_dir):
    return profile.table_profile(_raw_by_table(spark, sf_dir))


def null_profile(spark, sf_dir):
    return profile.null_profile(_raw_by_table(spark, sf_dir))


def ingest_all(spark, sf_dir):
    return pipeline.ingest_all(read_checked(spark, sf_dir))


def schema_check(spark, sf_dir):
    return landing.schema_check(read_table(spark, sf_dir, "landing_files"))


def csv_scan(spark, sf_dir):
    return landing.csv_scan_orders(read_table(spark, sf_dir, "landing_files"))


# Data quality -------------------------------------------------------------------------

def quarantine_invalid_orders(spark, sf_dir):
    _, quarantined = quality.write_split(read_table(spark, sf_dir, "order_feed"), fresh_work_path(spark, "checked-orders"))
    return quarantined.select("batch_file", "line_no", "order_id", "reason")


def duplicate_conflicts(spark, sf_dir):
    return quality.duplicate_conflicts(read_table(spark, sf_dir, "order_feed"))


def late_arrivals(spark, sf_dir):
    return quality.late_arrivals(read_table(spark, sf_dir, "order_feed"))


def orphan_orders(spark, sf_dir):
    dc, dp = _dims(spark, sf_dir, _today(), impute_age=False)
    orders = _clean_orders(spark, sf_dir, flag_outliers=False).select("order_id", "customer_id", "product_id", "status", "revenue")
    return quality.orphan_orders(stage_table(orders, "clean-orders"), dc, dp)


def price_orders(spark, sf_dir):
    return defects.price_orders(read_table(spark, sf_dir, "order_feed"),
                                read_table(spark, sf_dir, "products"))


def inject_defects(spark, sf_dir):
    return defects.inject_defects(read_table(spark, sf_dir, "customers"))


def append_duplicates(spark, sf_dir):
    return defects.append_duplicates(read_table(spark, sf_dir, "customers"))


# Dashboard datasets and further analytics ---------------------------------------------------

def payment_breakdown(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return insights.payment_breakdown(fact)


def weekday_heatmap(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return insights.weekday_heatmap(fact)


def category_share(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return insights.category_share(fact)


def category_tier_rollup(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return insights.category_tier_rollup(fact)


def age_group_revenue(spark, sf_dir):
    fact, dc, _ = _star(spark, sf_dir, impute_age=True)
    return insights.age_group_revenue(fact, dc)


def top_cities(spark, sf_dir):
    fact, dc, _ = _star(spark, sf_dir)
    return insights.top_cities(fact, dc)


# Page shown by the table_page query.
TABLE_PAGE, TABLE_PAGE_SIZE = 2, 50


def table_page(spark, sf_dir):
    return insights.table_page(dim_customers(spark, sf_dir), "customer_id", TABLE_PAGE, TABLE_PAGE_SIZE)


def top_products_per_category(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return insights.top_products_per_category(fact)


def customer_order_summary(spark, sf_dir):
    return insights.customer_order_summary(_clean_orders(spark, sf_dir, flag_outliers=False))


def cohort_revenue(spark, sf_dir):
    fact, dc, _ = _star(spark, sf_dir)
    return insights.cohort_revenue(fact, dc)


def approx_distinct_buyers(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return insights.approx_distinct_buyers(fact)


def approx_revenue_quartiles(spark, sf_dir):
    return insights.approx_revenue_quartiles(_clean_orders(spark, sf_dir, flag_outliers=False))


# Pipeline stages ----------------------------------------------------------------------

def clean_all(spark, sf_dir):
    return pipeline.store_clean(_raw(spark, sf_dir), fresh_work_path(spark, "clean"))


def transform_all(spark, sf_dir):
    cleaned = pipeline.clean_all(_raw(spark, sf_dir))
    return pipeline.row_counts(pipeline.transform_all(cleaned, _today(), stage_fact=True))


def warehouse_load(spark, sf_dir):
    cleaned = pipeline.clean_all(_raw(spark, sf_dir))
    star_tables = pipeline.transform_all(cleaned, _today())
    written = pipeline.warehouse_load(star_tables, fresh_work_path(spark, "warehouse"))
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")


def report_export(spark, sf_dir):
    cleaned = pipeline.clean_all(_raw(spark, sf_dir))
    out = fresh_work_path(spark, "report-export")
    pipeline.warehouse_load(pipeline.transform_all(cleaned, _today()), f"{out}/warehouse")
    stored = pipeline.read_warehouse(spark, f"{out}/warehouse")
    return pipeline.report_export(stored, f"{out}/reports")


def clean_csv_sink(spark, sf_dir):
    written = pipeline.clean_csv_sink(pipeline.clean_all(_raw(spark, sf_dir)),
                                      fresh_work_path(spark, "clean-csv"))
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")


def run_full_refresh(spark, sf_dir):
    return pipeline.run_full_refresh(read_checked(spark, sf_dir), fresh_work_path(spark, "full-refresh"), _today())


def audited_refresh(spark, sf_dir):
    return audited.audited_refresh(_raw(spark, sf_dir), fresh_work_path(spark, "audited-refresh"), _today())


def customer_erasure(spark, sf_dir):
    return customer_erasures.erase_inactive_customers(_raw(spark, sf_dir), fresh_work_path(spark, "erasure"), run_date=_today())


def landing_refresh(spark, sf_dir):
    return landed.landing_refresh(read_table(spark, sf_dir, "landing_files"), fresh_work_path(spark, "landing-refresh"), _today())


def report_reconciliation(spark, sf_dir):
    fact, dc, dp = _star(spark, sf_dir)
    return reconciliation.report_reconciliation(stage_table(fact, "fact-orders"), dc, dp)


def warehouse_changes(spark, sf_dir):
    """What a move from dropped files to the loaded tables changes in the stored star."""
    out, as_of = fresh_work_path(spark, "warehouse-changes"), _today()
    landed.landing_refresh(read_table(spark, sf_dir, "landing_files"), f"{out}/old", as_of)
    pipeline.warehouse_load(pipeline.transform_all(pipeline.clean_all(_raw(spark, sf_dir)), as_of), f"{out}/new/warehouse")
    return pipeline.warehouse_changes(*(pipeline.read_warehouse(spark, f"{out}/{version}/warehouse") for version in ("old", "new")))


# Incremental loads ----------------------------------------------------------------------

# The feed is loaded in this many runs, in order of file arrival.
INCREMENTAL_RUNS = 4


def _files_per_run(feed: DataFrame, runs: int) -> int:
    n_files = feed.select("batch_file").distinct().count()
    return max(1, -(-n_files // runs))


def incremental_order_load(spark, sf_dir):
    feed = read_table(spark, sf_dir, "order_feed")
    store = incremental.FirstRowStore(spark, fresh_work_path(spark, "order-load"))
    store.load_all(feed, _files_per_run(feed, INCREMENTAL_RUNS))
    return store.stored()


def monthly_revenue_delta(spark, sf_dir):
    feed = read_table(spark, sf_dir, "order_feed")
    ledger = revenue_ledger.RevenueLedger(spark, fresh_work_path(spark, "revenue-ledger"))
    files_per_run = _files_per_run(feed, INCREMENTAL_RUNS)
    while ledger.load(feed, files_per_run):
        pass
    return ledger.changes()


def order_status_upsert(spark, sf_dir):
    feed = read_table(spark, sf_dir, "order_feed")
    store = incremental.LatestRowStore(spark, fresh_work_path(spark, "order-state"))
    day = F.to_date("ingested_at")
    bounds = feed.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if bounds["lo"] is not None:
        # Merge the feed in three arrival-date ranges, newest first, to show that a range
        # merged out of order never overwrites newer rows.
        span = (bounds["hi"] - bounds["lo"]).days + 1
        c1 = bounds["lo"] + dt.timedelta(days=span // 3)
        c2 = bounds["lo"] + dt.timedelta(days=2 * span // 3)
        for cond in [day >= c2, (day >= c1) & (day < c2), day < c1]:
            store.merge(feed.where(cond))
    return store.current()


# Streams ------------------------------------------------------------------------------

def _run_order_stream(spark, sf_dir):
    feed = read_table(spark, sf_dir, "order_feed")
    base = fresh_work_path(spark, "order-stream")
    source, log, checkpoint = f"{base}/source", f"{base}/log", f"{base}/checkpoint"
    day = F.to_date("ingested_at")
    middle = feed.agg(F.percentile_approx(F.unix_date(day), 0.5).alias("m")).first()["m"]
    halves = [feed] if middle is None else [feed.where(F.unix_date(day) <= middle),
                                            feed.where(F.unix_date(day) > middle)]
    # Files arrive in two waves; the second run restarts from the first run's checkpoint.
    for part in halves:
        orders_stream.write_drop_files(part, source)
        orders_stream.start_order_state(orders_stream.feed_stream(spark, source), log,
                                        checkpoint).awaitTermination()
    return orders_stream.read_order_state(spark, log)


def stream_order_dedup(spark, sf_dir):
    return orders_stream.first_rows(_run_order_stream(spark, sf_dir))


def stream_monthly_revenue(spark, sf_dir):
    return orders_stream.monthly_delivered_revenue(_run_order_stream(spark, sf_dir))


def stream_status_breakdown(spark, sf_dir):
    return orders_stream.status_breakdown(_run_order_stream(spark, sf_dir))


# The feed arrives in this many waves, each read from where the last one ended.
STREAM_WAVES = 4


def stream_windowed_revenue(spark, sf_dir):
    feed = read_table(spark, sf_dir, "order_feed")
    base = fresh_work_path(spark, "daily-revenue")
    day = F.unix_date(F.to_date("ingested_at"))
    cuts = feed.agg(F.percentile_approx(day, [n / STREAM_WAVES for n in range(1, STREAM_WAVES)])).first()[0] or []
    wave = sum((F.when(day > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for n in range(len(cuts) + 2):
        if n <= len(cuts):
            orders_stream.write_drop_files(feed.where(wave == n), f"{base}/source")
        else:
            daily_revenue.write_end_of_stream(spark, f"{base}/source")
        stream = orders_stream.feed_stream(spark, f"{base}/source")
        daily_revenue.start_daily_revenue(stream, f"{base}/days", f"{base}/days-checkpoint").awaitTermination()
    daily_revenue.start_set_aside(stream, f"{base}/set-aside", f"{base}/set-aside-checkpoint").awaitTermination()
    return daily_revenue.read_daily_revenue(spark, f"{base}/days")


# Further analytics ----------------------------------------------------------------------

def revenue_by_shipping_city(spark, sf_dir):
    return insights.revenue_by_shipping_city(_priced_orders(spark, sf_dir))


def discount_impact(spark, sf_dir):
    return insights.discount_impact(_priced_orders(spark, sf_dir))


def repeat_purchase_rate(spark, sf_dir):
    dc, _ = _dims(spark, sf_dir, impute_age=False)
    return insights.repeat_purchase_rate(_priced_orders(spark, sf_dir), dc)


def status_transitions(spark, sf_dir):
    return quality.status_transitions(read_table(spark, sf_dir, "order_feed"))


def margin_band_revenue(spark, sf_dir):
    _, dp = _dims(spark, sf_dir, impute_age=False)
    return insights.margin_band_revenue(_priced_orders(spark, sf_dir), dp)


def customer_rfm(spark, sf_dir):
    return customers.customer_rfm(_clean_orders(spark, sf_dir, flag_outliers=False))


def next_purchase(spark, sf_dir):
    return customers.next_purchase(_clean_orders(spark, sf_dir, flag_outliers=False))


def order_status_history(spark, sf_dir):
    return history.order_status_history(read_table(spark, sf_dir, "order_feed"))


def revenue_restatement(spark, sf_dir):
    return history.revenue_restatement(read_table(spark, sf_dir, "order_feed"))


def open_orders_at_purchase(spark, sf_dir):
    return history.open_orders_at_purchase(read_table(spark, sf_dir, "order_feed"))


def price_drift(spark, sf_dir):
    return prices.price_drift(cleaning.dedup_orders(read_table(spark, sf_dir, "order_feed")))


def event_sessions(spark, sf_dir):
    return sessions.event_sessions(read_table(spark, sf_dir, "events"))


def event_properties(spark, sf_dir):
    return event_fields.store_typed_events(read_table(spark, sf_dir, "events"), fresh_work_path(spark, "typed-events"))


def buyers_any_period(spark, sf_dir):
    path = fresh_work_path(spark, "monthly-buyers")
    buyers.add_summaries(_clean_orders(spark, sf_dir, flag_outliers=False), path)
    return buyers.buyers_any_period(buyers.read_summaries(spark, path))


def daily_revenue_anomalies(spark, sf_dir):
    fact, _, _ = _star(spark, sf_dir)
    return anomalies.daily_revenue_anomalies(fact)


def demand_forecast(spark, sf_dir):
    orders = stage_table(_clean_orders(spark, sf_dir, flag_outliers=False), "clean-orders")
    return forecast.store_forecast(orders, fresh_work_path(spark, "demand-forecast"))
