"""Quality views, dashboard datasets, profiles, landing files, pipeline counts and
streams against their reference SQL."""

import pytest

from orderstar import queries as q
from orderstar.operators import (
    anomalies_sql as A, customers_sql as C, history_sql as H, insights_sql as I, prices_sql as PR, profile_sql as P, quality_sql as Q, sessions_sql as SE,
)
from orderstar.plans import customer_erasure_sql as CE, pipeline_sql as PL, revenue_ledger_sql as RL
from orderstar.sources import landing_sql as L
from orderstar.streaming import orders_sql as S

ODD_CASES = [
    ("payment_breakdown", I.PAYMENT_BREAKDOWN_SQL),
    ("weekday_heatmap", I.WEEKDAY_HEATMAP_SQL),
    ("category_share", I.CATEGORY_SHARE_SQL),
    ("category_tier_rollup", I.CATEGORY_TIER_ROLLUP_SQL),
    ("age_group_revenue", I.AGE_GROUP_REVENUE_SQL),
    ("top_cities", I.TOP_CITIES_SQL),
    ("table_page", I.TABLE_PAGE_SQL),
    ("top_products_per_category", I.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("customer_order_summary", I.CUSTOMER_ORDER_SUMMARY_SQL),
    ("cohort_revenue", I.COHORT_REVENUE_SQL),
    ("orphan_orders", I.ORPHAN_ORDERS_SQL),
    ("quarantine_invalid_orders", Q.QUARANTINE_INVALID_ORDERS_SQL),
    ("duplicate_conflicts", Q.DUPLICATE_CONFLICTS_SQL),
    ("late_arrivals", Q.LATE_ARRIVALS_SQL),
    ("price_orders", Q.PRICE_ORDERS_SQL),
    ("inject_defects", Q.INJECT_DEFECTS_SQL),
    ("append_duplicates", Q.APPEND_DUPLICATES_SQL),
    ("table_profile", P.TABLE_PROFILE_SQL),
    ("null_profile", P.NULL_PROFILE_SQL),
    ("ingest_all", P.INGEST_ALL_SQL),
    ("schema_check", L.SCHEMA_CHECK_SQL),
    ("csv_scan", L.CSV_SCAN_SQL),
    ("cleaning_audit", PL.CLEANING_AUDIT_SQL),
    ("clean_all", PL.CLEAN_ALL_SQL),
    ("transform_all", PL.TRANSFORM_ALL_SQL),
    ("report_reconciliation", PL.REPORT_RECONCILIATION_SQL),
    ("revenue_by_shipping_city", I.REVENUE_BY_SHIPPING_CITY_SQL),
    ("discount_impact", I.DISCOUNT_IMPACT_SQL),
    ("repeat_purchase_rate", I.REPEAT_PURCHASE_RATE_SQL),
    ("status_transitions", Q.STATUS_TRANSITIONS_SQL),
    ("margin_band_revenue", I.MARGIN_BAND_REVENUE_SQL),
    ("customer_rfm", C.CUSTOMER_RFM_SQL),
    ("next_purchase", C.NEXT_PURCHASE_SQL),
    ("order_status_history", H.ORDER_STATUS_HISTORY_SQL),
    ("revenue_restatement", H.REVENUE_RESTATEMENT_SQL),
    ("open_orders_at_purchase", H.OPEN_ORDERS_AT_PURCHASE_SQL),
    ("price_drift", PR.PRICE_DRIFT_SQL),
    ("event_sessions", SE.EVENT_SESSIONS_SQL),
    ("daily_revenue_anomalies", A.DAILY_REVENUE_ANOMALIES_SQL),
]

WRITE_CASES = [
    ("warehouse_load", PL.WAREHOUSE_LOAD_SQL),
    ("clean_csv_sink", PL.CLEAN_CSV_SINK_SQL),
    ("report_export", PL.REPORT_EXPORT_SQL),
    ("run_full_refresh", PL.RUN_FULL_REFRESH_SQL),
    ("audited_refresh", PL.AUDITED_REFRESH_SQL),
    ("customer_erasure", CE.CUSTOMER_ERASURE_SQL),
    ("landing_refresh", L.LANDING_REFRESH_SQL),
    ("incremental_order_load", PL.INCREMENTAL_ORDER_LOAD_SQL),
    ("order_status_upsert", PL.ORDER_STATUS_UPSERT_SQL),
    ("monthly_revenue_delta", RL.MONTHLY_REVENUE_DELTA_SQL),
    ("stream_order_dedup", S.STREAM_ORDER_DEDUP_SQL),
    ("stream_monthly_revenue", S.STREAM_MONTHLY_REVENUE_SQL),
    ("stream_status_breakdown", S.STREAM_STATUS_BREAKDOWN_SQL),
    ("stream_windowed_revenue", S.STREAM_WINDOWED_REVENUE_SQL),
]


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_view_matches_sql_on_odd_tables(spark, odd_dir, name, sql):
    from sql_checks import check_against_sql
    check_against_sql(getattr(q, name)(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name,sql", WRITE_CASES, ids=[c[0] for c in WRITE_CASES])
def test_writing_query_matches_sql(spark, odd_dir, name, sql):
    from sql_checks import check_against_sql
    check_against_sql(getattr(q, name)(spark, odd_dir), sql, odd_dir)
