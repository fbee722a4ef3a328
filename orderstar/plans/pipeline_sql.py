"""Reference SQL (DuckDB dialect) for the pipeline stages' row counts and checks."""

from orderstar.operators.cleaning_sql import (
    CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL, CLEAN_PRODUCTS_SQL, EMAIL_SQL, KEPT_CUSTOMERS_SQL,
    KEPT_ORDERS_SQL,
)
from orderstar.operators import reports_sql as R
from orderstar.operators.profile_sql import NULL_PROFILE_SQL
from orderstar.operators.star_sql import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_ORDERS_SQL

CLEAN_ALL_SQL = f"""
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in,
       (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS rows_out
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM ({CLEAN_PRODUCTS_SQL}))
UNION ALL SELECT 'orders', (SELECT count(*) FROM order_feed), (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
"""

_STAR_COUNTS = [("dim_customers", DIM_CUSTOMERS_SQL), ("dim_products", DIM_PRODUCTS_SQL),
                ("fact_orders", FACT_ORDERS_SQL)]
_AGG_COUNTS = [("agg_monthly_revenue", R.AGG_MONTHLY_REVENUE_SQL),
               ("agg_category_revenue", R.AGG_CATEGORY_REVENUE_SQL),
               ("agg_top_customers", R.AGG_TOP_CUSTOMERS_SQL),
               ("agg_top_products", R.AGG_TOP_PRODUCTS_SQL),
               ("agg_quarterly_growth", R.AGG_QUARTERLY_GROWTH_SQL),
               ("agg_segment_revenue", R.AGG_SEGMENT_REVENUE_SQL)]
_REPORT_COUNTS = [("01_total_kpis", R.REPORT_TOTAL_KPIS_SQL),
                  ("02_monthly_revenue", R.REPORT_MONTHLY_REVENUE_SQL),
                  ("03_top_10_customers", R.REPORT_TOP_CUSTOMERS_SQL),
                  ("04_best_selling_products", R.REPORT_BEST_SELLING_PRODUCTS_SQL),
                  ("05_category_analysis", R.REPORT_CATEGORY_ANALYSIS_SQL),
                  ("06_quarterly_growth", R.REPORT_QUARTERLY_GROWTH_SQL),
                  ("07_status_breakdown", R.REPORT_STATUS_BREAKDOWN_SQL),
                  ("08_channel_performance", R.REPORT_CHANNEL_PERFORMANCE_SQL),
                  ("09_customer_segments", R.REPORT_CUSTOMER_SEGMENTS_SQL),
                  ("10_price_tier_revenue", R.REPORT_PRICE_TIER_REVENUE_SQL)]
_CLEAN_COUNTS = [("customers_clean", CLEAN_CUSTOMERS_SQL), ("products_clean", CLEAN_PRODUCTS_SQL),
                 ("orders_clean", CLEAN_ORDERS_SQL)]


def _counts(pairs, name_col: str, extra: str = "") -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS {name_col}, (SELECT count(*) FROM ({sql})) AS row_count{extra}"
        if i == 0 else f"SELECT '{name}', (SELECT count(*) FROM ({sql})){', NULL' if extra else ''}"
        for i, (name, sql) in enumerate(pairs))


TRANSFORM_ALL_SQL = _counts(_STAR_COUNTS + _AGG_COUNTS, "table_name")
WAREHOUSE_LOAD_SQL = _counts(_STAR_COUNTS, "table_name")
CLEAN_CSV_SINK_SQL = _counts(_CLEAN_COUNTS, "table_name")
REPORT_EXPORT_SQL = _counts(_REPORT_COUNTS, "report", ", CAST(NULL AS VARCHAR) AS error")
RUN_FULL_REFRESH_SQL = _counts(_CLEAN_COUNTS + _STAR_COUNTS + _REPORT_COUNTS, "output_name")

CLEANING_AUDIT_SQL = f"""
WITH kc AS ({KEPT_CUSTOMERS_SQL}), ko AS ({KEPT_ORDERS_SQL}), co AS ({CLEAN_ORDERS_SQL})
SELECT 'customers' AS table_name, 'rows_in' AS metric, CAST((SELECT count(*) FROM customers) AS DOUBLE) AS value
UNION ALL SELECT 'customers', 'duplicates_removed', (SELECT count(*) FROM customers) - (SELECT count(*) FROM kc)
UNION ALL SELECT 'customers', 'median_age', (SELECT median(age) FROM kc)
UNION ALL SELECT 'customers', 'emails_invalidated', (SELECT count(*) FROM kc WHERE NOT coalesce({EMAIL_SQL}, false))
UNION ALL SELECT 'customers', 'rows_out', (SELECT count(*) FROM kc)
UNION ALL SELECT 'products', 'rows_in', (SELECT count(*) FROM products)
UNION ALL SELECT 'products', 'invalid_price_dropped', (SELECT count(*) FROM products WHERE sell_price <= 0)
UNION ALL SELECT 'products', 'rows_out', (SELECT count(*) FROM products WHERE sell_price IS NULL OR sell_price > 0)
UNION ALL SELECT 'orders', 'rows_in', (SELECT count(*) FROM order_feed)
UNION ALL SELECT 'orders', 'duplicates_removed', (SELECT count(*) FROM order_feed) - (SELECT count(*) FROM ko)
UNION ALL SELECT 'orders', 'discounts_clipped', (SELECT count(*) FROM ko WHERE discount < 0 OR discount > 1)
UNION ALL SELECT 'orders', 'outliers', (SELECT count(*) FROM co WHERE is_outlier = 1)
UNION ALL SELECT 'orders', 'rows_out', (SELECT count(*) FROM ko)
"""

REPORT_RECONCILIATION_SQL = f"""
WITH kpi AS ({R.REPORT_TOTAL_KPIS_SQL}),
fact AS ({FACT_ORDERS_SQL}),
st AS ({R.REPORT_STATUS_BREAKDOWN_SQL}),
mo AS ({R.REPORT_MONTHLY_REVENUE_SQL}),
ca AS ({R.REPORT_CATEGORY_ANALYSIS_SQL}),
qu AS ({R.REPORT_QUARTERLY_GROWTH_SQL}),
ch AS ({R.REPORT_CHANNEL_PERFORMANCE_SQL}),
c AS (
  SELECT 'status_orders' AS check_name, CAST((SELECT count(order_id) FROM fact) AS DOUBLE) AS expected,
         CAST((SELECT coalesce(sum(orders), 0) FROM st) AS DOUBLE) AS actual, 0.0 AS tol
  UNION ALL SELECT 'monthly_revenue', (SELECT coalesce(total_revenue, 0) FROM kpi),
         (SELECT coalesce(sum(revenue), 0) FROM mo), 0.01 * (SELECT count(*) FROM mo)
  UNION ALL SELECT 'category_revenue', (SELECT coalesce(total_revenue, 0) FROM kpi),
         (SELECT coalesce(sum(revenue), 0) FROM ca), 0.01 * (SELECT count(*) FROM ca)
  UNION ALL SELECT 'quarterly_revenue', (SELECT coalesce(total_revenue, 0) FROM kpi),
         (SELECT coalesce(sum(quarterly_revenue), 0) FROM qu), 0.01 * (SELECT count(*) FROM qu)
  UNION ALL SELECT 'channel_revenue', (SELECT coalesce(total_revenue, 0) FROM kpi),
         (SELECT coalesce(sum(revenue), 0) FROM ch), 0.01 * (SELECT count(*) FROM ch)
  UNION ALL SELECT 'category_units', CAST((SELECT coalesce(total_units, 0) FROM kpi) AS DOUBLE),
         CAST((SELECT coalesce(sum(units), 0) FROM ca) AS DOUBLE), 0.0)
SELECT check_name, expected, actual, abs(expected - actual) <= tol + 1e-9 * greatest(1.0, abs(expected)) AS ok
FROM c
"""

ORDER_STATUS_UPSERT_SQL = """
SELECT * FROM order_feed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, batch_file DESC, line_no DESC) = 1
"""

INCREMENTAL_ORDER_LOAD_SQL = f"""
SELECT * FROM ({KEPT_ORDERS_SQL})
"""

AUDITED_REFRESH_SQL = f"""
SELECT 'ingest' AS stage, table_name AS subject, column_name AS metric, CAST(null_count AS DOUBLE) AS value FROM ({NULL_PROFILE_SQL})
UNION ALL SELECT 'clean', table_name, metric, value FROM ({CLEANING_AUDIT_SQL})
UNION ALL SELECT 'check', check_name, 'ok', CAST(ok AS DOUBLE) FROM ({REPORT_RECONCILIATION_SQL})
UNION ALL SELECT 'publish', report, 'row_count', row_count FROM ({REPORT_EXPORT_SQL})
"""
