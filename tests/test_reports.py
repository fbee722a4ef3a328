"""Reports and pre-aggregations against their reference SQL, on the clean and odd tables."""

import pytest

from orderstar import queries as q
from orderstar.operators import reports_sql as R

REPORT_CASES = [
    ("report_total_kpis", R.REPORT_TOTAL_KPIS_SQL, False),
    ("report_monthly_revenue", R.REPORT_MONTHLY_REVENUE_SQL, True),
    ("report_top_customers", R.REPORT_TOP_CUSTOMERS_SQL, True),
    ("report_best_selling_products", R.REPORT_BEST_SELLING_PRODUCTS_SQL, True),
    ("report_category_analysis", R.REPORT_CATEGORY_ANALYSIS_SQL, True),
    ("report_quarterly_growth", R.REPORT_QUARTERLY_GROWTH_SQL, True),
    ("report_status_breakdown", R.REPORT_STATUS_BREAKDOWN_SQL, True),
    ("report_channel_performance", R.REPORT_CHANNEL_PERFORMANCE_SQL, True),
    ("report_customer_segments", R.REPORT_CUSTOMER_SEGMENTS_SQL, False),
    ("report_price_tier_revenue", R.REPORT_PRICE_TIER_REVENUE_SQL, True),
    ("agg_monthly_revenue", R.AGG_MONTHLY_REVENUE_SQL, False),
    ("agg_category_revenue", R.AGG_CATEGORY_REVENUE_SQL, False),
    ("agg_top_customers", R.AGG_TOP_CUSTOMERS_SQL, True),
    ("agg_top_products", R.AGG_TOP_PRODUCTS_SQL, False),
    ("agg_quarterly_growth", R.AGG_QUARTERLY_GROWTH_SQL, True),
    ("agg_segment_revenue", R.AGG_SEGMENT_REVENUE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_matches_sql(spark, sf_mid, name, sql, ordered):
    from sql_checks import check_against_sql
    check_against_sql(getattr(q, name)(spark, sf_mid), sql, sf_mid, ordered)


@pytest.mark.parametrize("name,sql,ordered", REPORT_CASES[:10], ids=[c[0] for c in REPORT_CASES[:10]])
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name, sql, ordered):
    from sql_checks import check_against_sql
    check_against_sql(getattr(q, name)(spark, odd_dir), sql, odd_dir, ordered)
