"""Property tests: text rules agree with Python's own str.strip/str.title, results do not
depend on partitioning, and plans stay on the JVM with pushed-down filters."""

import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderstar import queries as q
from orderstar.functions import text
from orderstar.operators import cleaning, reports, star
from orderstar.sources.tables import read_table

# Letters with case in Latin, Greek and Cyrillic, digits, punctuation and white space.
ALPHABET = (string.ascii_letters + string.digits + " -'.,&/\t " + "éÉçÇßøØ" + "αβΓΔ" + "жЖ")
TEXTS = st.text(alphabet=ALPHABET, max_size=24)


def _python_title(s: str) -> str:
    return s.strip().title()


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXTS, min_size=1, max_size=30))
def test_normalize_title_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(text.normalize_title("x")).collect()]
    expected = [_python_title(v) for v in values]
    # Python upper-cases a lone sharp s to "SS"; the rule works per character.
    pairs = [(g, e) for g, e, v in zip(got, expected, values) if "ß" not in v]
    assert [g for g, _ in pairs] == [e for _, e in pairs]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXTS, min_size=1, max_size=30))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(text.strip_text("x")).collect()]
    assert got == [v.strip() for v in values]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_workers(spark, sf_small):
    for name in ["report_total_kpis", "report_top_customers", "report_best_selling_products",
                 "fact_orders", "weekday_heatmap", "duplicate_conflicts", "csv_scan"]:
        plan = _plan(getattr(q, name)(spark, sf_small))
        for marker in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
            assert marker not in plan, (name, marker)


def test_no_unpartitioned_window_over_order_rows(spark, sf_small):
    fact, _, _ = q._star(spark, sf_small)
    for df in [fact, reports.report_monthly_revenue(fact), q.dedup_keep_first(spark, sf_small)]:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        # An unpartitioned window prints an empty partition list: "], [], [".
        assert all("], [], [" not in line for line in windows)
        assert "SinglePartition" not in _plan(df)


def test_filters_reach_the_parquet_scan(spark, sf_small):
    products = read_table(spark, sf_small, "products")
    plan = _plan(cleaning.clean_products(products))
    assert "PushedFilters: [Or(IsNull(sell_price),GreaterThan(sell_price,0.0))]" in plan
    feed = read_table(spark, sf_small, "order_feed")
    pruned = _plan(cleaning.dedup_orders(feed).select("order_id", "revenue"))
    assert "ReadSchema: struct<order_id:string,revenue:double,batch_file:string,line_no:bigint,ingested_at:timestamp_ntz>" in pruned


def test_dedup_limits_rows_before_the_shuffle(spark, sf_small):
    feed = read_table(spark, sf_small, "order_feed")
    plan = _plan(cleaning.dedup_orders(feed))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_do_not_depend_on_partitioning(spark, sf_small, partitions):
    base = {}
    for name in ["report_total_kpis", "report_category_analysis", "agg_quarterly_growth", "category_share"]:
        base[name] = sorted(map(tuple, getattr(q, name)(spark, sf_small).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        feed = read_table(spark, sf_small, "order_feed").repartition(partitions)
        orders = cleaning.clean_orders(feed)
        dc = star.dim_customers(cleaning.clean_customers(read_table(spark, sf_small, "customers")))
        dp = star.dim_products(cleaning.clean_products(read_table(spark, sf_small, "products")))
        fact = star.fact_orders(orders, dc, dp)
        from orderstar.operators import aggregates, insights
        again = {
            "report_total_kpis": reports.report_total_kpis(fact),
            "report_category_analysis": reports.report_category_analysis(fact),
            "agg_quarterly_growth": aggregates.agg_quarterly_growth(fact),
            "category_share": insights.category_share(fact),
        }
        for name, df in again.items():
            assert sorted(map(tuple, df.collect()), key=str) == base[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_status_counts_add_up_to_the_fact(spark, sf_small):
    fact, _, _ = q._star(spark, sf_small)
    total = fact.agg(F.count("order_id")).first()[0]
    by_status = reports.report_status_breakdown(fact).agg(F.sum("orders")).first()[0]
    assert total == by_status
