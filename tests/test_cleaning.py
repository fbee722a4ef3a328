"""Cleaning and star-schema steps against their reference SQL, plus edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar import queries as q
from orderstar.functions import dates, money, rules, text
from orderstar.operators import cleaning, cleaning_sql as C, star_sql as S
from orderstar.operators.quantiles import exact_quantiles

STEP_CASES = [
    ("clean_customers", C.CLEAN_CUSTOMERS_SQL),
    ("clean_products", C.CLEAN_PRODUCTS_SQL),
    ("clean_orders", C.CLEAN_ORDERS_SQL),
    ("dedup_keep_first", C.DEDUP_KEEP_FIRST_SQL),
    ("impute_median", C.IMPUTE_MEDIAN_SQL),
    ("invalidate_email", C.INVALIDATE_EMAIL_SQL),
    ("parse_date", C.PARSE_DATE_SQL),
    ("normalize_title", C.NORMALIZE_TITLE_SQL),
    ("strip_text", C.STRIP_TEXT_SQL),
    ("fill_constant", C.FILL_CONSTANT_SQL),
    ("drop_invalid_price", C.DROP_INVALID_PRICE_SQL),
    ("margin_pct", C.MARGIN_PCT_SQL),
    ("clip_range", C.CLIP_RANGE_SQL),
    ("flag_iqr_outliers", C.FLAG_IQR_OUTLIERS_SQL),
    ("dim_customers", S.DIM_CUSTOMERS_SQL),
    ("dim_products", S.DIM_PRODUCTS_SQL),
    ("fact_orders", S.FACT_ORDERS_SQL),
    ("delivered_orders", S.DELIVERED_ORDERS_SQL),
    ("age_group", S.AGE_GROUP_QUERY_SQL),
    ("customer_tenure", S.CUSTOMER_TENURE_SQL),
    ("price_tier", S.PRICE_TIER_QUERY_SQL),
    ("date_parts", S.DATE_PARTS_SQL),
    ("enrich_product", S.ENRICH_PRODUCT_SQL),
    ("enrich_segment", S.ENRICH_SEGMENT_SQL),
    ("order_financials", S.ORDER_FINANCIALS_SQL),
]


@pytest.mark.parametrize("name,sql", STEP_CASES, ids=[c[0] for c in STEP_CASES])
def test_step_matches_sql_on_odd_tables(spark, odd_dir, name, sql):
    from sql_checks import check_against_sql
    check_against_sql(getattr(q, name)(spark, odd_dir), sql, odd_dir)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case_follows_any_non_letter(spark):
    # Made-up city and status texts for the test.
    got = _one_col(spark, ["navi-tarsa", "o'rell bay", " DELIVERED\t", " são tirel ", "3rd ave", None, ""],
                   text.normalize_title)
    assert got == ["Navi-Tarsa", "O'Rell Bay", "Delivered", "São Tirel", "3Rd Ave", None, ""]


def test_title_case_is_idempotent(spark):
    vals = ["tessaly-on-rue", "O'RELL BAY", "\tKelmsworth", "mixed CASE-text"]
    once = _one_col(spark, vals, text.normalize_title)
    twice = _one_col(spark, once, text.normalize_title)
    assert once == twice


def test_strip_keeps_case_and_inner_spaces(spark):
    got = _one_col(spark, [" consumer ", "\tHome  Office ", "x\n"], text.strip_text)
    assert got == ["consumer", "Home  Office", "x"]


def test_email_rule(spark):
    # Made-up addresses for the test.
    vals = ["A@B.COM", "é@b.com", "a@mail.b.com", "a@b.c", None, " a@b.com", "user@", "first.last+x@ex-ample.org"]
    got = _one_col(spark, vals, rules.invalidate_email)
    assert got == ["A@B.COM", "é@b.com", None, None, None, None, None, "first.last+x@ex-ample.org"]


def test_parse_date_rejects_impossible_and_padded(spark):
    vals = ["2023-02-03", "2023-02-30", "junk", "31/12/2023", "0000-00-00", "", " 2023-01-01", "2024-02-29"]
    got = _one_col(spark, vals, dates.parse_date)
    assert got == [dt.date(2023, 2, 3), None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_age_bands_are_closed_on_the_right(spark):
    got = _one_col(spark, [0.0, 10.0, 25.0, 25.5, 60.0, 61.0, 120.0, 121.0, None, -1.0], rules.age_group, "double")
    assert got == [None, "18-25", "18-25", "26-35", "46-60", "60+", "60+", None, None, None]


def test_price_tiers(spark):
    got = _one_col(spark, [199.99, 200.0, 1000.0, 5000.0, None], rules.price_tier, "double")
    assert got == ["Budget", "Mid-Range", "Premium", "Luxury", "Luxury"]


def test_clip_keeps_null(spark):
    got = _one_col(spark, [-0.1, 0.3, 1.75, None], rules.clip_range, "double")
    assert got == [0.0, 0.3, 1.0, None]


def test_margin_and_discount_amount(spark):
    df = spark.createDataFrame([(60.0, 80.0), (100.0, 80.0), (5.0, 0.0), (None, 10.0)], "cost double, sell double")
    got = [r[0] for r in df.select(rules.margin_pct("sell", "cost")).collect()]
    assert got == [25.0, -25.0, None, None]
    df = spark.createDataFrame([(80.0, 0.2), (-75.0, 1.0), (10.0, None)], "rev double, d double")
    got = [r[0] for r in df.select(rules.discount_amount("rev", "d")).collect()]
    assert got == [20.0, -750000.0, None]


def test_money_rounding_half_away(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 0)], "t long, n long")
    got = [r[0] for r in df.select(money.div_round_half_away("t", "n")).collect()]
    assert got == [3, -3, 2, None]


def test_exact_quantiles_match_linear_interpolation(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]] + [(None,)], "v double")
    (q1, med, q3), n = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert (q1, med, q3, n) == (1.75, 2.5, 4.75, 4)


def test_exact_quantiles_refine_past_the_collect_limit(spark):
    import random
    rnd = random.Random(7)
    vals = [round(rnd.lognormvariate(5, 2), 2) for _ in range(5000)] + [42.0] * 2000
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    got, n = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.75, 0.99], bins=16)
    s = sorted(vals)

    def lin(p):
        pos = p * (len(s) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    assert n == len(vals)
    assert got == pytest.approx([lin(p) for p in [0.1, 0.25, 0.5, 0.75, 0.99]], rel=1e-12)


def test_outlier_fences_are_inclusive(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 30, 40]] + [(70.0,), (None,)], "revenue double")
    fences = cleaning.Fences(17.5, 32.5)
    got = [r[0] for r in cleaning.flag_iqr_outliers(df, fences=fences).select("is_outlier").collect()]
    assert got == [0, 0, 0, 0, 1, 0]
    assert fences.low == -5.0 and fences.high == 55.0


def test_keep_first_treats_null_as_one_key(spark):
    from orderstar.operators.dedup import keep_first
    df = spark.createDataFrame([("A", 1), ("A", 2), (None, 3), (None, 4)], "k string, s int")
    got = sorted(keep_first(df, "k", ["s"]).collect(), key=lambda r: r.s)
    assert [(r.k, r.s) for r in got] == [("A", 1), (None, 3)]
