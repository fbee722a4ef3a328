"""Reference SQL (DuckDB dialect) for the cleaning queries.

Each constant is a complete query over the raw tables registered as views under their
own names (customers, products, order_feed). Tests run them in DuckDB and compare with
the Spark results.
"""

# White space stripped from both ends, and the runs that title-casing works on.
STRIP_CLASS = r"[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]"
CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{STRIP_CLASS}+|{STRIP_CLASS}+$', '', 'g')"


def title_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '{CASED}+|[^{CASED[1:-1]}]+'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^{CASED}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")


def date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


EMAIL_SQL = r"regexp_full_match(email, '[\p{L}\p{Nd}_.+\-]+@[\p{L}\p{Nd}_\-]+\.[a-zA-Z]{2,}')"

KEPT_CUSTOMERS_SQL = """
SELECT * FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH kept AS ({KEPT_CUSTOMERS_SQL}),
med AS (SELECT median(age) AS m FROM kept)
SELECT customer_id, name,
       CASE WHEN {EMAIL_SQL} THEN email END AS email,
       phone,
       {title_sql(strip_sql('city'))} AS city,
       {strip_sql('segment')} AS segment,
       coalesce(age, (SELECT m FROM med)) AS age,
       {date_sql('signup_date')} AS signup_date
FROM kept
"""

CLEAN_PRODUCTS_SQL = """
SELECT product_id, product_name, category, coalesce(brand, 'Unknown') AS brand,
       cost_price, sell_price,
       CASE WHEN sell_price <> 0
            THEN round_even((sell_price - cost_price) / sell_price * 100 * 100, 0) / 100 + 0.0
       END AS margin_pct
FROM products
WHERE sell_price IS NULL OR sell_price > 0
"""

KEPT_ORDERS_SQL = """
SELECT * FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, batch_file, line_no) = 1
"""

CLEAN_ORDERS_SQL = f"""
WITH kept AS ({KEPT_ORDERS_SQL}),
q AS (SELECT quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3 FROM kept)
SELECT order_id, customer_id, product_id,
       {date_sql('order_date')} AS order_date,
       quantity,
       CASE WHEN discount < 0 THEN 0.0 WHEN discount > 1 THEN 1.0 ELSE discount END AS discount,
       revenue,
       coalesce(shipping_city, 'Unknown') AS shipping_city,
       {title_sql(strip_sql('status'))} AS status,
       channel, payment_method,
       CAST(CASE WHEN revenue < q1 - 1.5 * (q3 - q1) OR revenue > q3 + 1.5 * (q3 - q1)
                 THEN 1 ELSE 0 END AS INTEGER) AS is_outlier
FROM kept, q
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT order_id, customer_id, product_id, order_date, quantity, discount, revenue, shipping_city,
       status, channel, payment_method, batch_file, line_no, ingested_at
FROM ({KEPT_ORDERS_SQL})
"""

IMPUTE_MEDIAN_SQL = f"""
WITH kept AS ({KEPT_CUSTOMERS_SQL})
SELECT customer_id, coalesce(age, (SELECT median(age) FROM kept)) AS age FROM kept
"""

INVALIDATE_EMAIL_SQL = f"""
SELECT customer_id, line_no, CASE WHEN {EMAIL_SQL} THEN email END AS email FROM customers
"""

PARSE_DATE_SQL = f"""
SELECT raw, {date_sql('raw')} AS parsed FROM (
  SELECT order_date AS raw FROM order_feed UNION SELECT signup_date FROM customers
) WHERE raw IS NOT NULL
"""

NORMALIZE_TITLE_SQL = f"""
SELECT raw, {title_sql(strip_sql('raw'))} AS normalized FROM (
  SELECT city AS raw FROM customers UNION SELECT status FROM order_feed
) WHERE raw IS NOT NULL
"""

STRIP_TEXT_SQL = f"""
SELECT raw, {strip_sql('raw')} AS stripped FROM (SELECT DISTINCT segment AS raw FROM customers)
WHERE raw IS NOT NULL
"""

FILL_CONSTANT_SQL = """
SELECT product_id, line_no, coalesce(brand, 'Unknown') AS brand FROM products
"""

DROP_INVALID_PRICE_SQL = """
SELECT product_id, line_no, sell_price FROM products WHERE sell_price IS NULL OR sell_price > 0
"""

MARGIN_PCT_SQL = """
SELECT product_id, line_no,
       CASE WHEN sell_price <> 0
            THEN round_even((sell_price - cost_price) / sell_price * 100 * 100, 0) / 100 + 0.0
       END AS margin_pct
FROM products
"""

CLIP_RANGE_SQL = """
SELECT batch_file, line_no, order_id,
       CASE WHEN discount < 0 THEN 0.0 WHEN discount > 1 THEN 1.0 ELSE discount END AS discount
FROM order_feed
"""

FLAG_IQR_OUTLIERS_SQL = f"""
SELECT order_id, revenue, is_outlier FROM ({CLEAN_ORDERS_SQL})
"""
