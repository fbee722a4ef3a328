"""Reference SQL (DuckDB dialect) for the ten reports and the six pre-aggregations.

Money is summed as whole cents; means round half away from zero in integers.
"""

from orderstar.operators.star_sql import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_ORDERS_SQL

CENTS = "CAST(round(net_revenue * 100) AS BIGINT)"

WITH_STAR = f"""WITH fact AS ({FACT_ORDERS_SQL}),
d AS (SELECT * FROM fact WHERE status = 'Delivered'),
dc AS ({DIM_CUSTOMERS_SQL}),
dp AS ({DIM_PRODUCTS_SQL})"""


def money(total: str) -> str:
    return f"CAST({total} AS DOUBLE) / 100"


def mean(total: str, n: str) -> str:
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({total}) * ((2 * abs({total}) + {n}) // (2 * {n})) "
            f"AS DOUBLE) / 100 END")


REPORT_TOTAL_KPIS_SQL = f"""{WITH_STAR},
t AS (SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
             sum({CENTS}) AS cents, count(net_revenue) AS n, sum(quantity) AS total_units FROM d)
SELECT total_orders, total_customers, {money('cents')} AS total_revenue,
       {mean('cents', 'n')} AS avg_order_value, CAST(total_units AS BIGINT) AS total_units
FROM t
"""

REPORT_MONTHLY_REVENUE_SQL = f"""{WITH_STAR}
SELECT year_month, count(order_id) AS orders, {money(f'sum({CENTS})')} AS revenue
FROM d GROUP BY year_month ORDER BY year_month NULLS FIRST
"""

REPORT_TOP_CUSTOMERS_SQL = f"""{WITH_STAR},
s AS (SELECT d.customer_id, sum({CENTS}) AS cents FROM d JOIN dc ON d.customer_id = dc.customer_id
      GROUP BY d.customer_id)
SELECT dc.name, dc.city, dc.segment, {money('s.cents')} AS total_spent
FROM s JOIN dc ON s.customer_id = dc.customer_id
ORDER BY s.cents DESC NULLS LAST, s.customer_id LIMIT 10
"""

REPORT_BEST_SELLING_PRODUCTS_SQL = f"""{WITH_STAR},
j AS (SELECT d.product_id, d.quantity, d.net_revenue FROM d JOIN dp ON d.product_id = dp.product_id),
s AS (SELECT product_id, sum(quantity) AS units_sold, sum({CENTS}) AS cents FROM j GROUP BY product_id),
n AS (SELECT product_id, min(product_name) AS product_name, min(category) AS category
      FROM dp GROUP BY product_id)
SELECT n.product_name, n.category, CAST(s.units_sold AS BIGINT) AS units_sold, {money('s.cents')} AS revenue
FROM s JOIN n USING (product_id)
ORDER BY s.cents DESC NULLS LAST, s.product_id LIMIT 10
"""

REPORT_CATEGORY_ANALYSIS_SQL = f"""{WITH_STAR},
g AS (SELECT category, count(order_id) AS orders, sum(quantity) AS units, sum({CENTS}) AS cents,
             count(net_revenue) AS n FROM d GROUP BY category)
SELECT category, orders, CAST(units AS BIGINT) AS units, {money('cents')} AS revenue,
       {mean('cents', 'n')} AS avg_order_value
FROM g ORDER BY revenue DESC NULLS LAST, category NULLS LAST
"""

REPORT_QUARTERLY_GROWTH_SQL = f"""{WITH_STAR}
SELECT order_year, order_quarter, {money(f'sum({CENTS})')} AS quarterly_revenue
FROM d GROUP BY order_year, order_quarter ORDER BY order_year NULLS FIRST, order_quarter NULLS FIRST
"""

REPORT_STATUS_BREAKDOWN_SQL = f"""{WITH_STAR}
SELECT status, count(order_id) AS orders, {money(f'sum({CENTS})')} AS revenue
FROM fact GROUP BY status ORDER BY orders DESC, status NULLS LAST
"""

REPORT_CHANNEL_PERFORMANCE_SQL = f"""{WITH_STAR}
SELECT channel, count(order_id) AS orders, {money(f'sum({CENTS})')} AS revenue
FROM d GROUP BY channel ORDER BY revenue DESC NULLS LAST, channel NULLS LAST
"""

REPORT_CUSTOMER_SEGMENTS_SQL = f"""{WITH_STAR}
SELECT dc.segment, count(DISTINCT d.customer_id) AS customers, {money(f'sum({CENTS})')} AS revenue
FROM d JOIN dc ON d.customer_id = dc.customer_id GROUP BY dc.segment
"""

REPORT_PRICE_TIER_REVENUE_SQL = f"""{WITH_STAR}
SELECT dp.price_tier, count(d.order_id) AS orders, {money(f'sum({CENTS})')} AS revenue
FROM d JOIN dp ON d.product_id = dp.product_id
GROUP BY dp.price_tier ORDER BY revenue DESC NULLS LAST, dp.price_tier NULLS LAST
"""

AGG_MONTHLY_REVENUE_SQL = f"""{WITH_STAR}
SELECT year_month, count(order_id) AS orders, coalesce({money(f'sum({CENTS})')}, 0.0) AS revenue
FROM d WHERE year_month IS NOT NULL GROUP BY year_month
"""

AGG_CATEGORY_REVENUE_SQL = f"""{WITH_STAR}
SELECT category, coalesce({money(f'sum({CENTS})')}, 0.0) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM d WHERE category IS NOT NULL GROUP BY category
"""

AGG_TOP_CUSTOMERS_SQL = f"""{WITH_STAR},
s AS (SELECT customer_id, coalesce({money(f'sum({CENTS})')}, 0.0) AS total_spent
      FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, s.total_spent, dc.name, dc.city, dc.segment
FROM s JOIN dc ON s.customer_id = dc.customer_id
ORDER BY s.total_spent DESC, s.customer_id LIMIT 10
"""

AGG_TOP_PRODUCTS_SQL = f"""{WITH_STAR},
s AS (SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
             coalesce({money(f'sum({CENTS})')}, 0.0) AS revenue
      FROM d WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT s.product_id, s.units, s.revenue, dp.product_name, dp.category
FROM s JOIN dp ON s.product_id = dp.product_id
ORDER BY s.revenue DESC, s.product_id, dp.product_name NULLS LAST, dp.category NULLS LAST LIMIT 10
"""

AGG_QUARTERLY_GROWTH_SQL = f"""{WITH_STAR},
q AS (SELECT order_year, order_quarter, coalesce({money(f'sum({CENTS})')}, 0.0) AS quarterly_revenue
      FROM d WHERE order_year IS NOT NULL AND order_quarter IS NOT NULL
      GROUP BY order_year, order_quarter)
SELECT order_year, order_quarter, quarterly_revenue,
       round_even((quarterly_revenue - lag(quarterly_revenue) OVER (ORDER BY order_year, order_quarter))
                  * 100, 0) / 100 + 0.0 AS delta
FROM q ORDER BY order_year, order_quarter
"""

AGG_SEGMENT_REVENUE_SQL = f"""{WITH_STAR}
SELECT segment, coalesce({money(f'sum({CENTS})')}, 0.0) AS net_revenue
FROM d WHERE segment IS NOT NULL GROUP BY segment
"""
