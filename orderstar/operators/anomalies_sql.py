"""Reference SQL (DuckDB dialect) for days of unusual revenue."""

from orderstar.operators.star_sql import FACT_ORDERS_SQL

DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH f AS MATERIALIZED (SELECT category, order_date, CAST(round(net_revenue * 100) AS BIGINT) AS cents FROM ({FACT_ORDERS_SQL})
           WHERE status = 'Delivered' AND category IS NOT NULL AND order_date IS NOT NULL),
span AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM f),
days AS (SELECT category, order_date, coalesce(sum(cents), 0) AS cents
         FROM (SELECT DISTINCT category FROM f) CROSS JOIN span LEFT JOIN f USING (category, order_date) GROUP BY ALL),
w AS (SELECT *, list(CAST(cents AS DOUBLE)) OVER (PARTITION BY category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before FROM days),
u AS (SELECT *, list_median(before) AS usual FROM w WHERE len(before) = 28),
s AS (SELECT *, list_median(list_transform(before, lambda x: abs(x - usual))) AS spread FROM u)
SELECT category, order_date, cents / 100 AS revenue, usual / 100 AS usual, spread / 100 AS spread
FROM s WHERE spread > 0 AND abs(cents - usual) > 5 * spread
"""
