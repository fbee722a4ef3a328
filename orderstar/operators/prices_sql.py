"""Reference SQL (DuckDB dialect) for price changes."""

from orderstar.operators.cleaning_sql import DEDUP_KEEP_FIRST_SQL, date_sql

PRICE_DRIFT_SQL = f"""
WITH r AS (SELECT order_id, product_id, {date_sql('order_date')} AS order_date, revenue, quantity * (1 - coalesce(discount, 0)) AS pieces
           FROM ({DEDUP_KEEP_FIRST_SQL})),
u AS (SELECT order_id, product_id, order_date, revenue / pieces AS unit_price FROM r
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL AND pieces <> 0),
s AS (SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS previous_price FROM u)
SELECT *, CASE WHEN previous_price <> 0 THEN unit_price / previous_price END AS price_ratio FROM s
"""
