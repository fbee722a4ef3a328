"""Reference SQL (DuckDB dialect) for buyer scores and next purchases."""

from orderstar.operators.cleaning_sql import CLEAN_ORDERS_SQL

CUSTOMER_RFM_SQL = f"""
WITH o AS (SELECT * FROM ({CLEAN_ORDERS_SQL})
           WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL),
b AS (SELECT customer_id, CAST((SELECT max(order_date) FROM o) - max(order_date) AS INTEGER) AS recency_days,
             count(*) AS orders, CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS BIGINT) AS cents
      FROM o GROUP BY customer_id)
SELECT customer_id, recency_days, orders, cents / 100 AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM b
"""

NEXT_PURCHASE_SQL = f"""
WITH o AS (SELECT * FROM ({CLEAN_ORDERS_SQL})
           WHERE status = 'Delivered' AND order_id IS NOT NULL AND customer_id IS NOT NULL
             AND product_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT product_id, lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_product_id
      FROM o),
p AS (SELECT product_id, next_product_id, count(*) AS steps FROM s WHERE next_product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY steps DESC, next_product_id) AS rank,
             steps / sum(steps) OVER (PARTITION BY product_id) AS share,
             sum(steps) OVER (PARTITION BY next_product_id) / sum(steps) OVER () AS usual
      FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, next_product_id, steps, share, share / usual AS lift FROM r WHERE rank <= 10
"""
