"""Reference SQL (DuckDB dialect) for status periods and restated revenue."""

from orderstar.operators.cleaning_sql import date_sql, strip_sql, title_sql

ORDER_STATUS_HISTORY_SQL = f"""
WITH f AS (SELECT DISTINCT order_id, {title_sql(strip_sql('status'))} AS status, ingested_at, batch_file, line_no
           FROM order_feed WHERE order_id IS NOT NULL),
c AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS changed
      FROM f WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, batch_file, line_no))
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS period_no, status, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to
FROM c WHERE changed WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, batch_file, line_no)
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH f AS (SELECT *, strftime(ingested_at, '%Y-%m') AS arrived FROM order_feed WHERE order_id IS NOT NULL),
m AS (SELECT DISTINCT arrived AS known_month FROM f),
v AS (SELECT known_month, {title_sql(strip_sql('status'))} AS status, {date_sql('order_date')} AS day, revenue
      FROM m JOIN f ON arrived <= known_month
      QUALIFY row_number() OVER (PARTITION BY known_month, order_id ORDER BY ingested_at DESC, batch_file DESC, line_no DESC) = 1)
SELECT strftime(day, '%Y-%m') AS year_month, known_month, count(*) AS orders,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS BIGINT) / 100 AS revenue
FROM v WHERE status = 'Delivered' AND day IS NOT NULL GROUP BY ALL
"""

OPEN_ORDERS_AT_PURCHASE_SQL = f"""
WITH p AS MATERIALIZED (SELECT order_id, status, valid_from, coalesce(valid_to, TIMESTAMP '9999-01-01') AS valid_to FROM ({ORDER_STATUS_HISTORY_SQL})),
o AS MATERIALIZED (SELECT order_id, customer_id, ingested_at AS purchased_at, coalesce(CAST(round(revenue * 100) AS BIGINT), 0) AS cents FROM order_feed
      WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, batch_file, line_no) = 1),
held AS (SELECT * FROM o JOIN p USING (order_id) WHERE status IN ('Pending', 'Shipped'))
SELECT o.order_id, o.customer_id, o.purchased_at, count(h.order_id) AS open_orders, CAST(coalesce(sum(h.cents), 0) AS BIGINT) / 100 AS open_revenue
FROM o LEFT JOIN held h ON h.customer_id = o.customer_id AND h.order_id <> o.order_id AND h.valid_from <= o.purchased_at AND o.purchased_at < h.valid_to
WHERE o.customer_id IS NOT NULL GROUP BY ALL
"""
