"""Reference SQL (DuckDB dialect) for the data-quality views and table steps."""

from orderstar.operators.cleaning_sql import date_sql, strip_sql, title_sql

QUARANTINE_INVALID_ORDERS_SQL = f"""
SELECT batch_file, line_no, order_id, reason FROM (
  SELECT batch_file, line_no, order_id,
         CASE WHEN order_id IS NULL THEN 'missing order_id'
              WHEN customer_id IS NULL THEN 'missing customer_id'
              WHEN product_id IS NULL THEN 'missing product_id'
              WHEN {date_sql('order_date')} IS NULL THEN 'bad order_date'
              WHEN quantity IS NULL THEN 'missing quantity'
              WHEN revenue IS NULL THEN 'missing revenue'
              WHEN status IS NULL THEN 'missing status' END AS reason
  FROM order_feed)
WHERE reason IS NOT NULL
"""

DUPLICATE_CONFLICTS_SQL = """
WITH o AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL),
v AS (SELECT order_id, count(*) AS copies,
             count(DISTINCT (customer_id, product_id, order_date, quantity, discount, revenue,
                             shipping_city, status, channel, payment_method)) AS versions,
             arg_min_null(status, (ingested_at, batch_file, line_no)) AS first_status,
             arg_max_null(status, (ingested_at, batch_file, line_no)) AS last_status
      FROM o GROUP BY order_id)
SELECT order_id, copies, versions, first_status, last_status FROM v WHERE copies > 1
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT strftime(ingested_at, '%Y-%m') AS arrival_month,
                  CAST(date_diff('day', {date_sql('order_date')}, CAST(ingested_at AS DATE)) AS INTEGER) AS delay
           FROM order_feed)
SELECT arrival_month, count(*) AS row_count, count(*) FILTER (WHERE delay IS NULL) AS undated,
       count(*) FILTER (WHERE delay > 7) AS late_rows, max(delay) AS max_delay_days
FROM r GROUP BY arrival_month
"""

PRICE_ORDERS_SQL = """
WITH latest AS (SELECT product_id, sell_price FROM products WHERE product_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1)
SELECT f.batch_file, f.line_no, f.order_id,
       round_even(CASE WHEN l.product_id IS NULL THEN 100.0 ELSE l.sell_price END
                  * f.quantity * (1 - f.discount) * 100, 0) / 100 AS priced_revenue
FROM order_feed f LEFT JOIN latest l ON f.product_id = l.product_id
"""

ID_KEY = "CAST(regexp_replace(customer_id, '[^0-9]', '', 'g') AS HUGEINT)"

INJECT_DEFECTS_SQL = f"""
SELECT customer_id, name,
       CASE WHEN {ID_KEY} % 33 = 0 THEN 'not-an-email' ELSE email END AS email,
       phone,
       CASE WHEN {ID_KEY} % 7 = 0 THEN '  ' || lower(city) || ' ' ELSE city END AS city,
       segment,
       CASE WHEN {ID_KEY} % 25 = 0 THEN NULL ELSE age END AS age,
       CASE WHEN {ID_KEY} % 101 = 3 THEN 'not-a-date' ELSE signup_date END AS signup_date,
       line_no
FROM customers
"""

APPEND_DUPLICATES_SQL = f"""
SELECT * FROM customers
UNION ALL
SELECT customer_id, name, email, phone, city, segment, age, signup_date, line_no + 1000000000
FROM customers WHERE {ID_KEY} % 50 = 1
"""

STATUS_TRANSITIONS_SQL = f"""
WITH o AS (SELECT order_id,
                  arg_min_null(status, (ingested_at, batch_file, line_no)) AS first_status,
                  arg_max_null(status, (ingested_at, batch_file, line_no)) AS latest_status
           FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT {title_sql(strip_sql('first_status'))} AS first_status,
       {title_sql(strip_sql('latest_status'))} AS latest_status, count(*) AS orders
FROM o GROUP BY 1, 2
"""
