"""Reference SQL (DuckDB dialect) for the final results of the order streams."""

from orderstar.operators.cleaning_sql import date_sql, strip_sql, title_sql

FIRST_ROWS_SQL = """
SELECT * FROM order_feed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, batch_file, line_no) = 1
"""

LATEST_ROWS_SQL = """
SELECT * FROM order_feed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, batch_file DESC, line_no DESC) = 1
"""

STREAM_ORDER_DEDUP_SQL = FIRST_ROWS_SQL

STREAM_MONTHLY_REVENUE_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL})
SELECT strftime({date_sql('order_date')}, '%Y-%m') AS year_month, count(*) AS orders,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM f
WHERE {title_sql(strip_sql('status'))} = 'Delivered' AND {date_sql('order_date')} IS NOT NULL
GROUP BY 1
"""

STREAM_STATUS_BREAKDOWN_SQL = f"""
WITH l AS ({LATEST_ROWS_SQL})
SELECT {title_sql(strip_sql('status'))} AS status, count(*) AS orders,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM l GROUP BY 1
"""

STREAM_WINDOWED_REVENUE_SQL = f"""
WITH r AS (SELECT *, {date_sql('order_date')} AS day FROM order_feed WHERE order_id IS NOT NULL),
k AS (SELECT * FROM r WHERE datediff('day', day, CAST(ingested_at AS DATE)) <= 7
      QUALIFY row_number() OVER (PARTITION BY order_id, day ORDER BY ingested_at DESC, batch_file DESC, line_no DESC) = 1)
SELECT day AS order_date, count(*) AS orders, CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS BIGINT) / 100 AS revenue
FROM k WHERE {title_sql(strip_sql('status'))} = 'Delivered' GROUP BY day
"""
