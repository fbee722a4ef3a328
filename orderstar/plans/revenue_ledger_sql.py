"""Reference SQL (DuckDB dialect) for the monthly changes that each drop file makes."""

from orderstar.operators.cleaning_sql import date_sql, strip_sql, title_sql

MONTHLY_REVENUE_DELTA_SQL = f"""
WITH files AS (SELECT batch_file, row_number() OVER (ORDER BY min(ingested_at), batch_file) AS file_no FROM order_feed GROUP BY batch_file),
loads AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, batch_file, line_no) AS load_no
          FROM (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL) JOIN files USING (batch_file)),
facts AS (SELECT order_id, load_no, CASE WHEN {title_sql(strip_sql('status'))} = 'Delivered' THEN strftime({date_sql('order_date')}, '%Y-%m') END AS ym,
                 coalesce(CAST(round(revenue * 100) AS BIGINT), 0) AS cents FROM loads),
known AS (SELECT order_id, file_no, max(max(load_no)) OVER (PARTITION BY order_id ORDER BY file_no) AS load_no FROM loads GROUP BY order_id, file_no),
steps AS (SELECT *, lag(load_no) OVER (PARTITION BY order_id ORDER BY file_no) AS before_no FROM known),
moves AS (SELECT file_no, ym, 1 AS n, cents FROM steps JOIN facts USING (order_id, load_no) WHERE load_no IS DISTINCT FROM before_no
          UNION ALL SELECT file_no, ym, -1, -cents FROM steps s JOIN facts f ON f.order_id = s.order_id AND f.load_no = s.before_no
          WHERE s.load_no IS DISTINCT FROM s.before_no)
SELECT batch_file, ym AS year_month, CAST(sum(n) AS BIGINT) AS orders_change, CAST(sum(cents) AS BIGINT) / 100 AS revenue_change
FROM moves JOIN files USING (file_no) WHERE ym IS NOT NULL GROUP BY batch_file, ym HAVING sum(n) <> 0 OR sum(cents) <> 0
"""
