"""Reference SQL (DuckDB) for the customer table after an erasure."""

from orderstar.operators.cleaning_sql import CLEAN_CUSTOMERS_SQL, date_sql

CUSTOMER_ERASURE_SQL = f"""
WITH clean AS ({CLEAN_CUSTOMERS_SQL}),
dated AS (SELECT customer_id, {date_sql('order_date')} AS day FROM order_feed),
last_orders AS (SELECT customer_id, max(day) AS day FROM dated GROUP BY customer_id),
marked AS (
    SELECT c.*, coalesce((SELECT max(day) FROM dated) - greatest(c.signup_date, o.day) > 365, false) AS erased
    FROM clean c LEFT JOIN last_orders o USING (customer_id))
SELECT customer_id, CASE WHEN NOT erased THEN name END AS name, CASE WHEN NOT erased THEN email END AS email,
       CASE WHEN NOT erased THEN phone END AS phone, CASE WHEN NOT erased THEN city END AS city, segment,
       CASE WHEN NOT erased THEN age END AS age, CASE WHEN NOT erased THEN signup_date END AS signup_date, erased
FROM marked
"""
