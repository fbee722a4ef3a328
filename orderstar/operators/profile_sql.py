"""Reference SQL (DuckDB dialect) for the table profiles."""

TABLE_PROFILE_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count, 9 AS column_count FROM customers
UNION ALL SELECT 'products', count(*), 7 FROM products
UNION ALL SELECT 'order_feed', count(*), 14 FROM order_feed
"""

NULL_PROFILE_SQL = """
WITH c AS (UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(name) AS name,
                           count(*) - count(email) AS email, count(*) - count(phone) AS phone,
                           count(*) - count(city) AS city, count(*) - count(segment) AS segment,
                           count(*) - count(age) AS age, count(*) - count(signup_date) AS signup_date,
                           count(*) - count(line_no) AS line_no FROM customers)
           ON COLUMNS(*) INTO NAME column_name VALUE null_count),
p AS (UNPIVOT (SELECT count(*) - count(product_id) AS product_id, count(*) - count(product_name) AS product_name,
                      count(*) - count(category) AS category, count(*) - count(brand) AS brand,
                      count(*) - count(cost_price) AS cost_price, count(*) - count(sell_price) AS sell_price,
                      count(*) - count(line_no) AS line_no FROM products)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count),
o AS (UNPIVOT (SELECT count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
                      count(*) - count(product_id) AS product_id, count(*) - count(order_date) AS order_date,
                      count(*) - count(quantity) AS quantity, count(*) - count(discount) AS discount,
                      count(*) - count(revenue) AS revenue, count(*) - count(shipping_city) AS shipping_city,
                      count(*) - count(status) AS status, count(*) - count(channel) AS channel,
                      count(*) - count(payment_method) AS payment_method,
                      count(*) - count(batch_file) AS batch_file, count(*) - count(line_no) AS line_no,
                      count(*) - count(ingested_at) AS ingested_at FROM order_feed)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT 'customers' AS table_name, column_name, null_count FROM c WHERE null_count > 0
UNION ALL SELECT 'products', column_name, null_count FROM p WHERE null_count > 0
UNION ALL SELECT 'order_feed', column_name, null_count FROM o WHERE null_count > 0
"""

INGEST_ALL_SQL = f"""
WITH n AS ({NULL_PROFILE_SQL}),
t AS ({TABLE_PROFILE_SQL})
SELECT t.table_name, t.row_count, CAST(t.column_count AS INTEGER) AS column_count,
       CAST((SELECT count(*) FROM n WHERE n.table_name = t.table_name) AS INTEGER) AS null_columns
FROM t
"""
