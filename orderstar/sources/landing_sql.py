"""Reference SQL (DuckDB dialect) for the landing-file header check and order parsing."""

REQUIRED_BY_KIND_SQL = """
SELECT * FROM (VALUES
  ('customers', 'customer_id'), ('customers', 'name'), ('customers', 'email'), ('customers', 'city'),
  ('customers', 'segment'), ('customers', 'signup_date'),
  ('products', 'product_id'), ('products', 'product_name'), ('products', 'category'),
  ('products', 'cost_price'), ('products', 'sell_price'),
  ('orders', 'order_id'), ('orders', 'customer_id'), ('orders', 'product_id'), ('orders', 'order_date'),
  ('orders', 'quantity'), ('orders', 'revenue'), ('orders', 'status')
) AS r(kind, column_name)
"""

HEADERS_SQL = """
SELECT file_name, split_part(file_name, '_', 1) AS kind, string_split(line, ',') AS header
FROM landing_files WHERE line_no = 1
"""

SCHEMA_CHECK_SQL = f"""
WITH h AS ({HEADERS_SQL}), r AS ({REQUIRED_BY_KIND_SQL})
SELECT h.file_name, r.column_name, list_contains(h.header, r.column_name) AS present
FROM h JOIN r ON h.kind = r.kind
"""


def _field(name: str) -> str:
    raw = f"CASE WHEN list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END"
    unq = (f"CASE WHEN starts_with({raw}, '\"') AND ends_with({raw}, '\"') AND length({raw}) >= 2 "
           f"THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END")
    return f"CASE WHEN ({unq}) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE ({unq}) END"


CSV_SCAN_SQL = f"""
WITH h AS ({HEADERS_SQL}),
ok AS (SELECT file_name, header FROM h WHERE kind = 'orders'
       AND list_has_all(header, ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity',
                                 'revenue', 'status'])),
rec AS (SELECT l.file_name, l.line_no, ok.header,
               regexp_extract_all(l.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
        FROM landing_files l JOIN ok ON l.file_name = ok.file_name
        WHERE l.line_no > 1 AND starts_with(l.file_name, 'orders_')),
v AS (SELECT file_name, line_no,
             {_field('order_id')} AS order_id, {_field('customer_id')} AS customer_id,
             {_field('product_id')} AS product_id, {_field('order_date')} AS order_date,
             {_field('quantity')} AS quantity, {_field('discount')} AS discount,
             {_field('revenue')} AS revenue, {_field('shipping_city')} AS shipping_city,
             {_field('status')} AS status, {_field('channel')} AS channel,
             {_field('payment_method')} AS payment_method
      FROM rec)
SELECT file_name, line_no, order_id, customer_id, product_id, order_date,
       CASE WHEN regexp_full_match(quantity, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity,
       TRY_CAST(discount AS DOUBLE) AS discount, TRY_CAST(revenue AS DOUBLE) AS revenue,
       shipping_city, status, channel, payment_method
FROM v
"""

LANDING_REFRESH_SQL = f"""
WITH h AS ({HEADERS_SQL}), r AS ({REQUIRED_BY_KIND_SQL}),
ok AS (SELECT file_name, any_value(h.kind) AS kind, any_value(header) AS header FROM h JOIN r ON h.kind = r.kind
       GROUP BY file_name HAVING bool_and(coalesce(list_contains(header, column_name), false))),
rec AS (SELECT l.file_name, l.line_no, ok.kind, ok.header,
               regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
        FROM landing_files l JOIN ok ON l.file_name = ok.file_name WHERE l.line_no > 1),
v AS (SELECT file_name, kind, CASE kind WHEN 'customers' THEN {_field('customer_id')} ELSE {_field('order_id')} END AS id,
             TRY_CAST({_field('sell_price')} AS DOUBLE) AS price,
             row_number() OVER (PARTITION BY kind, id ORDER BY file_name, line_no) AS n FROM rec),
k AS (SELECT file_name, count(*) AS kept FROM v WHERE CASE kind WHEN 'products' THEN price IS NULL OR price > 0 ELSE n = 1 END
      GROUP BY file_name)
SELECT f.file_name, split_part(f.file_name, '_', 1) AS kind, f.file_name NOT IN (SELECT file_name FROM ok) AS rejected,
       count(*) FILTER (line_no > 1) AS records, coalesce(any_value(kept), 0) AS kept
FROM landing_files f LEFT JOIN k ON f.file_name = k.file_name GROUP BY f.file_name
"""
