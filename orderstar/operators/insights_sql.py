"""Reference SQL (DuckDB dialect) for the dashboard datasets and further analytics."""

from orderstar.operators.cleaning_sql import CLEAN_ORDERS_SQL, strip_sql, title_sql
from orderstar.operators.reports_sql import CENTS, WITH_STAR, money
from orderstar.operators.star_sql import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL

PAYMENT_BREAKDOWN_SQL = f"""{WITH_STAR}
SELECT payment_method, count(order_id) AS orders, {money(f'sum({CENTS})')} AS revenue
FROM fact GROUP BY payment_method
"""

WEEKDAY_HEATMAP_SQL = f"""{WITH_STAR}
SELECT order_month,
       {money(f"sum(CASE WHEN day_of_week = 'Monday' THEN {CENTS} END)")} AS Monday,
       {money(f"sum(CASE WHEN day_of_week = 'Tuesday' THEN {CENTS} END)")} AS Tuesday,
       {money(f"sum(CASE WHEN day_of_week = 'Wednesday' THEN {CENTS} END)")} AS Wednesday,
       {money(f"sum(CASE WHEN day_of_week = 'Thursday' THEN {CENTS} END)")} AS Thursday,
       {money(f"sum(CASE WHEN day_of_week = 'Friday' THEN {CENTS} END)")} AS Friday,
       {money(f"sum(CASE WHEN day_of_week = 'Saturday' THEN {CENTS} END)")} AS Saturday,
       {money(f"sum(CASE WHEN day_of_week = 'Sunday' THEN {CENTS} END)")} AS Sunday
FROM d WHERE order_month IS NOT NULL GROUP BY order_month
"""

CATEGORY_SHARE_SQL = f"""{WITH_STAR},
g AS (SELECT category, sum({CENTS}) AS cents FROM d GROUP BY category),
t AS (SELECT sum(cents) AS total FROM g)
SELECT category, {money('cents')} AS revenue,
       CASE WHEN total <> 0 THEN CAST(sign(cents * 10000) * sign(total)
            * ((2 * abs(CAST(cents AS HUGEINT) * 10000) + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100
       END AS share_pct
FROM g, t
"""

CATEGORY_TIER_ROLLUP_SQL = f"""{WITH_STAR}
SELECT CAST(CASE grouping(category, price_tier) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       category, price_tier, {money(f'sum({CENTS})')} AS revenue
FROM d GROUP BY ROLLUP (category, price_tier)
"""

AGE_GROUP_REVENUE_SQL = f"""{WITH_STAR}
SELECT dc.age_group, count(DISTINCT d.customer_id) AS customers, {money(f'sum({CENTS})')} AS revenue
FROM d JOIN dc ON d.customer_id = dc.customer_id GROUP BY dc.age_group
"""

TOP_CITIES_SQL = f"""{WITH_STAR},
g AS (SELECT dc.city, sum({CENTS}) AS cents FROM d JOIN dc ON d.customer_id = dc.customer_id
      GROUP BY dc.city)
SELECT city, {money('cents')} AS revenue FROM g
ORDER BY cents DESC NULLS LAST, city NULLS LAST LIMIT 10
"""

TABLE_PAGE_SQL = f"""
SELECT * FROM ({DIM_CUSTOMERS_SQL}) ORDER BY customer_id LIMIT 50 OFFSET 50
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{WITH_STAR},
g AS (SELECT category, product_id, sum(quantity) AS units, sum({CENTS}) AS cents FROM d
      WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY category, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY cents DESC NULLS LAST, product_id) AS rk FROM g)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, CAST(units AS BIGINT) AS units,
       {money('cents')} AS revenue
FROM r WHERE rk <= 3
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL})
SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE status = 'Delivered') AS delivered_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       {money("sum(CASE WHEN status = 'Delivered' THEN CAST(round(revenue * 100) AS BIGINT) END)")}
           AS delivered_revenue
FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

COHORT_REVENUE_SQL = f"""{WITH_STAR}
SELECT dc.customer_since_year, d.order_year, count(DISTINCT d.customer_id) AS customers,
       count(d.order_id) AS orders, {money(f'sum({CENTS})')} AS revenue
FROM d JOIN dc ON d.customer_id = dc.customer_id
GROUP BY dc.customer_since_year, d.order_year
"""

ORPHAN_ORDERS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
dc AS ({DIM_CUSTOMERS_SQL}),
dp AS ({DIM_PRODUCTS_SQL}),
f AS (SELECT o.*, coalesce(o.status = 'Delivered', false) AS delivered,
             o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM dc) AS c_orphan,
             o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM dp WHERE product_id IS NOT NULL) AS p_orphan
      FROM o),
k AS (SELECT 'customer' AS kind, delivered, revenue FROM f WHERE c_orphan
      UNION ALL SELECT 'product', delivered, revenue FROM f WHERE p_orphan)
SELECT kind, delivered, count(*) AS orders,
       {money('sum(CAST(round(revenue * 100) AS BIGINT))')} AS revenue
FROM k GROUP BY kind, delivered
"""

# Delivered clean orders with financials, one row per order.
WITH_ORDERS = f"""{WITH_STAR},
o AS (SELECT *, revenue AS net_revenue,
             round_even(revenue / (1 - least(greatest(discount, 0), 0.9999)) * discount * 100, 0) / 100 AS discount_amount
      FROM ({CLEAN_ORDERS_SQL}) WHERE status = 'Delivered')"""

REVENUE_BY_SHIPPING_CITY_SQL = f"""{WITH_ORDERS}
SELECT {title_sql(strip_sql('shipping_city'))} AS shipping_city, count(order_id) AS orders,
       {money(f'sum({CENTS})')} AS revenue
FROM o GROUP BY 1
"""

DISCOUNT_IMPACT_SQL = f"""{WITH_ORDERS}
SELECT CASE WHEN discount = 0 THEN 'none' WHEN discount > 0 AND discount <= 0.1 THEN '0-10%'
            WHEN discount > 0.1 AND discount <= 0.2 THEN '10-20%'
            WHEN discount > 0.2 AND discount <= 0.4 THEN '20-40%'
            WHEN discount > 0.4 AND discount <= 1.0 THEN '40-100%' END AS discount_band,
       count(order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       {money(f'sum({CENTS})')} AS revenue,
       {money('sum(CAST(round(discount_amount * 100) AS BIGINT)) FILTER (WHERE discount < 1)')} AS discount_given
FROM o GROUP BY 1
"""

REPEAT_PURCHASE_RATE_SQL = f"""{WITH_ORDERS},
pc AS (SELECT customer_id, count(order_id) AS orders FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (SELECT dc.customer_since_year, count(*) AS buyers, count(*) FILTER (WHERE pc.orders >= 2) AS repeat_buyers
      FROM pc JOIN dc ON pc.customer_id = dc.customer_id GROUP BY dc.customer_since_year)
SELECT customer_since_year, buyers, repeat_buyers,
       CAST((2 * repeat_buyers * 10000 + buyers) // (2 * buyers) AS DOUBLE) / 100 AS repeat_pct
FROM g
"""

MARGIN_BAND_REVENUE_SQL = f"""{WITH_ORDERS}
SELECT CASE WHEN dp.margin_pct < 0 THEN 'negative'
            WHEN dp.margin_pct >= 0 AND dp.margin_pct < 20 THEN '0-20%'
            WHEN dp.margin_pct >= 20 AND dp.margin_pct < 40 THEN '20-40%'
            WHEN dp.margin_pct >= 40 AND dp.margin_pct < 60 THEN '40-60%'
            WHEN dp.margin_pct >= 60 THEN '60%+' END AS margin_band,
       count(o.order_id) AS orders, {money(f'sum({CENTS})')} AS revenue
FROM o JOIN dp ON o.product_id = dp.product_id GROUP BY 1
"""
