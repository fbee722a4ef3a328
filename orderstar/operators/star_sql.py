"""Reference SQL (DuckDB dialect) for the star schema; the run date is today."""

from orderstar.operators.cleaning_sql import (
    CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL, CLEAN_PRODUCTS_SQL,
)

AGE_GROUP_SQL = """CASE WHEN age > 0 AND age <= 25 THEN '18-25'
            WHEN age > 25 AND age <= 35 THEN '26-35'
            WHEN age > 35 AND age <= 45 THEN '36-45'
            WHEN age > 45 AND age <= 60 THEN '46-60'
            WHEN age > 60 AND age <= 120 THEN '60+' END"""

PRICE_TIER_SQL = """CASE WHEN sell_price < 200 THEN 'Budget'
            WHEN sell_price < 1000 THEN 'Mid-Range'
            WHEN sell_price < 5000 THEN 'Premium'
            ELSE 'Luxury' END"""

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, name, city, segment, age, signup_date,
       {AGE_GROUP_SQL} AS age_group,
       CAST(date_diff('day', signup_date, current_date) AS INTEGER) AS tenure_days,
       CAST(year(signup_date) AS INTEGER) AS customer_since_year
FROM ({CLEAN_CUSTOMERS_SQL})
"""

DIM_PRODUCTS_SQL = f"""
SELECT *, {PRICE_TIER_SQL} AS price_tier FROM ({CLEAN_PRODUCTS_SQL})
"""

FACT_ORDERS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
dp AS ({DIM_PRODUCTS_SQL}),
dc AS ({DIM_CUSTOMERS_SQL})
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.discount,
       o.revenue, o.shipping_city, o.status, o.channel, o.payment_method, o.is_outlier,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(month(o.order_date) AS INTEGER) AS order_month,
       CAST(quarter(o.order_date) AS INTEGER) AS order_quarter,
       CAST(weekofyear(o.order_date) AS INTEGER) AS order_week,
       dayname(o.order_date) AS day_of_week,
       strftime(o.order_date, '%Y-%m') AS year_month,
       dp.category, dp.price_tier, dc.segment,
       round_even(o.revenue / (1 - CASE WHEN o.discount < 0 THEN 0 WHEN o.discount > 0.9999
                                         THEN 0.9999 ELSE o.discount END)
                  * o.discount * 100, 0) / 100 + 0.0 AS discount_amount,
       o.revenue AS net_revenue
FROM o
LEFT JOIN dp ON o.product_id = dp.product_id
LEFT JOIN dc ON o.customer_id = dc.customer_id
"""

DELIVERED_ORDERS_SQL = f"""
SELECT * FROM ({FACT_ORDERS_SQL}) WHERE status = 'Delivered'
"""

AGE_GROUP_QUERY_SQL = f"""
SELECT customer_id, age, age_group FROM ({DIM_CUSTOMERS_SQL})
"""

CUSTOMER_TENURE_SQL = f"""
SELECT customer_id, tenure_days, customer_since_year FROM ({DIM_CUSTOMERS_SQL})
"""

PRICE_TIER_QUERY_SQL = f"""
SELECT product_id, sell_price, price_tier FROM ({DIM_PRODUCTS_SQL})
"""

DATE_PARTS_SQL = f"""
SELECT DISTINCT order_id, order_date, order_year, order_month, order_quarter, order_week,
       day_of_week, year_month FROM ({FACT_ORDERS_SQL})
"""

ENRICH_PRODUCT_SQL = f"""
SELECT order_id, product_id, category, price_tier FROM ({FACT_ORDERS_SQL})
"""

ENRICH_SEGMENT_SQL = f"""
SELECT DISTINCT order_id, customer_id, segment FROM ({FACT_ORDERS_SQL})
"""

ORDER_FINANCIALS_SQL = f"""
SELECT DISTINCT order_id, discount_amount, net_revenue FROM ({FACT_ORDERS_SQL})
"""
