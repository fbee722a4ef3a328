"""Column layouts of the raw, clean and star tables."""

from __future__ import annotations

# Columns each raw input must carry; extra columns are allowed and order is free.
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "name", "email", "city", "segment", "signup_date"],
    "products": ["product_id", "product_name", "category", "cost_price", "sell_price"],
    "orders": ["order_id", "customer_id", "product_id", "order_date", "quantity", "revenue", "status"],
}

# The raw table that holds each kind of input.
RAW_TABLES = {"customers": "customers", "products": "products", "orders": "order_feed"}

# Business columns of an order row, as the order files carry them.
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "quantity", "discount",
    "revenue", "shipping_city", "status", "channel", "payment_method",
]

# Columns added when order rows are loaded from drop files.
LOAD_COLUMNS = ["batch_file", "line_no", "ingested_at"]

# Load order of order rows: arrival time, then file, then line.
LOAD_ORDER = ["ingested_at", "batch_file", "line_no"]

ORDER_TYPES = {
    "order_id": "string", "customer_id": "string", "product_id": "string",
    "order_date": "string", "quantity": "bigint", "discount": "double", "revenue": "double",
    "shipping_city": "string", "status": "string", "channel": "string",
    "payment_method": "string",
}

CUSTOMER_TYPES = {
    "customer_id": "string", "name": "string", "email": "string", "phone": "string",
    "city": "string", "segment": "string", "age": "double", "signup_date": "string",
}

PRODUCT_TYPES = {
    "product_id": "string", "product_name": "string", "category": "string", "brand": "string",
    "cost_price": "double", "sell_price": "double",
}

CLEAN_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "city", "segment", "age", "signup_date"]
CLEAN_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "cost_price",
                         "sell_price", "margin_pct"]
CLEAN_ORDER_COLUMNS = ORDER_COLUMNS + ["is_outlier"]

DIM_CUSTOMER_COLUMNS = ["customer_id", "name", "city", "segment", "age", "signup_date",
                        "age_group", "tenure_days", "customer_since_year"]
DIM_PRODUCT_COLUMNS = CLEAN_PRODUCT_COLUMNS + ["price_tier"]
DATE_PART_COLUMNS = ["order_year", "order_month", "order_quarter", "order_week",
                     "day_of_week", "year_month"]
FACT_ORDER_COLUMNS = (CLEAN_ORDER_COLUMNS + DATE_PART_COLUMNS
                      + ["category", "price_tier", "segment", "discount_amount", "net_revenue"])

# Tokens that CSV inputs use for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN", "None"]

# Types of the stored star schema.
STAR_SCHEMAS = {
    "dim_customers": "customer_id string, name string, city string, segment string, age double, signup_date date, "
                     "age_group string, tenure_days int, customer_since_year int",
    "dim_products": "product_id string, product_name string, category string, brand string, cost_price double, "
                    "sell_price double, margin_pct double, price_tier string",
    "fact_orders": "order_id string, customer_id string, product_id string, order_date date, quantity bigint, "
                   "discount double, revenue double, shipping_city string, status string, channel string, "
                   "payment_method string, is_outlier int, order_year int, order_month int, order_quarter int, "
                   "order_week int, day_of_week string, year_month string, category string, price_tier string, "
                   "segment string, discount_amount double, net_revenue double",
}
