"""Declared schemas of the raw inputs and the warehouse tables.

Inputs are always read with these schemas, never with inferred types.
"""

from pyspark.sql import types as T

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("join_date", T.StringType()),
    T.StructField("segment", T.StringType()),
])

RAW_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BASKET_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
])

RAW_SCHEMAS = {
    "raw_products": RAW_PRODUCTS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_transactions": RAW_TRANSACTIONS,
    "basket_lines": BASKET_LINES,
}

# Columns that identify a sale version: everything but the arrival time.
SALE_COLUMNS = ["transaction_id", "product_id", "customer_id", "quantity", "transaction_date"]

# Warehouse column limits (characters are Unicode code points).
PRODUCT_TEXT_LIMITS = {"name": 100, "category": 50}
CUSTOMER_TEXT_LIMITS = {"name": 100, "city": 50, "state": 50, "segment": 50}
PRICE_LIMIT = 100_000_000  # prices must fit NUMERIC(10,2)
AMOUNT_LIMIT = 10_000_000_000  # amounts must fit NUMERIC(12,2)

MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)

FACT_SALES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_amount", MONEY),
    T.StructField("transaction_date", T.DateType()),
])

# Every clean sale version as a refresh stores it; ``received_at`` and ``reasons`` are those of refused ones.
JUDGED_SALES = T.StructType([
    *FACT_SALES.fields,
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("refused", T.BooleanType()),
    T.StructField("year", T.IntegerType()),
])

CHURN_DATASET = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_spend", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("purchase_frequency", T.LongType()),
    T.StructField("recency", T.IntegerType()),
    T.StructField("customer_age", T.IntegerType()),
    T.StructField("churn", T.IntegerType()),
])

# The five churn features, in model order.
CHURN_FEATURES = ["total_spend", "avg_order_value", "purchase_frequency", "recency", "customer_age"]

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", PRICE),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("segment", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("row", T.StringType()),
])

WAREHOUSE_SCHEMAS = {
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "fact_sales": FACT_SALES,
    "quarantine": QUARANTINE,
}
