"""Month-end history of the dashboard's sales cards, kept in a stored table."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.card_history import card_history
from tillroll.plans.star import STAR_SCHEMA_SQL, star_from_source
from tillroll.session import dataset_dir, materialize
from tillroll.sources.files import table_append
from tillroll.sources.raw import RawTables

CARDS = ["total_revenue", "total_orders", "total_customers", "avg_order_value"]
HISTORY_SCHEMA = (
    "year int, month int, total_revenue decimal(22,2), total_orders bigint, total_customers bigint,"
    " avg_order_value double, recorded_at timestamp"
)


def history_table(spark: SparkSession, source_dir: str) -> str:
    """Name of the stored history of a source folder; the table is made when it is missing.

    Its files lie beside the warehouse, so a later session with an empty catalog finds them.
    """
    path = f"{dataset_dir(spark, source_dir)}/kpi_history"
    name = "kpi_history_" + re.sub(r"\W", "_", os.path.basename(dataset_dir(spark, source_dir)))
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", T.StructType.fromDDL(HISTORY_SCHEMA))
    return name


def latest_entries(history: DataFrame) -> DataFrame:
    """One row per month: the entry that was recorded last."""
    return history.groupBy("year", "month").agg(F.max_by(F.struct(*CARDS), "recorded_at").alias("cards")).select("year", "month", "cards.*")


def record(cards: DataFrame, table: str) -> DataFrame:
    """Append the months of ``cards`` that are new or whose values changed; return all months.

    Earlier entries stay in the table, so it also tells what was known when.
    """
    spark = cards.sparkSession
    stored = latest_entries(spark.table(table))
    news = materialize(cards.select("year", "month", *CARDS).exceptAll(stored))
    if not news.isEmpty():
        table_append(news.withColumn("recorded_at", F.current_timestamp()), table)
    return latest_entries(spark.table(table)).orderBy("year", "month")


def kpi_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders, customers and average order value at the end of each month of arrivals.

    Only what had arrived by then counts. The current month is recorded again as it grows.
    """
    star = star_from_source(spark, source_dir)
    cards = card_history(star.clean_sales, star.dim_product, star.dim_customer, RawTables(spark, source_dir).transactions)
    return record(cards, history_table(spark, source_dir))


# Reference SQL (DuckDB): the accepted sales are worked out anew for each month.
KPI_HISTORY_SQL = STAR_SCHEMA_SQL + """
, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS m
    FROM raw_transactions
), known AS (
    SELECT m, transaction_id, count(*) AS versions, any_value(customer_id) AS customer_id,
           any_value(product_id) AS product_id, any_value(quantity) AS quantity
    FROM months JOIN clean_sales s ON s.received_at < m + INTERVAL 1 MONTH GROUP BY m, transaction_id
), counted AS (
    SELECT m, k.customer_id, CAST(k.quantity AS DECIMAL(10,0)) * p.price AS amount
    FROM known k JOIN dim_product p ON k.product_id = p.product_id JOIN dim_customer c ON k.customer_id = c.customer_id
    WHERE versions = 1 AND abs(CAST(k.quantity AS DECIMAL(10,0)) * p.price) < 10000000000
)
SELECT CAST(year(months.m) AS INTEGER) AS year, CAST(month(months.m) AS INTEGER) AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_revenue, CAST(count(amount) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       coalesce(CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0), 0.0) AS avg_order_value
FROM months LEFT JOIN counted ON months.m = counted.m
GROUP BY months.m ORDER BY months.m
"""
