"""Sales KPI queries over a source folder of raw inputs.

Each query reads the published warehouse, which is refreshed first when the raw
files have changed since. The fact is stored by year, so a chart of one year
reads no other year's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import kpis
from tillroll.plans.star import STAR_SCHEMA_SQL, published_warehouse, stored_fact, warehouse_dir

class Published:
    """The published warehouse of a source folder: the fact, with its stored year, and the dimensions."""

    def __init__(self, spark: SparkSession, source_dir: str):
        tables = published_warehouse(spark, source_dir)
        self.fact_sales = stored_fact(spark, warehouse_dir(spark, source_dir))
        self.dim_product, self.dim_customer = tables["dim_product"], tables["dim_customer"]


# Default filters of the dashboard's filtered charts when no parameter is given.
NO_FILTER = {"year": None, "region": None}


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue over all accepted sales (0 when there are none)."""
    return kpis.total_revenue(Published(spark, source_dir).fact_sales)


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of accepted sale rows."""
    return kpis.total_orders(Published(spark, source_dir).fact_sales)


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct buying customers."""
    return kpis.total_customers(Published(spark, source_dir).fact_sales)


def approx_total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based estimate of the distinct buying customers (within 2%)."""
    return kpis.approx_total_customers(Published(spark, source_dir).fact_sales)


def avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean amount per accepted sale row."""
    return kpis.avg_order_value(Published(spark, source_dir).fact_sales)


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer state, highest first."""
    star = Published(spark, source_dir)
    return kpis.revenue_by_region(star.fact_sales, star.dim_customer)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month, in time order."""
    return kpis.monthly_sales(Published(spark, source_dir).fact_sales)


def monthly_sales_filtered(
    spark: SparkSession, source_dir: str, year: int | str | None = None, region: str | None = None
) -> DataFrame:
    """The dashboard trend chart: monthly revenue for an optional year and region."""
    star = Published(spark, source_dir)
    return kpis.monthly_sales_filtered(star.fact_sales, star.dim_customer, year, region)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten product names with the highest revenue."""
    star = Published(spark, source_dir)
    return kpis.top_products(star.fact_sales, star.dim_product)


def top_products_filtered(
    spark: SparkSession, source_dir: str, year: int | str | None = None, region: str | None = None
) -> DataFrame:
    """The dashboard top-products chart for an optional year and region."""
    star = Published(spark, source_dir)
    return kpis.top_products_filtered(star.fact_sales, star.dim_product, star.dim_customer, year, region)


def revenue_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and sales of every region at once."""
    star = Published(spark, source_dir)
    return kpis.revenue_by_region_month(star.fact_sales, star.dim_customer)


def top_products_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten product names of every region and sale year."""
    star = Published(spark, source_dir)
    return kpis.top_products_by_region_year(star.fact_sales, star.dim_product, star.dim_customer)


# Reference SQL (DuckDB) for the KPI queries, over the raw tables.
TOTAL_REVENUE_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue FROM fact_sales
"""

TOTAL_ORDERS_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_orders FROM fact_sales
"""

TOTAL_CUSTOMERS_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers FROM fact_sales
"""

AVG_ORDER_VALUE_SQL = STAR_SCHEMA_SQL + """
SELECT coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0), 0.0) AS avg_order_value FROM fact_sales
"""

REVENUE_BY_REGION_SQL = STAR_SCHEMA_SQL + """
SELECT c.state AS region, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.state
ORDER BY revenue DESC, region
"""

MONTHLY_SALES_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS monthly_revenue
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_SALES_UNFILTERED_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(year(f.transaction_date) AS INTEGER) AS year, CAST(month(f.transaction_date) AS INTEGER) AS month,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_PRODUCTS_SQL = STAR_SCHEMA_SQL + """
SELECT p.name AS name, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.name ORDER BY total_revenue DESC, name LIMIT 10
"""

TOP_PRODUCTS_UNFILTERED_SQL = STAR_SCHEMA_SQL + """
SELECT p.name AS product, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY p.name ORDER BY revenue DESC, product LIMIT 10
"""

REVENUE_BY_REGION_MONTH_SQL = STAR_SCHEMA_SQL + """
SELECT c.state AS region, CAST(year(f.transaction_date) AS INTEGER) AS year,
       CAST(month(f.transaction_date) AS INTEGER) AS month,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

TOP_PRODUCTS_BY_REGION_YEAR_SQL = STAR_SCHEMA_SQL + """
, per_name AS (
    SELECT c.state AS region, CAST(year(f.transaction_date) AS INTEGER) AS year, p.name AS product,
           CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
    FROM fact_sales f
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY region, year ORDER BY revenue DESC, product) AS INTEGER) AS rank
    FROM per_name
)
SELECT region, year, rank, product, revenue FROM ranked WHERE rank <= 10
"""


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sales and buyers per product category (categories exactly as stored)."""
    star = Published(spark, source_dir)
    return kpis.revenue_by_attribute(star.fact_sales, star.dim_product, "product_id", "category")


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sales and buyers per customer segment."""
    star = Published(spark, source_dir)
    return kpis.revenue_by_attribute(star.fact_sales, star.dim_customer, "customer_id", "segment")


REVENUE_BY_CATEGORY_SQL = STAR_SCHEMA_SQL + """
SELECT p.category, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category ORDER BY revenue DESC, p.category
"""

REVENUE_BY_SEGMENT_SQL = STAR_SCHEMA_SQL + """
SELECT c.segment, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.segment ORDER BY revenue DESC, c.segment
"""


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the share of buyers with two or more accepted sales in it."""
    return kpis.repeat_purchase_rate(Published(spark, source_dir).fact_sales)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase month's buyers who buy again in each later month."""
    return kpis.cohort_retention(Published(spark, source_dir).fact_sales)


REPEAT_PURCHASE_RATE_SQL = STAR_SCHEMA_SQL + """
, buyers AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
           customer_id, count(*) AS sales
    FROM fact_sales GROUP BY 1, 2, 3
)
SELECT year, month, count(*) AS buyers, count(*) FILTER (sales > 1) AS repeat_buyers,
       count(*) FILTER (sales > 1) / count(*) AS repeat_rate
FROM buyers GROUP BY year, month
"""

COHORT_RETENTION_SQL = STAR_SCHEMA_SQL + """
, active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS bought FROM fact_sales
), firsts AS (
    SELECT customer_id, min(bought) AS cohort FROM active GROUP BY customer_id
), cohorts AS (
    SELECT cohort, count(*) AS buyers FROM firsts GROUP BY cohort
), months AS (
    SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 MONTH)) AS DATE) AS bought FROM active
), returned AS (
    SELECT cohort, bought, count(*) AS buyers FROM active JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(year(c.cohort) AS INTEGER) AS cohort_year, CAST(month(c.cohort) AS INTEGER) AS cohort_month,
       CAST(year(m.bought) AS INTEGER) AS year, CAST(month(m.bought) AS INTEGER) AS month,
       c.buyers AS cohort_buyers, coalesce(r.buyers, 0) AS returning_buyers,
       coalesce(r.buyers, 0) / c.buyers AS retention
FROM cohorts c JOIN months m ON m.bought > c.cohort
LEFT JOIN returned r ON r.cohort = c.cohort AND r.bought = m.bought
"""
