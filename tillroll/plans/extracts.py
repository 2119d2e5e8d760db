"""Extracts for analysts: the result of any SQL text over the published star schema, as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.star import STAR_SCHEMA_SQL, published_warehouse, register_warehouse_views, warehouse_dir
from tillroll.session import dataset_dir
from tillroll.sources.files import exact_csv_scan, exact_csv_sink, sql_scan

# Every accepted sale with the details of its customer and product.
SALES_WITH_DETAILS = """
SELECT f.transaction_id, f.transaction_date, f.customer_id, c.state AS region, c.city, c.segment,
       f.product_id, p.name AS product, p.category, f.quantity, f.total_amount
FROM fact_sales f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_product p ON f.product_id = p.product_id
"""


def sales_extract(spark: SparkSession, source_dir: str, query: str = SALES_WITH_DETAILS, args: dict | None = None, path: str | None = None) -> DataFrame:
    """Run ``query`` over ``fact_sales``, ``dim_customer`` and ``dim_product`` and save the result as headed CSV.

    ``args`` binds the query's named parameters (``:name``) as values. All tables come from one
    published snapshot, seen by this query alone. The files replace an earlier extract at
    ``path`` (default: ``sales_extract`` beside the warehouse); what is returned is read back
    from them.
    """
    published_warehouse(spark, source_dir)
    own = spark.newSession()  # its views do not meet those of the caller
    register_warehouse_views(own, warehouse_dir(spark, source_dir))
    path = path or f"{dataset_dir(spark, source_dir)}/sales_extract"
    result = sql_scan(own, query, args)
    exact_csv_sink(result, path)
    return exact_csv_scan(spark, path, result.schema)


SALES_EXTRACT_SQL = STAR_SCHEMA_SQL + SALES_WITH_DETAILS
