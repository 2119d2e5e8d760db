"""Publish every data route of the dashboard as JSON record files.

Every route reads the published warehouse tables (refreshed first if none
were published), so one export never cleans or validates the inputs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import evaluation as ev
from tillroll.operators import kpis
from tillroll.plans import baskets, churn
from tillroll.plans.baskets import BASKET_ITEMSETS_SQL
from tillroll.plans.star import STAR_SCHEMA_SQL, published_warehouse
from tillroll.session import dataset_dir
from tillroll.sources.files import json_sink

ROUTES = [
    "/total-revenue",
    "/total-orders",
    "/total-customers",
    "/avg-order-value",
    "/revenue-by-region",
    "/monthly-sales",
    "/top-products",
    "/predict-churn",
    "/churn-metrics",
    "/market-basket",
]


def route_file(root: str, route: str) -> str:
    return f"{root.rstrip('/')}/{route.strip('/')}"


def route_results(spark: SparkSession, source_dir: str, route_dir: str) -> dict[str, DataFrame]:
    """The DataFrame behind each route (the churn card reads the published scores)."""
    tables = published_warehouse(spark, source_dir)
    fact, dim_customer, dim_product = tables["fact_sales"], tables["dim_customer"], tables["dim_product"]
    return {
        "/total-revenue": kpis.total_revenue(fact),
        "/total-orders": kpis.total_orders(fact),
        "/total-customers": kpis.total_customers(fact),
        "/avg-order-value": kpis.avg_order_value(fact),
        "/revenue-by-region": kpis.revenue_by_region(fact, dim_customer),
        "/monthly-sales": kpis.monthly_sales_filtered(fact, dim_customer),
        "/top-products": kpis.top_products_filtered(fact, dim_product, dim_customer),
        "/predict-churn": churn.current_scores(spark, source_dir, fact),
        "/market-basket": baskets.serve_basket_rules(spark, source_dir),
    }


def export_routes(spark: SparkSession, source_dir: str, route_dir: str) -> DataFrame:
    """Write one JSON records file per route and count the records read back."""
    results = route_results(spark, source_dir, route_dir)
    for route, df in results.items():
        json_sink(df, route_file(route_dir, route), single_file=route != "/predict-churn")
    scores = spark.read.schema(churn.SCORES_SCHEMA).json(route_file(route_dir, "/predict-churn"))
    json_sink(ev.risk_summary(scores), route_file(route_dir, "/churn-metrics"), single_file=True)
    counts = [
        spark.read.json(route_file(route_dir, r)).agg(F.count(F.lit(1)).cast("bigint").alias("records")).select(
            F.lit(r).alias("route"), "records"
        )
        for r in ROUTES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def export_route_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every route's result as JSON records; (route, records) per route."""
    return export_routes(spark, source_dir, f"{dataset_dir(spark, source_dir)}/routes")


def _joined_ctes(first: str, second: str) -> str:
    """Two ``WITH ...`` blocks of reference SQL as one."""
    body = second.strip()
    assert body.upper().startswith("WITH")
    return first.rstrip() + ",\n" + body[4:]


# Reference SQL (DuckDB): records per published route, over the raw tables.
EXPORT_ROUTE_JSON_SQL = _joined_ctes(STAR_SCHEMA_SQL, BASKET_ITEMSETS_SQL) + """
SELECT route, CAST(records AS BIGINT) AS records FROM (
    SELECT '/total-revenue' AS route, 1 AS records
    UNION ALL SELECT '/total-orders', 1
    UNION ALL SELECT '/total-customers', 1
    UNION ALL SELECT '/avg-order-value', 1
    UNION ALL SELECT '/revenue-by-region', (SELECT count(DISTINCT c.state) FROM fact_sales f
                                           JOIN dim_customer c ON f.customer_id = c.customer_id)
    UNION ALL SELECT '/monthly-sales', (SELECT count(DISTINCT (year(transaction_date), month(transaction_date)))
                                       FROM fact_sales)
    UNION ALL SELECT '/top-products', (SELECT least(10, count(DISTINCT p.name)) FROM fact_sales f
                                      JOIN dim_product p ON f.product_id = p.product_id)
    UNION ALL SELECT '/predict-churn', (SELECT count(DISTINCT customer_id) FROM fact_sales)
    UNION ALL SELECT '/churn-metrics', 1
    UNION ALL SELECT '/market-basket', (SELECT count(*) FROM top_rules)
)
"""
