import pytest

from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.plans import sales

CASES = [
    ("total_revenue", sales.total_revenue, sales.TOTAL_REVENUE_SQL),
    ("total_orders", sales.total_orders, sales.TOTAL_ORDERS_SQL),
    ("total_customers", sales.total_customers, sales.TOTAL_CUSTOMERS_SQL),
    ("avg_order_value", sales.avg_order_value, sales.AVG_ORDER_VALUE_SQL),
    ("revenue_by_region", sales.revenue_by_region, sales.REVENUE_BY_REGION_SQL),
    ("monthly_sales", sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    ("monthly_sales_filtered", sales.monthly_sales_filtered, sales.MONTHLY_SALES_UNFILTERED_SQL),
    ("top_products", sales.top_products, sales.TOP_PRODUCTS_SQL),
    ("top_products_filtered", sales.top_products_filtered, sales.TOP_PRODUCTS_UNFILTERED_SQL),
    ("revenue_by_region_month", sales.revenue_by_region_month, sales.REVENUE_BY_REGION_MONTH_SQL),
    ("top_products_by_region_year", sales.top_products_by_region_year, sales.TOP_PRODUCTS_BY_REGION_YEAR_SQL),
    ("revenue_by_category", sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_segment", sales.revenue_by_segment, sales.REVENUE_BY_SEGMENT_SQL),
    ("repeat_purchase_rate", sales.repeat_purchase_rate, sales.REPEAT_PURCHASE_RATE_SQL),
    ("cohort_retention", sales.cohort_retention, sales.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_kpi_matches_reference_sql(spark, scale, name, query, sql):
    assert_same_rows(query(spark, source(scale)), source(scale), sql)
