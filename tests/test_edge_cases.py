"""Hand-worked cases for the semantics the warehouse, KPIs, features and metrics promise."""

import contextlib
import io
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillroll.operators import features as ft
from tillroll.operators import kpis
from tillroll.operators.cleaning import clean_customers, clean_products, clean_transactions
from tillroll.operators.loading import price_sales
from tillroll.plans.star import build_star_schema


@pytest.fixture(scope="module")
def star(spark):
    return build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_cards(star):
    cards = one(kpis.sales_cards(star.fact_sales))
    assert cards.total_revenue == Decimal("163.50")
    assert cards.total_orders == 5 and cards.total_customers == 3
    assert cards.avg_order_value == pytest.approx(32.70)


def test_cards_are_zero_on_no_sales(star):
    empty = star.fact_sales.limit(0)
    cards = one(kpis.sales_cards(empty))
    assert (cards.total_revenue, cards.total_orders, cards.total_customers, cards.avg_order_value) == (0, 0, 0, 0.0)
    assert one(kpis.total_revenue(empty)).total_revenue == 0


def test_revenue_by_region_skips_regions_without_sales(star):
    rows = kpis.revenue_by_region(star.fact_sales, star.dim_customer).collect()
    assert [(r.region, r.revenue) for r in rows] == [("Ohio", Decimal("146.50")), ("Utah", Decimal("17.00"))]


def test_monthly_sales_have_no_empty_months(star):
    rows = kpis.monthly_sales(star.fact_sales).collect()
    assert [(r.year, r.month, r.monthly_revenue) for r in rows] == [
        (2024, 11, Decimal("50.00")), (2024, 12, Decimal("88.00")), (2025, 3, Decimal("25.50"))
    ]


def test_filtered_month_and_products(star):
    rows = kpis.monthly_sales_filtered(star.fact_sales, star.dim_customer, 2024, "Ohio").collect()
    assert [(r.month, r.revenue) for r in rows] == [(11, Decimal("50.00")), (12, Decimal("71.00"))]
    top = kpis.top_products_filtered(star.fact_sales, star.dim_product, star.dim_customer, "2024", "Ohio").collect()
    assert [(r.product, r.revenue) for r in top] == [("Lamp", Decimal("70.00")), ("Desk", Decimal("51.00"))]


@pytest.mark.parametrize("region", ["ohio", "x' OR '1'='1", "Ohio "])
def test_region_is_matched_literally(star, region):
    assert kpis.top_products_filtered(star.fact_sales, star.dim_product, star.dim_customer, None, region).count() == 0


def test_products_sharing_a_name_merge(star):
    rows = kpis.top_products(star.fact_sales, star.dim_product).collect()
    assert [(r.name, r.total_revenue) for r in rows] == [("Lamp", Decimal("87.00")), ("Desk", Decimal("76.50"))]


def test_year_filter_reaches_the_scan_as_a_date_range(spark, scratch_dir):
    fact = fx.sales(spark).select("transaction_id", F.col("transaction_date").cast("date").alias("transaction_date"))
    fact.write.parquet(f"{scratch_dir}/fact")
    read = spark.read.parquet(f"{scratch_dir}/fact")
    customers = spark.createDataFrame([], "customer_id bigint, state string")
    plan = kpis.filter_sales(read.withColumn("customer_id", F.lit(1).cast("bigint")), customers, 2024)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(transaction_date,2024-01-01)" in x and "LessThan(transaction_date,2025-01-01)" in x for x in pushed), pushed


def test_churn_table_boundaries(star, spark):
    priced = price_sales(star.clean_sales, star.clean_products)
    rows = {r.customer_id: r for r in ft.churn_dataset(priced, star.clean_customers).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].total_spend, rows[1].avg_order_value, rows[1].purchase_frequency) == (45.5, 22.75, 2)
    assert (rows[1].recency, rows[1].customer_age, rows[1].churn) == (0, 820, 0)
    assert (rows[2].recency, rows[2].customer_age, rows[2].churn) == (90, 303, 0)
    assert (rows[3].total_spend, rows[3].recency, rows[3].customer_age, rows[3].churn) == (101.0, 91, -10, 1)


def test_unknown_product_counts_toward_frequency_but_not_the_mean(spark):
    sales = fx.sales(spark, [(1, 1, 1, 2, "2024-12-15"), (2, 99, 1, 1, "2024-12-16")])
    products = clean_products(fx.products(spark))
    priced = price_sales(clean_transactions(sales).clean, products)
    row = one(ft.customer_aggregates(priced))
    assert (row.total_spend, row.avg_order_value, row.purchase_frequency) == (20.0, 20.0, 2)
    assert one(priced.filter("product_id = 99")).total_amount is None


def test_dirty_products_clean_as_specified(spark):
    raw = fx.products(
        spark,
        [
            (1, "Lamp", "Toys", 10.0),
            (1, "Lamp", "Toys", 10.00),
            (2, "Desk", None, 25.50),
            (3, None, "Books", 4.25),
            (4, "Kite", "Toys", 99.99),
            (4, "Kite", "Toys", 89.99),
            (5, 'Mug, "XL"', "Home & Kitchen", 7.50),
        ],
    )
    clean = clean_products(raw)
    assert sorted(r.product_id for r in clean.collect()) == [1, 4, 4, 5]
    star = build_star_schema(raw, fx.customers(spark), fx.sales(spark, [(1, 1, 1, 1, "2024-01-01")]))
    rejected = {(r.table_name, r.id, r.reason) for r in star.rejections.collect()}
    assert ("products", 4, "several_rows") in rejected
    assert sorted(r.product_id for r in star.dim_product.collect()) == [1, 5]


def test_unreadable_dates_are_set_aside_not_raised(spark):
    raw = fx.customers(
        spark,
        [
            (1, "Ann", "Akron", "Ohio", "2025-02-29", "Basic"),
            (2, "Bob", "Provo", "Utah", "2024/07/15", "Basic"),
            (3, "Cy", "Dayton", "Ohio", "unknown", "Gold"),
            (4, "Di", "Ames", "Iowa", "2024-02-29", "Plus"),
        ],
    )
    cleaned = clean_customers(raw)
    assert [r.join_date for r in cleaned.clean.collect()] == [dt.date(2024, 2, 29)]
    assert sorted(r.customer_id for r in cleaned.rejected.collect()) == [1, 2, 3]


def test_limits_and_keys_reject_whole_ids(spark):
    products = fx.products(spark, [(1, "L" * 101, "Toys", 1.0), (2, "Desk", "Toys", 100000000.0), (3, "Ok", "Toys", 1.0)])
    customers = fx.customers(spark, [(1, "Ann", "Akron", "Ohio", "2023-01-01", "Basic"), (1, "Ann", "Akron", "Utah", "2023-01-01", "Basic")])
    sales = fx.sales(spark, [(1, 3, 1, 1, "2024-01-01"), (2, 3, 1, 2, "2024-01-01"), (2, 3, 1, 3, "2024-01-01")])
    star = build_star_schema(products, customers, sales)
    rejected = {(r.table_name, r.id, r.reason) for r in star.rejections.collect()}
    assert rejected == {
        ("products", 1, "name_too_long"),
        ("products", 2, "price_overflow"),
        ("customers", 1, "several_rows"),
        ("transactions", 1, "customer_not_accepted"),
        ("transactions", 2, "several_versions"),
        ("transactions", 2, "customer_not_accepted"),
    }
    assert star.fact_sales.count() == 0


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = one(ft.describe_columns(df, ["v"]))
    assert (row["count"], row.q25, row.q50, row.q75, row["min"], row["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    single = one(ft.describe_columns(df.filter("v = 3"), ["v"]))
    assert single.std is None and single.q25 == 3.0


def test_quartiles_match_numpy_on_skewed_values(spark):
    import numpy as np

    values = [0.0] * 400 + [float(i % 37) for i in range(800)] + [1e6]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = one(ft.describe_columns(df, ["v"]))
    expected = np.quantile(np.array(values), [0.25, 0.5, 0.75])
    assert (row.q25, row.q50, row.q75) == pytest.approx(tuple(expected))
