"""Laws the jobs promise, checked on the generated test tables."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import source
from tillroll.operators.cleaning import clean_products, clean_transactions
from tillroll.plans import baskets, churn, increments, sales
from tillroll.plans.star import published_warehouse
from tillroll.sources.raw import RawTables

SRC = "sf0.01"


def value(df):
    return df.first()[0]


def test_revenue_adds_up(spark):
    src = source(SRC)
    total = value(sales.total_revenue(spark, src))
    assert total == sum(r.monthly_revenue for r in sales.monthly_sales(spark, src).collect())
    assert total == sum(r.revenue for r in sales.revenue_by_region(spark, src).collect())
    cards = sales.total_orders(spark, src).first()[0], value(sales.avg_order_value(spark, src))
    assert cards[1] * cards[0] == pytest.approx(float(total))


def test_all_regions_at_once_equal_the_filtered_charts(spark):
    src = source(SRC)
    by_region = sales.revenue_by_region_month(spark, src)
    region = by_region.groupBy("region").agg(F.sum("revenue").alias("r")).orderBy(F.desc("r")).first().region
    rows = by_region.filter((F.col("region") == region) & (F.col("year") == 2025)).select("year", "month", "revenue")
    assert sorted(rows.collect()) == sorted(sales.monthly_sales_filtered(spark, src, 2025, region).collect())
    top = sales.top_products_by_region_year(spark, src).filter((F.col("region") == region) & (F.col("year") == 2024))
    expected = [(r.product, r.revenue) for r in sales.top_products_filtered(spark, src, 2024, region).collect()]
    assert [(r.product, r.revenue) for r in top.orderBy("rank").collect()] == expected


def test_unfiltered_charts_equal_the_warehouse_queries(spark):
    src = source(SRC)
    assert [tuple(r) for r in sales.monthly_sales_filtered(spark, src).collect()] == [
        tuple(r) for r in sales.monthly_sales(spark, src).collect()
    ]
    assert [tuple(r) for r in sales.top_products_filtered(spark, src).collect()] == [
        tuple(r) for r in sales.top_products(spark, src).collect()
    ]


def test_approximate_counts_stay_within_their_bounds(spark):
    src = source(SRC)
    exact = value(sales.total_customers(spark, src))
    assert abs(value(sales.approx_total_customers(spark, src)) - exact) <= 0.02 * exact
    data = churn.churn_dataset(spark, src)
    approx = {r.column_name: r for r in churn.approx_describe_churn_dataset(spark, src).collect()}
    for col in ["total_spend", "recency", "customer_age"]:
        values = sorted(r[0] for r in data.select(col).dropna().collect())
        n = len(values)
        for p, q in [(0.25, approx[col].q25), (0.5, approx[col].q50), (0.75, approx[col].q75)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_raising_days_never_creates_churn(spark):
    src = source(SRC)
    at_90 = {r.customer_id: r.churn for r in churn.churn_labels(spark, src, 90).collect()}
    at_120 = {r.customer_id: r.churn for r in churn.churn_labels(spark, src, 120).collect()}
    assert all(at_120[c] <= at_90[c] for c in at_90)
    recency = churn.customer_recency(spark, src)
    assert recency.agg(F.min("recency")).first()[0] == 0


def test_cleaning_is_idempotent_and_ignores_resends(spark):
    raw = RawTables(spark, source(SRC))
    once = clean_products(raw.products)
    assert sorted(once.collect()) == sorted(clean_products(once).collect())
    sales_rows = raw.transactions
    resent = sales_rows.unionByName(sales_rows.limit(500).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 3 DAYS")))
    assert sorted(clean_transactions(sales_rows).clean.collect()) == sorted(clean_transactions(resent).clean.collect())


def test_merge_result_does_not_depend_on_the_drops(spark, scratch_dir):
    src = source("sf0.001")
    tables = published_warehouse(spark, src)
    dims = tables["dim_product"], tables["dim_customer"]
    raw = RawTables(spark, src).transactions
    cut = raw.approxQuantile("transaction_id", [0.5], 0.0)[0]

    def merged(parts, name):
        for part in parts:
            increments.apply_drop(part, *dims, f"{scratch_dir}/{name}")
        return sorted(tuple(r) for r in increments.merged_fact(spark, f"{scratch_dir}/{name}").collect())

    whole = merged([raw], "whole")
    halves = merged([raw.filter(F.col("transaction_id") >= cut), raw.filter(F.col("transaction_id") < cut)], "halves")
    replayed = merged([raw, raw.filter(F.col("transaction_id") < cut)], "replayed")
    assert whole and whole == halves == replayed


def test_model_outputs_follow_their_probabilities(spark):
    src = source("sf0.001")
    held = churn.predict_holdout(spark, src).collect()
    assert held and all(r.prediction == int(r.probability > 0.5) for r in held)
    scores = churn.score_churn(spark, src).collect()
    assert scores and all(0 < r.churn_probability < 1 for r in scores)
    for r in scores:
        p = r.churn_probability
        assert r.risk == ("High" if p > 0.7 else "Medium" if p > 0.4 else "Low")
    evaluation = churn.evaluate_churn_models(spark, src).collect()
    assert [r.model for r in evaluation] == ["logistic", "random_forest"]
    assert all(0 <= v <= 1 for r in evaluation for v in (r.accuracy, r.precision, r.recall, r.roc_auc))


def test_no_omitted_rule_beats_the_last_kept(spark):
    src = source(SRC)
    top = baskets.top_rules(spark, src).collect()
    rules = baskets.association_rules(spark, src)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert rules.filter(F.col("lift") > top[-1].lift).count() <= len(top)
