"""The backtest learns nothing from the future and leaves the saved model alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.plans import backtest, churn
from tillroll.plans.star import published_warehouse
from tillroll.session import dataset_dir
from tillroll.sources.files import path_exists


def test_outcomes_and_measures(spark):
    src = source("sf0.01")
    found = backtest.backtest_churn(spark, src)
    assert_same_rows(found.select("customer_id", "churned"), src, backtest.BACKTEST_OUTCOMES_SQL)
    assert found.where("churn_probability IS NULL OR churn_probability NOT BETWEEN 0 AND 1").isEmpty()
    measures = spark.read.parquet(f"{dataset_dir(spark, src)}/churn/backtest_measures").first()
    right = found.where((F.col("churn_probability") > 0.5).cast("int") == F.col("churned")).count()
    assert measures.accuracy == pytest.approx(right / found.count()) and measures.roc_auc > 0.5


def test_later_sales_never_change_a_probability(spark):
    src = source("sf0.001")
    fact = published_warehouse(spark, src)["fact_sales"]
    last = fact.agg(F.max("transaction_date")).first()[0]
    later = F.col("transaction_date") > F.lit(last - dt.timedelta(90))
    changed = fact.where(~later | (F.col("transaction_date") == F.lit(last)))  # most sales after the test date never happened

    def probabilities(rows):
        return {r.customer_id: r.churn_probability for r in backtest.backtest(rows).collect()}

    saved_before = path_exists(spark, churn.model_path(spark, src))
    assert probabilities(changed) == pytest.approx(probabilities(fact), abs=1e-9)
    assert path_exists(spark, churn.model_path(spark, src)) == saved_before


def test_no_sales_and_one_outcome(spark):
    schema = "transaction_id bigint, customer_id bigint, product_id bigint, quantity int, total_amount decimal(12,2), transaction_date date"
    assert backtest.backtest(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, 1, 1, 1, None, dt.date(2025, 1, 1)), (2, 2, 1, 1, None, dt.date(2025, 12, 1))]
    fact = spark.createDataFrame(rows, schema).withColumn("total_amount", F.lit(5).cast("decimal(12,2)"))
    assert [tuple(r) for r in backtest.backtest(fact).collect()] == [(1, None, 1)]
