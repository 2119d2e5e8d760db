"""Backtest of the churn model: train at an earlier date, score at a later one, compare with what happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import churn_model as cm
from tillroll.operators import evaluation as ev
from tillroll.operators import features as ft
from tillroll.plans.star import STAR_SCHEMA_SQL, published_warehouse
from tillroll.session import dataset_dir, materialize

DAYS = 90  # a customer without a sale for this long has churned


def examples_at(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Scoring features of every customer as of ``cutoff``, and whether it bought nothing in the next 90 days."""
    past = fact.where(F.col("transaction_date") <= F.lit(cutoff))
    ahead = fact.where((F.col("transaction_date") > F.lit(cutoff)) & (F.col("transaction_date") <= F.lit(cutoff + dt.timedelta(DAYS))))
    buyers = ahead.select("customer_id").distinct().withColumn("churned", F.lit(0))
    features = ft.scoring_features(past, today=F.lit(cutoff))
    return features.join(buyers, "customer_id", "left").withColumn("churned", F.coalesce("churned", F.lit(1)))


def backtest(fact: DataFrame) -> DataFrame:
    """``customer_id``, ``churn_probability`` and ``churned`` of every customer known 90 days before the latest sale.

    The model learns from the customers known 180 days before it, and from nothing that happened
    after the day it scores. The probability is null when those customers all churned or none did.
    """
    last = fact.agg(F.max("transaction_date")).first()[0]
    if last is None:
        return fact.sparkSession.createDataFrame([], "customer_id bigint, churn_probability double, churned int")
    train = materialize(examples_at(fact, last - dt.timedelta(2 * DAYS)))
    test = examples_at(fact, last - dt.timedelta(DAYS))
    if train.select("churned").distinct().count() < 2:
        return test.select("customer_id", F.lit(None).cast("double").alias("churn_probability"), "churned")
    return cm.predict(cm.train_logistic(train, label="churned"), test).select("customer_id", F.col("probability").alias("churn_probability"), "churned")


def backtest_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest over the published fact; also writes accuracy, precision, recall and ROC AUC.

    The saved scoring model is neither used nor replaced.
    """
    folder = f"{dataset_dir(spark, source_dir)}/churn"
    backtest(published_warehouse(spark, source_dir)["fact_sales"]).write.mode("overwrite").parquet(f"{folder}/backtest")
    tested = spark.read.parquet(f"{folder}/backtest")
    probability = F.col("churn_probability")
    scored = tested.where(probability.isNotNull()).select(
        F.lit("logistic").alias("model"), F.col("churned").alias("label"), probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction")
    )
    measures = ev.compare_models(scored).join(ev.roc_auc(scored, score="probability", group_cols=["model"]), "model")
    measures.write.mode("overwrite").parquet(f"{folder}/backtest_measures")
    return tested


# Reference SQL (DuckDB) for the customers tested and what became of them.
BACKTEST_OUTCOMES_SQL = STAR_SCHEMA_SQL + """
, span AS (SELECT max(transaction_date) AS last FROM fact_sales)
SELECT customer_id, CAST(max(transaction_date) <= last - 90 AS INTEGER) AS churned
FROM fact_sales, span GROUP BY customer_id, last HAVING min(transaction_date) <= last - 90
"""
