"""Churn jobs: customer features, the stored training table, model training and
evaluation, batch scoring and the churn cards of the dashboard."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import churn_model as cm
from tillroll.operators import evaluation as ev
from tillroll.operators import features as ft
from tillroll.operators import kpis
from tillroll.operators.cleaning import clean_customers, clean_products
from tillroll.operators.loading import price_sales
from tillroll.operators.quality import null_profile
from tillroll.plans.star import (
    STAR_SCHEMA_SQL,
    StarSchema,
    current_snapshot,
    published_warehouse,
    star_from_source,
    stored_sales,
    warehouse_dir,
)
from tillroll.schemas import CHURN_DATASET, CHURN_FEATURES
from tillroll.session import clustered, dataset_dir, materialize, packed
from tillroll.sources.files import csv_scan, csv_sink, json_scan, json_sink, path_exists
from tillroll.sources.raw import RawTables

log = logging.getLogger(__name__)

SCORES_SCHEMA = "customer_id bigint, churn_probability double, risk string"


def _out(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return "/".join([dataset_dir(spark, source_dir), *parts])


def _priced(star: StarSchema) -> DataFrame:
    return price_sales(star.clean_sales, star.clean_products)


def customer_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, mean order value, purchases and last purchase per buying customer."""
    return ft.customer_aggregates(_priced(star_from_source(spark, source_dir)))


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each buyer's last purchase to the latest sale."""
    return ft.customer_recency(_priced(star_from_source(spark, source_dir)))


def customer_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each buyer's join date(s) to the latest sale."""
    star = star_from_source(spark, source_dir)
    return ft.customer_tenure(_priced(star), star.clean_customers)


def churn_labels(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Churned (1) when the last purchase is more than ``days`` before the latest sale."""
    return ft.churn_labels(ft.customer_recency(_priced(star_from_source(spark, source_dir))), days)


def churn_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn training table, as a lazy plan over the clean layers."""
    star = star_from_source(spark, source_dir)
    return ft.churn_dataset(_priced(star), star.clean_customers)


def published_churn_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn training table from the sales that the last refresh stored, so that they need not be cleaned again."""
    sales = stored_sales(spark, current_snapshot(spark, warehouse_dir(spark, source_dir)))
    raw = RawTables(spark, source_dir)
    columns = ["customer_id", "transaction_date", "total_amount"]
    # Accepted sales have their amount. The training table also counts the refused ones, at each price on file.
    refused = price_sales(sales.where("refused"), clean_products(clustered(raw.products, "product_id")).hint("merge"))
    priced = sales.where("NOT refused").select(*columns).unionByName(refused.select(*columns))
    return ft.churn_dataset(priced, clean_customers(clustered(raw.customers, "customer_id")).clean)


def churn_dataset_path(spark: SparkSession, source_dir: str) -> str:
    return _out(spark, source_dir, "churn", "dataset_csv")


def build_churn_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the churn training table from the clean layers and store it as a headed
    CSV (replacing an earlier copy); returns the stored rows read back."""
    path = churn_dataset_path(spark, source_dir)
    csv_sink(churn_dataset(spark, source_dir), path)
    return read_churn_dataset(spark, path)


def read_churn_dataset(spark: SparkSession, path: str) -> DataFrame:
    """The stored churn table with its declared column types."""
    return csv_scan(spark, path, CHURN_DATASET)


def scoring_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring-time features from the accepted fact (customer age fixed at 365)."""
    return ft.scoring_features(star_from_source(spark, source_dir).fact_sales)


def describe_churn_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact summary statistics of every column of the churn table."""
    dataset = materialize(churn_dataset(spark, source_dir))
    return ft.describe_columns(dataset, ["customer_id", *CHURN_FEATURES, "churn"])


def approx_describe_churn_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for very large tables."""
    return ft.approx_describe_columns(churn_dataset(spark, source_dir), ["customer_id", *CHURN_FEATURES, "churn"])


# --- model-free scores: exercise the metrics on a stand-in score -------------


def _stand_in(spark: SparkSession, source_dir: str, multiplier: int = 3) -> DataFrame:
    ds = churn_dataset(spark, source_dir)
    return ds.select(
        "customer_id",
        F.col("churn").alias("label"),
        ev.stand_in_score(multiplier=multiplier),
    ).withColumn("prediction", ev.predicted())


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual versus predicted churn class of the stand-in score, four cells."""
    return ev.confusion_matrix(_stand_in(spark, source_dir))


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the stand-in score."""
    return ev.binary_metrics(_stand_in(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stand-in score."""
    return ev.classification_report(_stand_in(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC curve of the stand-in score."""
    return ev.roc_curve(_stand_in(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area under the exact ROC curve of the stand-in score."""
    return ev.roc_auc(_stand_in(spark, source_dir))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision and recall of two stand-in models side by side."""
    times3 = _stand_in(spark, source_dir, 3).withColumn("model", F.lit("times3"))
    times2 = _stand_in(spark, source_dir, 2).withColumn("model", F.lit("times2"))
    return ev.compare_models(times3.unionByName(times2))


def risk_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """High, Medium or Low risk of every customer from the stand-in probability."""
    return _stand_in(spark, source_dir).select(
        "customer_id", F.col("score").alias("churn_probability"), ev.risk_tier().alias("risk")
    )


def risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share and number of High-risk customers of the stand-in probabilities."""
    return ev.risk_summary(risk_tiers(spark, source_dir))


# --- models ------------------------------------------------------------------


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the churn table's customers."""
    return cm.train_test_split(churn_dataset(spark, source_dir))


def _scaled(dataset: DataFrame) -> tuple[DataFrame, cm.Scaler]:
    rows = cm.model_rows(dataset)
    scaler = cm.fit_scaler(rows.filter(F.col("split") == "train"))
    return rows, scaler


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model rows z-scored with training-only means and deviations."""
    rows, scaler = _scaled(churn_dataset(spark, source_dir))
    return cm.standard_scale(rows, scaler).select("customer_id", "split", *CHURN_FEATURES)


def model_path(spark: SparkSession, source_dir: str) -> str:
    return _out(spark, source_dir, "models", "churn_logistic")


def _fit_logistic(rows: DataFrame, scaler: cm.Scaler) -> PipelineModel:
    return cm.train_logistic(rows.filter(F.col("split") == "train"), scaler=scaler)


def _coefficients_frame(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(cm.logistic_coefficients(model), "feature string, coefficient double")


def train_churn_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit scaler + logistic model on the training rows, save them as one artifact and
    return the coefficients (and intercept), largest first."""
    model = _fit_and_save(spark, source_dir, churn_dataset(spark, source_dir))
    return _coefficients_frame(spark, model).orderBy(F.desc("coefficient"))


def _fit_and_save(spark: SparkSession, source_dir: str, dataset: DataFrame) -> PipelineModel:
    dataset = dataset.persist()
    rows, scaler = _scaled(packed(dataset))
    model = _fit_logistic(rows, scaler)
    model.write().overwrite().save(model_path(spark, source_dir))
    dataset.unpersist()
    return model


def _fit_forest(rows: DataFrame, scaler: cm.Scaler):
    train = cm.standard_scale(rows.filter(F.col("split") == "train"), scaler)
    return cm.train_forest(train)


def train_churn_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the random forest on the scaled training rows; feature importances, largest first."""
    dataset = churn_dataset(spark, source_dir).persist()
    rows, scaler = _scaled(packed(dataset))
    forest = _fit_forest(rows, scaler)
    dataset.unpersist()
    return spark.createDataFrame(cm.forest_importances(forest), "feature string, importance double").orderBy(
        F.desc("importance")
    )


def _holdout(rows: DataFrame, model: PipelineModel) -> DataFrame:
    test = rows.filter(F.col("split") == "test").withColumn("_age", F.col("customer_age"))
    return cm.predict(model, test).select(
        "customer_id", F.col("_age").alias("customer_age"), F.col("churn").alias("label"), "probability", "prediction"
    )


def predict_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn probability and class of every hold-out customer from the fitted logistic model."""
    dataset = churn_dataset(spark, source_dir).persist()
    rows, scaler = _scaled(packed(dataset))
    if rows.filter(F.col("split") == "train").isEmpty():
        return spark.createDataFrame([], "customer_id bigint, customer_age int, label int, probability double, prediction int")
    return _holdout(rows, _fit_logistic(rows, scaler))


def _scored_holdout(rows: DataFrame, scaler: cm.Scaler, model: PipelineModel, forest) -> DataFrame:
    """(model, label, probability, prediction) of both models on the hold-out rows."""
    logistic = _holdout(rows, model).withColumn("model", F.lit("logistic"))
    test_scaled = cm.standard_scale(rows.filter(F.col("split") == "test"), scaler)
    trees = cm.forest_predict(forest, test_scaled).select(
        "customer_id", F.col("churn").alias("label"), "probability", "prediction"
    ).withColumn("model", F.lit("random_forest"))
    return logistic.select("model", "label", "probability", "prediction").unionByName(
        trees.select("model", "label", "probability", "prediction")
    )


def _measures(scored: DataFrame) -> DataFrame:
    metrics = ev.compare_models(scored)
    auc = ev.roc_auc(scored, score="probability", group_cols=["model"])
    return metrics.join(auc, "model").select("model", "accuracy", "precision", "recall", "roc_auc").orderBy("model")


def _evaluate(rows: DataFrame, scaler: cm.Scaler, model: PipelineModel, forest) -> DataFrame:
    return _measures(_scored_holdout(rows, scaler, model, forest))


def evaluate_churn_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out accuracy, precision, recall and ROC AUC of the logistic and forest models."""
    dataset = churn_dataset(spark, source_dir).persist()
    rows, scaler = _scaled(packed(dataset))
    result = _evaluate(rows, scaler, _fit_logistic(rows, scaler), _fit_forest(rows, scaler))
    measured = result.collect()
    dataset.unpersist()
    return spark.createDataFrame(measured, result.schema)


def train_churn_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole training job over the stored churn table: split, scale, fit both models,
    evaluate them on the hold-out rows, save the logistic artifact and write the
    reports (summary, null profile, confusion matrices, coefficients, importances)."""
    build_churn_dataset(spark, source_dir)
    dataset = read_churn_dataset(spark, churn_dataset_path(spark, source_dir))
    reports = _out(spark, source_dir, "churn", "reports")
    dataset = dataset.persist()
    ft.describe_columns(dataset, list(dataset.columns)).write.mode("overwrite").parquet(f"{reports}/summary")
    null_profile(dataset, "churn_dataset").write.mode("overwrite").parquet(f"{reports}/null_profile")
    rows, scaler = _scaled(packed(dataset))
    model = _fit_logistic(rows, scaler)
    model.write().overwrite().save(model_path(spark, source_dir))
    forest = _fit_forest(rows, scaler)
    _coefficients_frame(spark, model).write.mode("overwrite").parquet(f"{reports}/coefficients")
    spark.createDataFrame(cm.forest_importances(forest), "feature string, importance double").write.mode(
        "overwrite"
    ).parquet(f"{reports}/importances")
    scored = materialize(_scored_holdout(rows, scaler, model, forest))
    for name in ("logistic", "random_forest"):
        ev.confusion_matrix(scored.filter(F.col("model") == name)).write.mode("overwrite").parquet(
            f"{reports}/confusion_{name}"
        )
    _measures(scored).write.mode("overwrite").parquet(f"{reports}/evaluation")
    dataset.unpersist()
    return spark.read.parquet(f"{reports}/evaluation").orderBy("model")


def load_churn_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The saved scaler + logistic artifact; trains it on the published sales first only if none was saved yet.

    A model that exists but cannot be read raises and is left as it is.
    """
    path = model_path(spark, source_dir)
    if not path_exists(spark, path):
        log.info("no churn model at %s; running the training job first", path)
        published_warehouse(spark, source_dir)
        _fit_and_save(spark, source_dir, published_churn_dataset(spark, source_dir))
    return PipelineModel.load(path)


def scores_path(spark: SparkSession, source_dir: str) -> str:
    return _out(spark, source_dir, "routes", "predict-churn")


def score_customers(features: DataFrame, model: PipelineModel) -> DataFrame:
    """churn_probability and risk tier per customer with the saved artifact (never refits)."""
    scored = cm.predict(model, features)
    return scored.select(
        "customer_id", F.col("probability").alias("churn_probability"), ev.risk_tier("probability").alias("risk")
    )


def current_scores(spark: SparkSession, source_dir: str, fact: DataFrame) -> DataFrame:
    """Scores of every buyer of the fact; without buyers there are none, and no model is needed."""
    features = ft.scoring_features(fact)
    if features.isEmpty():
        return spark.createDataFrame([], SCORES_SCHEMA)
    return score_customers(features, load_churn_model(spark, source_dir))


def score_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every buyer of the warehouse fact with the saved model and publish the
    scores as JSON records; returns the published rows."""
    path = scores_path(spark, source_dir)
    json_sink(current_scores(spark, source_dir, published_warehouse(spark, source_dir)["fact_sales"]), path)
    return json_scan(spark, path, SCORES_SCHEMA)


def churn_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn card: High-risk share and count, read back from the published scores."""
    score_churn(spark, source_dir)
    return ev.risk_summary(json_scan(spark, scores_path(spark, source_dir), SCORES_SCHEMA))


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's six cards in one row."""
    cards = kpis.sales_cards(published_warehouse(spark, source_dir)["fact_sales"])
    churn = churn_metrics(spark, source_dir)
    return cards.select(
        "*",
        churn.select("churn_rate").scalar().alias("churn_rate"),
        churn.select("high_risk_customers").scalar().alias("high_risk_customers"),
    )


# Reference SQL (DuckDB) for the feature and metric queries, over the raw tables.
CHURN_DATASET_SQL = STAR_SCHEMA_SQL + """
, priced AS (
    SELECT s.transaction_id, s.product_id, s.customer_id, s.quantity, s.transaction_date, p.price,
           CAST(CAST(s.quantity AS DECIMAL(10,0)) * CAST(p.price AS DECIMAL(20,2)) AS DECIMAL(24,2)) AS total_amount
    FROM clean_sales s LEFT JOIN clean_products p ON s.product_id = p.product_id
),
today AS (SELECT max(transaction_date) AS d FROM priced),
aggregates AS (
    SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_spend,
           CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
           CAST(count(*) AS BIGINT) AS purchase_frequency, max(transaction_date) AS last_purchase
    FROM priced GROUP BY customer_id
),
recency AS (
    SELECT a.customer_id, a.last_purchase, CAST(date_diff('day', a.last_purchase, t.d) AS INTEGER) AS recency
    FROM aggregates a CROSS JOIN today t
),
tenure AS (
    SELECT b.customer_id, CAST(date_diff('day', j.join_date, t.d) AS INTEGER) AS customer_age
    FROM (SELECT DISTINCT customer_id FROM priced) b
    CROSS JOIN today t
    LEFT JOIN (SELECT DISTINCT customer_id, join_date FROM clean_customers) j ON b.customer_id = j.customer_id
),
churn_dataset AS (
    SELECT a.customer_id, a.total_spend, a.avg_order_value, a.purchase_frequency, r.recency, te.customer_age,
           CAST(CASE WHEN r.recency > 90 THEN 1 ELSE 0 END AS INTEGER) AS churn
    FROM aggregates a JOIN recency r ON a.customer_id = r.customer_id
    JOIN tenure te ON a.customer_id = te.customer_id
),
stand_in AS (
    SELECT customer_id, churn AS label,
           CAST(least(999, recency * 3 + customer_id % 400) AS DOUBLE) / 1000.0 AS score,
           CAST(least(999, recency * 2 + customer_id % 400) AS DOUBLE) / 1000.0 AS score2
    FROM churn_dataset
),
cells AS (
    SELECT count_if(label = 0 AND score <= 0.5) AS tn, count_if(label = 0 AND score > 0.5) AS fp,
           count_if(label = 1 AND score <= 0.5) AS fn, count_if(label = 1 AND score > 0.5) AS tp
    FROM stand_in
)
"""

CUSTOMER_AGGREGATES_SQL = CHURN_DATASET_SQL + "SELECT * FROM aggregates"

CUSTOMER_RECENCY_SQL = CHURN_DATASET_SQL + "SELECT * FROM recency"

CUSTOMER_TENURE_SQL = CHURN_DATASET_SQL + "SELECT * FROM tenure"

CHURN_LABELS_SQL = CHURN_DATASET_SQL + """
SELECT customer_id, recency, CAST(CASE WHEN recency > 90 THEN 1 ELSE 0 END AS INTEGER) AS churn FROM recency
"""

BUILD_CHURN_DATASET_SQL = CHURN_DATASET_SQL + "SELECT * FROM churn_dataset"

SCORING_FEATURES_SQL = STAR_SCHEMA_SQL + """
, today AS (SELECT max(transaction_date) AS d FROM fact_sales)
SELECT customer_id, CAST(sum(total_amount) AS DOUBLE) AS total_spend,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(count(*) AS BIGINT) AS purchase_frequency,
       CAST(date_diff('day', max(transaction_date), (SELECT d FROM today)) AS INTEGER) AS recency,
       CAST(365 AS INTEGER) AS customer_age
FROM fact_sales GROUP BY customer_id
"""

DESCRIBE_CHURN_DATASET_SQL = CHURN_DATASET_SQL + """
, long AS (
    UNPIVOT (SELECT CAST(customer_id AS DOUBLE) AS customer_id, CAST(total_spend AS DOUBLE) AS total_spend,
                    CAST(avg_order_value AS DOUBLE) AS avg_order_value,
                    CAST(purchase_frequency AS DOUBLE) AS purchase_frequency, CAST(recency AS DOUBLE) AS recency,
                    CAST(customer_age AS DOUBLE) AS customer_age, CAST(churn AS DOUBLE) AS churn
             FROM churn_dataset)
    ON customer_id, total_spend, avg_order_value, purchase_frequency, recency, customer_age, churn
    INTO NAME column_name VALUE value
)
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
"""

CONFUSION_MATRIX_SQL = CHURN_DATASET_SQL + """
SELECT CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted, CAST(n AS BIGINT) AS rows
FROM cells, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS g(a, p),
     LATERAL (SELECT CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS n)
"""

BINARY_METRICS_SQL = CHURN_DATASET_SQL + """
SELECT coalesce(CAST(tp + tn AS DOUBLE) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall
FROM cells
"""

COMPARE_MODELS_SQL = CHURN_DATASET_SQL + """
, cells2 AS (
    SELECT 'times2' AS model, count_if(label = 0 AND score2 <= 0.5) AS tn, count_if(label = 0 AND score2 > 0.5) AS fp,
           count_if(label = 1 AND score2 <= 0.5) AS fn, count_if(label = 1 AND score2 > 0.5) AS tp
    FROM stand_in
), both_models AS (SELECT 'times3' AS model, * FROM cells UNION ALL SELECT * FROM cells2)
SELECT model, coalesce(CAST(tp + tn AS DOUBLE) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall
FROM both_models
"""

CLASSIFICATION_REPORT_SQL = CHURN_DATASET_SQL + """
, m AS (
    SELECT coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS p0,
           coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS r0,
           coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS p1,
           coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS r1,
           tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
           coalesce(CAST(tp + tn AS DOUBLE) / nullif(tn + fp + fn + tp, 0), 0.0) AS acc
    FROM cells
), f AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1
    FROM m
)
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0.0),
       coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0.0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0.0),
       CAST(n AS BIGINT) FROM f
"""

ROC_CURVE_SQL = CHURN_DATASET_SQL + """
, g AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM stand_in GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM g),
tot AS (SELECT count_if(label = 1) AS p, count_if(label = 0) AS n FROM stand_in)
SELECT CAST('inf' AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT score, coalesce(CAST(cn AS DOUBLE) / nullif(n, 0), 0.0), coalesce(CAST(cp AS DOUBLE) / nullif(p, 0), 0.0)
FROM c, tot
"""

ROC_AUC_SQL = CHURN_DATASET_SQL + """
, g AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM stand_in GROUP BY score),
c AS (SELECT pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp FROM g)
SELECT coalesce(sum(neg * (cp - pos / 2.0)) / nullif(CAST(sum(pos) AS DOUBLE) * sum(neg), 0), 0.0) AS roc_auc FROM c
"""

RISK_TIERS_SQL = CHURN_DATASET_SQL + """
SELECT customer_id, score AS churn_probability,
       CASE WHEN score > 0.7 THEN 'High' WHEN score > 0.4 THEN 'Medium' ELSE 'Low' END AS risk
FROM stand_in
"""

RISK_SUMMARY_SQL = CHURN_DATASET_SQL + """
SELECT coalesce(CAST(count_if(score > 0.7) AS DOUBLE) / nullif(count(*), 0), 0.0) AS churn_rate,
       CAST(count_if(score > 0.7) AS BIGINT) AS high_risk_customers
FROM stand_in
"""

TRAIN_TEST_SPLIT_SQL = CHURN_DATASET_SQL + """
SELECT customer_id,
       CASE WHEN 5 * CAST(('0x' || substr(md5(CAST(abs(customer_id) AS VARCHAR)), 1, 8)) AS UBIGINT) < 4294967296
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT customer_id FROM churn_dataset)
"""

STANDARD_SCALE_SQL = CHURN_DATASET_SQL + """
, model_rows AS (
    SELECT *, CASE WHEN 5 * CAST(('0x' || substr(md5(CAST(abs(customer_id) AS VARCHAR)), 1, 8)) AS UBIGINT)
                        < 4294967296 THEN 'test' ELSE 'train' END AS split
    FROM churn_dataset
    WHERE total_spend IS NOT NULL AND avg_order_value IS NOT NULL AND purchase_frequency IS NOT NULL
      AND recency IS NOT NULL AND customer_age IS NOT NULL
), stats AS (
    SELECT avg(total_spend) AS m1, coalesce(nullif(stddev_pop(total_spend), 0), 1) AS s1,
           avg(avg_order_value) AS m2, coalesce(nullif(stddev_pop(avg_order_value), 0), 1) AS s2,
           avg(CAST(purchase_frequency AS DOUBLE)) AS m3,
           coalesce(nullif(stddev_pop(CAST(purchase_frequency AS DOUBLE)), 0), 1) AS s3,
           avg(CAST(recency AS DOUBLE)) AS m4, coalesce(nullif(stddev_pop(CAST(recency AS DOUBLE)), 0), 1) AS s4,
           avg(CAST(customer_age AS DOUBLE)) AS m5, coalesce(nullif(stddev_pop(CAST(customer_age AS DOUBLE)), 0), 1) AS s5
    FROM model_rows WHERE split = 'train'
)
SELECT customer_id, split, (total_spend - m1) / s1 AS total_spend, (avg_order_value - m2) / s2 AS avg_order_value,
       (purchase_frequency - m3) / s3 AS purchase_frequency, (recency - m4) / s4 AS recency,
       (customer_age - m5) / s5 AS customer_age
FROM model_rows, stats
"""
