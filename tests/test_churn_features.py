import pytest

from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.plans import churn

CASES = [
    ("customer_aggregates", churn.customer_aggregates, churn.CUSTOMER_AGGREGATES_SQL),
    ("customer_recency", churn.customer_recency, churn.CUSTOMER_RECENCY_SQL),
    ("customer_tenure", churn.customer_tenure, churn.CUSTOMER_TENURE_SQL),
    ("churn_labels", churn.churn_labels, churn.CHURN_LABELS_SQL),
    ("build_churn_dataset", churn.build_churn_dataset, churn.BUILD_CHURN_DATASET_SQL),
    ("scoring_features", churn.scoring_features, churn.SCORING_FEATURES_SQL),
    ("describe_churn_dataset", churn.describe_churn_dataset, churn.DESCRIBE_CHURN_DATASET_SQL),
    ("confusion_matrix", churn.confusion_matrix, churn.CONFUSION_MATRIX_SQL),
    ("binary_metrics", churn.binary_metrics, churn.BINARY_METRICS_SQL),
    ("classification_report", churn.classification_report, churn.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", churn.roc_curve, churn.ROC_CURVE_SQL),
    ("roc_auc", churn.roc_auc, churn.ROC_AUC_SQL),
    ("compare_models", churn.compare_models, churn.COMPARE_MODELS_SQL),
    ("risk_tiers", churn.risk_tiers, churn.RISK_TIERS_SQL),
    ("risk_summary", churn.risk_summary, churn.RISK_SUMMARY_SQL),
    ("train_test_split", churn.train_test_split, churn.TRAIN_TEST_SPLIT_SQL),
    ("standard_scale", churn.standard_scale, churn.STANDARD_SCALE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_churn_query_matches_reference_sql(spark, scale, name, query, sql):
    assert_same_rows(query(spark, source(scale)), source(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_table_of_the_published_sales(spark, scale):
    churn.published_warehouse(spark, source(scale), refresh=True)
    assert_same_rows(churn.published_churn_dataset(spark, source(scale)), source(scale), churn.BUILD_CHURN_DATASET_SQL)
