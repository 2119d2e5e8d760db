import pytest

from tests import fixtures as fx
from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.plans import baskets, churn, routes, sales
from tillroll.schemas import BASKET_LINES, CHURN_FEATURES


def test_every_route_is_published_with_its_source_row_count(spark):
    src = source("sf0.001")
    counts = {r.route: r.records for r in routes.export_route_json(spark, src).collect()}
    assert set(counts) == set(routes.ROUTES)
    for single in ["/total-revenue", "/total-orders", "/total-customers", "/avg-order-value", "/churn-metrics"]:
        assert counts[single] == 1
    assert counts["/revenue-by-region"] == sales.revenue_by_region(spark, src).count()
    assert counts["/monthly-sales"] == sales.monthly_sales_filtered(spark, src).count()
    assert counts["/top-products"] == sales.top_products_filtered(spark, src).count()
    assert counts["/predict-churn"] == churn.scoring_features(spark, src).count()
    assert counts["/market-basket"] == baskets.top_rules(spark, src).count()


def test_route_counts_match_reference_sql(spark):
    src = source("sf0.01")
    assert_same_rows(routes.export_route_json(spark, src), src, routes.EXPORT_ROUTE_JSON_SQL)


def test_empty_tables_have_empty_routes(spark, tmp_path):
    empty = {"raw_products": fx.products(spark), "raw_customers": fx.customers(spark), "raw_transactions": fx.sales(spark)}
    empty["basket_lines"] = spark.createDataFrame([], BASKET_LINES)
    for name, frame in empty.items():
        frame.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.route: r.records for r in routes.export_route_json(spark, str(tmp_path)).collect()}
    singles = {"/total-revenue", "/total-orders", "/total-customers", "/avg-order-value", "/churn-metrics"}
    assert counts == {route: int(route in singles) for route in routes.ROUTES}
    with pytest.raises(ValueError, match="no training rows"):
        churn.train_churn_logistic(spark, str(tmp_path))


def test_training_jobs_and_cards_agree(spark):
    src = source("sf0.001")
    coefficients = churn.train_churn_logistic(spark, src).collect()
    assert [r.coefficient for r in coefficients] == sorted((r.coefficient for r in coefficients), reverse=True)
    assert {r.feature for r in coefficients} == {*CHURN_FEATURES, "intercept"}
    assert sum(r.importance for r in churn.train_churn_forest(spark, src).collect()) == pytest.approx(1)
    trained = churn.train_churn_models(spark, src).collect()
    assert [r.model for r in trained] == ["logistic", "random_forest"] and all(0 <= r.roc_auc <= 1 for r in trained)
    scores, card, cards = churn.score_churn(spark, src).collect(), churn.churn_metrics(spark, src).first(), churn.dashboard_kpis(spark, src).first()
    assert card.high_risk_customers == cards.high_risk_customers == sum(r.risk == "High" for r in scores)
    assert (cards.total_orders, cards.total_revenue) == (sales.total_orders(spark, src).first()[0], sales.total_revenue(spark, src).first()[0])
