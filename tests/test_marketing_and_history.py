"""Recommendations, buyer scores and the history of the sales cards."""

import datetime as dt

import pytest

from tests import fixtures as fx
from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.operators.card_history import card_history
from tillroll.operators.recommendations import recommend
from tillroll.plans import history, marketing
from tillroll.plans.star import build_star_schema
from tillroll.schemas import RAW_TRANSACTIONS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, scale):
    src = source(scale)
    assert_same_rows(marketing.rfm_scores(spark, src), src, marketing.RFM_SCORES_SQL)
    assert_same_rows(marketing.recommend_products(spark, src), src, marketing.RECOMMEND_PRODUCTS_SQL)
    assert_same_rows(history.kpi_history(spark, src), src, history.KPI_HISTORY_SQL)


def test_recommendations_need_all_antecedents_and_offer_nothing_twice(spark):
    rules = spark.createDataFrame(
        [([1], [2], 0.5), ([1, 3], [4], 0.9), ([1], [4, 5], 0.2), ([3], [1], 0.8), ([9], [8], 1.0)],
        "antecedents array<bigint>, consequents array<bigint>, confidence double",
    )
    purchases = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (2, 3), (3, 7)], "customer_id bigint, product_id bigint")
    found = {tuple(r) for r in recommend(purchases, rules, 2).collect()}
    assert found == {(1, 1, 2, 0.5), (1, 2, 4, 0.2), (2, 1, 4, 0.9), (2, 2, 2, 0.5)}
    assert recommend(purchases.limit(0), rules).collect() == []


def test_history_keeps_closed_months_and_one_row_per_month(spark, scratch_dir):
    def day(month, number=3):
        return dt.datetime(2025, month, number, 12)

    rows = [
        (1, 1, 1, 2, "2025-01-02", day(1)),
        (2, 2, 1, 1, "2025-01-02", day(1)), (2, 2, 1, 3, "2025-01-02", day(3)),  # corrected in March
        (3, 1, 3, 1, "2025-01-05", day(4)),  # late
        (4, 1, 3, 1, "2025-01-05", day(2)), (4, 1, 3, 2, "2025-01-05", day(2, 9)),  # never counts
    ]

    def cards(some):
        sales = spark.createDataFrame(some, RAW_TRANSACTIONS)
        star = build_star_schema(fx.products(spark), fx.customers(spark), sales)
        return card_history(star.clean_sales, star.dim_product, star.dim_customer, sales)

    table = "history_case"
    spark.catalog.createTable(table, f"{scratch_dir}/history", "parquet", history.T.StructType.fromDDL(history.HISTORY_SCHEMA))
    early = [tuple(r) for r in history.record(cards([r for r in rows if r[5] < day(3)]), table).collect()]
    assert [(m, float(revenue), n, buyers) for _, m, revenue, n, buyers, _ in early] == [(1, 45.5, 2, 1), (2, 45.5, 2, 1)]
    full = [tuple(r) for r in history.record(cards(rows), table).collect()]
    assert full[:2] == early
    assert [(m, float(revenue), n, buyers) for _, m, revenue, n, buyers, _ in full[2:]] == [(3, 20.0, 1, 1), (4, 30.0, 2, 2)]
    assert [tuple(r) for r in history.record(cards(rows), table).collect()] == full
    assert spark.table(table).count() == 4
    assert cards([]).collect() == []
