import pytest

from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.plans import baskets

CASES = [
    ("build_baskets", baskets.build_baskets, baskets.BUILD_BASKETS_SQL),
    ("frequent_itemsets", baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
    ("association_rules", baskets.association_rules, baskets.ASSOCIATION_RULES_SQL),
    ("top_rules", baskets.top_rules, baskets.TOP_RULES_SQL),
    ("mine_basket_rules", baskets.mine_basket_rules, baskets.MINE_BASKET_RULES_SQL),
    ("serve_basket_rules", baskets.serve_basket_rules, baskets.SERVE_BASKET_RULES_SQL),
    ("decode_rules", baskets.decode_rules, baskets.DECODE_RULES_SQL),
    ("rule_graph_edges", baskets.rule_graph_edges, baskets.RULE_GRAPH_EDGES_SQL),
    ("rule_graph_degrees", baskets.rule_graph_degrees, baskets.RULE_GRAPH_DEGREES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_basket_query_matches_reference_sql(spark, scale, name, query, sql):
    assert_same_rows(query(spark, source(scale)), source(scale), sql)
