"""Basket mining on small, made-up receipts with known answers."""

import pytest

from tillroll.operators import baskets as bk


def lines(spark, baskets):
    rows = [(rid, n + 1, item) for rid, items in enumerate(baskets) for n, item in enumerate(items)]
    return spark.createDataFrame(rows, "receipt_id bigint, line_no int, product_id bigint")


def mine(spark, baskets, support=0.01, confidence=0.1):
    b = bk.build_baskets(lines(spark, baskets))
    itemsets = bk.frequent_itemsets(b, support)
    return b, itemsets, bk.association_rules(itemsets, b.count(), confidence)


def planted_baskets():
    baskets = []
    for a, c, both, a_only, c_only in [(1, 2, 1347, 49, 58), (20, 21, 1400, 53, 51), (3, 4, 1406, 53, 61)]:
        baskets += [[a, c]] * both + [[a]] * a_only + [[c]] * c_only
    return baskets + [[99]] * 5522


def test_planted_pairs_give_the_stored_rule_metrics(spark):
    _, _, rules = mine(spark, planted_baskets())
    got = {(tuple(r.antecedents), tuple(r.consequents)): r for r in rules.collect()}
    expected = {
        ((1,), (2,)): (0.1347, 0.964899713467, 6.867613618983),
        ((2,), (1,)): (0.1347, 0.958718861210, 6.867613618983),
        ((21,), (20,)): (0.1400, 0.964851826327, 6.640411743473),
        ((20,), (21,)): (0.1400, 0.963523743978, 6.640411743473),
        ((3,), (4,)): (0.1406, 0.963673749143, 6.569009878277),
        ((4,), (3,)): (0.1406, 0.958418541241, 6.569009878277),
    }
    assert set(got) == set(expected)
    for key, (s, c, lift) in expected.items():
        assert (got[key].support, got[key].confidence, got[key].lift) == pytest.approx((s, c, lift), abs=1e-11)
    assert got[((1,), (2,))].lift == got[((2,), (1,))].lift
    top = bk.top_rules(rules, 5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert (top[4].antecedents, top[4].consequents) == ([3], [4])


def test_rules_with_several_consequent_items(spark):
    _, itemsets, rules = mine(spark, [[1, 2, 3]] * 3 + [[1, 2]])
    assert itemsets.count() == 7
    rows = rules.collect()
    assert len(rows) == 12
    assert sum(1 for r in rows if len(r.consequents) == 2) == 3


def test_support_threshold_is_inclusive(spark):
    _, itemsets, _ = mine(spark, [[1]] * 7 + [[2]] * 93, support=0.07)
    assert sorted(tuple(r.itemset) for r in itemsets.collect()) == [(1,), (2,)]


def test_repeated_scans_count_once(spark):
    b = bk.build_baskets(lines(spark, [[5, 5, 6], [None, 6]]))
    assert sorted((r.receipt_id, tuple(r.items)) for r in b.collect()) == [(0, (5, 6)), (1, (6,))]
    empty = bk.build_baskets(lines(spark, [[None]]))
    assert empty.count() == 0


def test_itemset_subsets_are_frequent(spark):
    _, itemsets, _ = mine(spark, [[1, 2, 3]] * 5 + [[2, 3, 4]] * 4 + [[1, 4]] * 3 + [[5]] * 88, support=0.03)
    counts = {tuple(r.itemset): r.baskets for r in itemsets.collect()}
    for s, n in counts.items():
        for i in range(len(s)):
            sub = s[:i] + s[i + 1 :]
            if sub:
                assert counts[sub] >= n


def test_decode_and_graph(spark):
    rules = spark.createDataFrame(
        [(1, [10], [30], 0.1, 0.5, 3.0), (2, [10, 20], [30], 0.1, 0.5, 2.0), (3, [99], [10], 0.1, 0.5, 1.5)],
        "rank int, antecedents array<bigint>, consequents array<bigint>, support double, confidence double, lift double",
    )
    products = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c"), (30, "a c")], "product_id bigint, name string")
    named = {r.rank: r for r in bk.decode_rules(rules, products).collect()}
    assert named[2].antecedents == ["a", "b"] and named[1].consequents == ["a c"]
    assert named[3].antecedents == ["Product 99"]
    edges = {(r.src, r.dst): (r.weight, r.label) for r in bk.rule_graph_edges(bk.decode_rules(rules, products)).collect()}
    assert edges[("a", "a c")] == (2.0, "2.00") and edges[("b", "a c")] == (2.0, "2.00")
    degrees = {r.node: (r.degree, r.size) for r in bk.rule_graph_degrees(bk.rule_graph_edges(bk.decode_rules(rules, products))).collect()}
    assert degrees["a c"] == (2, 5000) and degrees["b"] == (1, 4000)
    assert sum(d for d, _ in degrees.values()) == 2 * len(edges)


def test_basket_matrix(spark):
    b = bk.build_baskets(lines(spark, [[1, 2], [2], [3]]))
    m = {r.receipt_id: (r.product_1, r.product_2) for r in bk.basket_matrix(b, [1, 2]).collect()}
    assert m == {0: (True, True), 1: (False, True), 2: (False, False)}


def test_a_frequent_set_of_many_items_gives_every_subset(spark):
    b = bk.build_baskets(lines(spark, [list(range(1, 18))] * 3))
    assert bk.frequent_itemsets(b, 0.5).count() == 2**17 - 1


def test_consequents_of_several_items(spark):
    b = bk.build_baskets(lines(spark, [[1, 2, 3, 4]] * 4 + [[1]] * 4))
    rules = bk.association_rules(bk.frequent_itemsets(b, 0.4), 8, 0.9).collect()
    found = {(tuple(r.antecedents), tuple(r.consequents)) for r in rules}
    subsets = [tuple(x for i, x in enumerate((1, 2, 3, 4)) if m >> i & 1) for m in range(1, 16)]
    expected = {(a, c) for a in subsets for c in subsets if not set(a) & set(c) and a != (1,)}
    assert found == expected
