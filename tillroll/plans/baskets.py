"""Basket jobs: mine receipt lines for products bought together, store the top
rules for the basket route and draw them as a product graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import baskets as bk
from tillroll.operators.cleaning import clean_products
from tillroll.session import dataset_dir
from tillroll.sources.files import csv_scan, csv_sink, json_sink, path_exists
from tillroll.sources.raw import RawTables

log = logging.getLogger(__name__)

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1
TOP_K = 5

STORED_RULES_SCHEMA = "antecedents string, consequents string, support double, confidence double, lift double"


def _out(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return "/".join([dataset_dir(spark, source_dir), *parts])


def _baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.build_baskets(RawTables(spark, source_dir).basket_lines)


def build_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct products of every receipt."""
    return _baskets(spark, source_dir)


def basket_matrix(spark: SparkSession, source_dir: str, items: list[int] | None = None) -> DataFrame:
    """Receipt x product booleans; by default over the products that are frequent on
    their own (at most 1 / min_support columns)."""
    baskets = _baskets(spark, source_dir)
    if items is None:
        items = sorted(r.item for r in bk.frequent_items(baskets, MIN_SUPPORT).collect())
    return bk.basket_matrix(baskets, items)


def frequent_itemsets(spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every product set in at least ``min_support`` of the baskets."""
    return bk.frequent_itemsets(_baskets(spark, source_dir), min_support)


def _rules(spark: SparkSession, source_dir: str, min_support: float, min_confidence: float) -> DataFrame:
    baskets = _baskets(spark, source_dir)
    itemsets = bk.frequent_itemsets(baskets, min_support)
    n = baskets.select(F.count(F.lit(1))).scalar()
    return bk.association_rules(itemsets, n, min_confidence)


def association_rules(
    spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """All rules among the frequent product sets, multi-item consequents included."""
    return _rules(spark, source_dir, min_support, min_confidence)


def top_rules(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k highest-lift rules, deterministically ordered."""
    return bk.top_rules(_rules(spark, source_dir, MIN_SUPPORT, MIN_CONFIDENCE), k)


def rules_path(spark: SparkSession, source_dir: str) -> str:
    return _out(spark, source_dir, "baskets", "top_rules_csv")


def mine_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole basket job: baskets, itemsets, rules, the top five; stores them (ids,
    rank order) as a headed CSV for the basket route and returns them."""
    baskets = _baskets(spark, source_dir)
    itemsets = bk.frequent_itemsets(baskets, MIN_SUPPORT)
    log.info("frequent itemsets: %d", itemsets.count())
    n = baskets.select(F.count(F.lit(1))).scalar()
    top = bk.top_rules(bk.association_rules(itemsets, n, MIN_CONFIDENCE), TOP_K)
    csv_sink(top.orderBy("rank").drop("rank"), rules_path(spark, source_dir), single_file=True)
    return top


def read_stored_rules(spark: SparkSession, path: str) -> DataFrame:
    """The stored rules file, header included, sides as text."""
    return csv_scan(spark, path, T.StructType.fromDDL(STORED_RULES_SCHEMA))


def serve_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The basket route: the stored top rules read back and published as JSON records."""
    path = rules_path(spark, source_dir)
    if not path_exists(spark, path):
        log.info("no stored rules at %s; running the basket job first", path)
        mine_basket_rules(spark, source_dir)
    stored = read_stored_rules(spark, path)
    json_sink(stored, _out(spark, source_dir, "routes", "market-basket"), single_file=True)
    return stored


def decode_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top rules with product names instead of ids."""
    products = clean_products(RawTables(spark, source_dir).products)
    return bk.decode_rules(top_rules(spark, source_dir), products)


def rule_graph_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges of the product graph of the top rules."""
    return bk.rule_graph_edges(decode_rules(spark, source_dir))


def rule_graph_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Degree and display size of every node of the product graph."""
    return bk.rule_graph_degrees(rule_graph_edges(spark, source_dir))


# Reference SQL (DuckDB) for the basket queries over ``basket_lines`` (and
# ``raw_products``): itemsets are grown level by level with self-joins up to
# four items, enough for the largest frequent set at one-percent support.
BASKET_ITEMSETS_SQL = """
WITH baskets AS (
    SELECT receipt_id, list_sort(list_distinct(list(product_id))) AS items
    FROM basket_lines WHERE product_id IS NOT NULL GROUP BY receipt_id
),
n AS (SELECT count(*) AS n FROM baskets),
lines AS (SELECT DISTINCT receipt_id, product_id AS item FROM basket_lines WHERE product_id IS NOT NULL),
f1 AS (SELECT item FROM lines GROUP BY item HAVING count(*) >= 0.01 * (SELECT n FROM n)),
l1 AS (SELECT l.* FROM lines l JOIN f1 USING (item)),
c2 AS (SELECT [a.item, b.item] AS itemset, count(*) AS baskets FROM l1 a JOIN l1 b
       ON a.receipt_id = b.receipt_id AND a.item < b.item GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT n FROM n)),
c3 AS (SELECT [a.item, b.item, c.item] AS itemset, count(*) AS baskets FROM l1 a
       JOIN l1 b ON a.receipt_id = b.receipt_id AND a.item < b.item
       JOIN l1 c ON a.receipt_id = c.receipt_id AND b.item < c.item
       GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT n FROM n)),
c4 AS (SELECT [a.item, b.item, c.item, d.item] AS itemset, count(*) AS baskets FROM l1 a
       JOIN l1 b ON a.receipt_id = b.receipt_id AND a.item < b.item
       JOIN l1 c ON a.receipt_id = c.receipt_id AND b.item < c.item
       JOIN l1 d ON a.receipt_id = d.receipt_id AND c.item < d.item
       GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT n FROM n)),
itemsets AS (
    SELECT [item] AS itemset, count(*) AS baskets FROM l1 GROUP BY item
    UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3 UNION ALL SELECT * FROM c4
),
splits AS (
    SELECT itemset, baskets AS n_s, mask,
           list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
           list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents
    FROM itemsets, range(1, (1 << len(itemset)) - 1) AS r(mask)
    WHERE len(itemset) >= 2
),
rules AS (
    SELECT s.antecedents, s.consequents,
           CAST(s.n_s AS DOUBLE) / (SELECT n FROM n) AS support,
           CAST(s.n_s AS DOUBLE) / a.baskets AS confidence,
           (CAST(s.n_s AS DOUBLE) * (SELECT n FROM n)) / (CAST(a.baskets AS DOUBLE) * CAST(c.baskets AS DOUBLE)) AS lift
    FROM splits s JOIN itemsets a ON a.itemset = s.antecedents JOIN itemsets c ON c.itemset = s.consequents
    WHERE s.n_s >= 0.1 * a.baskets
),
top_rules AS (
    SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents) AS INTEGER) AS rank, *
    FROM rules ORDER BY lift DESC, confidence DESC, antecedents, consequents LIMIT 5
)
"""

BUILD_BASKETS_SQL = BASKET_ITEMSETS_SQL + "SELECT receipt_id, items FROM baskets"

FREQUENT_ITEMSETS_SQL = BASKET_ITEMSETS_SQL + """
SELECT itemset, CAST(baskets AS BIGINT) AS baskets, CAST(baskets AS DOUBLE) / (SELECT n FROM n) AS support
FROM itemsets
"""

ASSOCIATION_RULES_SQL = BASKET_ITEMSETS_SQL + "SELECT * FROM rules"

TOP_RULES_SQL = BASKET_ITEMSETS_SQL + "SELECT * FROM top_rules"

MINE_BASKET_RULES_SQL = TOP_RULES_SQL

SERVE_BASKET_RULES_SQL = BASKET_ITEMSETS_SQL + """
SELECT '[' || array_to_string(antecedents, ', ') || ']' AS antecedents,
       '[' || array_to_string(consequents, ', ') || ']' AS consequents, support, confidence, lift
FROM top_rules
"""

DECODED_RULES_SQL = BASKET_ITEMSETS_SQL + """
, names AS (
    SELECT product_id, min(name) AS name FROM (
        SELECT DISTINCT product_id, name, category, price FROM raw_products
        WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL)
    GROUP BY product_id
),
sides AS (
    SELECT s.rank, s.side, s.pos, coalesce(m.name, 'Product ' || CAST(s.pid AS VARCHAR)) AS name
    FROM (
        SELECT rank, 'a' AS side, unnest(antecedents) AS pid, unnest(range(len(antecedents))) AS pos FROM top_rules
        UNION ALL
        SELECT rank, 'c', unnest(consequents), unnest(range(len(consequents))) FROM top_rules
    ) s LEFT JOIN names m ON m.product_id = s.pid
),
decoded AS (
    SELECT t.rank, a.names AS antecedents, c.names AS consequents, t.support, t.confidence, t.lift
    FROM top_rules t
    JOIN (SELECT rank, list(name ORDER BY pos) AS names FROM sides WHERE side = 'a' GROUP BY rank) a ON a.rank = t.rank
    JOIN (SELECT rank, list(name ORDER BY pos) AS names FROM sides WHERE side = 'c' GROUP BY rank) c ON c.rank = t.rank
),
edges AS (
    SELECT src, dst, min(lift) AS weight FROM (
        SELECT unnest(antecedents) AS src, consequents, lift FROM decoded
    ), LATERAL (SELECT unnest(consequents) AS dst) GROUP BY src, dst
)
"""

DECODE_RULES_SQL = DECODED_RULES_SQL + "SELECT * FROM decoded"

RULE_GRAPH_EDGES_SQL = DECODED_RULES_SQL + "SELECT src, dst, weight, printf('%.2f', weight) AS label FROM edges"

RULE_GRAPH_DEGREES_SQL = DECODED_RULES_SQL + """
SELECT node, CAST(count(*) AS BIGINT) AS degree, CAST(3000 + 1000 * count(*) AS BIGINT) AS size FROM (
    SELECT src AS node FROM edges UNION ALL SELECT dst FROM edges
) GROUP BY node
"""
