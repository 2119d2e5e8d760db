"""Campaign jobs: what to offer each buyer, and which buyers to address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import segments
from tillroll.operators.recommendations import recommend
from tillroll.plans import baskets
from tillroll.plans.star import STAR_SCHEMA_SQL, published_warehouse
from tillroll.session import dataset_dir, materialize
from tillroll.sources.files import json_scan, json_sink

RECOMMENDATIONS_SCHEMA = "customer_id bigint, rank int, product_id bigint, confidence double"


def recommend_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` products for every buyer by the basket rules, written as JSON records."""
    fact = published_warehouse(spark, source_dir)["fact_sales"]
    rules = materialize(baskets.association_rules(spark, source_dir))
    path = f"{dataset_dir(spark, source_dir)}/recommendations"
    json_sink(recommend(fact, rules, k), path)
    return json_scan(spark, path, RECOMMENDATIONS_SCHEMA)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend of every buyer as scores from 1 to 5, 5 being best."""
    return segments.rfm_scores(published_warehouse(spark, source_dir)["fact_sales"])


# Reference SQL (DuckDB): every buyer's set of products is compared with every rule.
RECOMMEND_PRODUCTS_SQL = STAR_SCHEMA_SQL + f"""
, rules AS ({baskets.ASSOCIATION_RULES_SQL}),
bought AS (SELECT customer_id, list(DISTINCT product_id) AS items FROM fact_sales GROUP BY customer_id),
offers AS (
    SELECT customer_id, items, unnest(consequents) AS product_id, confidence
    FROM bought JOIN rules ON list_has_all(items, antecedents)
), best AS (
    SELECT customer_id, product_id, max(confidence) AS confidence FROM offers
    WHERE NOT list_contains(items, product_id) GROUP BY customer_id, product_id
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_id) AS INTEGER) AS rank,
       product_id, confidence
FROM best QUALIFY rank <= 5
"""

RFM_SCORES_SQL = STAR_SCHEMA_SQL + """
, buyers AS (
    SELECT customer_id, max(transaction_date) AS last, count(*) AS frequency, sum(total_amount) AS spend
    FROM fact_sales GROUP BY customer_id
)
SELECT customer_id,
       CAST(1 + (5 * (rank() OVER (ORDER BY last) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY spend) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
"""
