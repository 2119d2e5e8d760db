"""Products to offer each buyer, by the association rules that its purchases fulfil."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fulfilled(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """``(customer_id, antecedents)`` for each set of antecedents that a customer has bought in full.

    Purchases meet the sets by one product at a time, and a set is complete when as many of its
    products matched as it has. So no customer is compared with sets it shares nothing with.
    """
    sets = rules.select("antecedents").distinct()
    items = sets.select(F.explode("antecedents").alias("product_id"), "antecedents")
    return (
        purchases.join(items, "product_id")
        .groupBy("customer_id", "antecedents")
        .agg(F.count(F.lit(1)).alias("matched"))
        .where(F.col("matched") == F.size("antecedents"))
        .select("customer_id", "antecedents")
    )


def recommend(purchases: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each customer: ``customer_id``, ``rank``, ``product_id``, ``confidence``.

    ``purchases`` holds ``customer_id`` and ``product_id``; buying a product again changes
    nothing. A product that several fulfilled rules suggest has the highest of their
    confidences. Products already bought are never offered; ties go to the smaller id.
    """
    bought = purchases.select("customer_id", "product_id").distinct()
    suggested = (
        rules.select("antecedents", F.explode("consequents").alias("product_id"), "confidence")
        .groupBy("antecedents", "product_id")
        .agg(F.max("confidence").alias("confidence"))
    )
    offers = (
        fulfilled(bought, rules)
        .join(suggested, "antecedents")
        .groupBy("customer_id", "product_id")
        .agg(F.max("confidence").alias("confidence"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "product_id")
    return offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "confidence")
