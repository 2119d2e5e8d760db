"""Scores that place each buyer among all others by recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import days_between
from tillroll.operators.features import latest_sale
from tillroll.operators.ordered import running_totals
from tillroll.session import materialize

MEASURES = ("recency", "frequency", "monetary")


def buyer_measures(fact: DataFrame) -> DataFrame:
    """``(customer_id, measure, value)``, whole numbers of which a larger one is better.

    Recency counts the days since the last sale as a negative number, and spend counts cents.
    """
    buyers = fact.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last"), F.count(F.lit(1)).alias("frequency"), F.sum("total_amount").alias("spend")
    )
    values = (-days_between(latest_sale(fact), "last"), F.col("frequency"), F.col("spend") * 100)
    pairs = [F.struct(F.lit(name).alias("measure"), value.cast("bigint").alias("value")) for name, value in zip(MEASURES, values)]
    return buyers.select("customer_id", F.inline(F.array(*pairs)))


def rfm_scores(fact: DataFrame, groups: int = 5) -> DataFrame:
    """Scores from 1 to ``groups`` (best) for every buyer: the share of buyers that are strictly worse.

    Buyers with equal values get equal scores. Buyers are counted by value, and running totals
    over ranges of values give exact ranks without sorting all buyers in one task.
    """
    buyers = materialize(buyer_measures(fact))
    counts = materialize(buyers.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")))
    everyone = counts.where(F.col("measure") == MEASURES[0]).select(F.sum("n")).scalar()
    worse = F.col("cum_n") - F.col("n")
    scores = running_totals(counts, ["measure"], "value", ["n"]).select(
        "measure", "value", (1 + F.floor(groups * worse / everyone)).cast("int").alias("score")
    )
    by_measure = [F.max(F.when(F.col("measure") == name, F.col("score"))).alias(f"{name}_score") for name in MEASURES]
    return buyers.join(scores, ["measure", "value"]).groupBy("customer_id").agg(*by_measure)
