"""Customer features for churn: spend, order value, frequency, recency and tenure,
plus column statistics of the resulting table.

"Today" is always the latest sale date in the data, never the clock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import days_between
from tillroll.operators.ordered import running_totals
from tillroll.session import materialize


def latest_sale(sales: DataFrame) -> F.Column:
    """The latest ``transaction_date`` of ``sales`` as a scalar column."""
    return sales.select(F.max("transaction_date")).scalar()


def customer_aggregates(priced: DataFrame) -> DataFrame:
    """Per buying customer: total_spend, avg_order_value, purchase_frequency, last_purchase.

    Spend is summed exactly and given as double (0 when every amount is null);
    the mean skips null amounts; frequency counts every row.
    """
    return priced.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("total_spend"),
        F.try_divide(F.sum("total_amount").cast("double"), F.count("total_amount")).alias("avg_order_value"),
        F.count(F.lit(1)).cast("bigint").alias("purchase_frequency"),
        F.max("transaction_date").alias("last_purchase"),
    )


def customer_recency(priced: DataFrame) -> DataFrame:
    """Per buying customer: last_purchase and whole days from it to the latest sale."""
    today = latest_sale(priced)
    return (
        priced.groupBy("customer_id")
        .agg(F.max("transaction_date").alias("last_purchase"))
        .withColumn("recency", days_between(today, "last_purchase"))
    )


def customer_tenure(priced: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer and each distinct join date on file: days from joining to the
    latest sale (negative if the join date is later; null for a buyer not on file)."""
    today = latest_sale(priced)
    buyers = priced.select("customer_id").distinct()
    joins = customers.select("customer_id", "join_date").distinct()
    return buyers.join(joins, "customer_id", "left").select(
        "customer_id", days_between(today, "join_date").alias("customer_age")
    )


def churn_labels(recency: DataFrame, days: int = 90) -> DataFrame:
    """``churn`` = 1 when recency is more than ``days``, else 0."""
    return recency.select(
        "customer_id", "recency", F.when(F.col("recency") > days, 1).otherwise(0).cast(T.IntegerType()).alias("churn")
    )


def churn_dataset(priced: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Training table: five features and the label per buying customer (and join date)."""
    aggregates = customer_aggregates(priced)
    today = latest_sale(priced)
    labelled = aggregates.withColumn("recency", days_between(today, "last_purchase")).withColumn(
        "churn", F.when(F.col("recency") > days, 1).otherwise(0).cast(T.IntegerType())
    )
    # Both sides lie together by customer already, and either may be large.
    joins = customers.select("customer_id", "join_date").distinct().hint("merge")
    return labelled.join(joins, "customer_id", "left").select(
        "customer_id",
        "total_spend",
        "avg_order_value",
        "purchase_frequency",
        "recency",
        days_between(today, "join_date").alias("customer_age"),
        "churn",
    )


def scoring_features(fact: DataFrame, customer_age: int = 365, today: F.Column | None = None) -> DataFrame:
    """Features at scoring time (default: the latest sale) from the accepted fact, with a fixed customer age."""
    today = latest_sale(fact) if today is None else today
    return (
        fact.groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("_spend"),
            F.count(F.lit(1)).cast("bigint").alias("purchase_frequency"),
            F.max("transaction_date").alias("_last"),
        )
        .select(
            "customer_id",
            F.col("_spend").cast("double").alias("total_spend"),
            (F.col("_spend").cast("double") / F.col("purchase_frequency")).alias("avg_order_value"),
            "purchase_frequency",
            days_between(today, "_last").alias("recency"),
            F.lit(customer_age).cast(T.IntegerType()).alias("customer_age"),
        )
    )


QUANTILES = (0.25, 0.5, 0.75)


def _stacked(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    )


def _moments(stacked: DataFrame) -> DataFrame:
    return stacked.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _all_columns(columns: list[str], stats: DataFrame) -> DataFrame:
    names = stats.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartiles are exact: values are counted per distinct value, ranked with
    range-split running totals, and only the two values around each quartile's
    position are picked out; no task ever holds a whole column.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    stacked = _stacked(df, columns).filter(F.col("value").isNotNull())
    moments = _moments(stacked)
    counts = materialize(stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = running_totals(counts, ["column_name"], "value", ["n"])
    targets = moments.select(
        "column_name",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("p"),
                        F.floor((F.col("count") - 1) * p).alias("lo"),
                        ((F.col("count") - 1) * p - F.floor((F.col("count") - 1) * p)).alias("frac"),
                    )
                    for p in QUANTILES
                ]
            )
        ),
    ).select("column_name", "p", "frac", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), (F.col("lo") + 1).alias("rank")),
        F.struct(F.lit(1).alias("side"), (F.col("lo") + 2).alias("rank")),
    )))
    t = F.broadcast(targets.alias("t"))
    r = ranked.alias("r")
    picked = r.join(
        t,
        (F.col("r.column_name") == F.col("t.column_name"))
        & (F.col("r.cum_n") - F.col("r.n") < F.col("t.rank"))
        & (F.col("t.rank") <= F.col("r.cum_n")),
    ).select(F.col("t.column_name").alias("column_name"), "t.p", "t.frac", "t.side", F.col("r.value").alias("value"))
    def side(p: float, k: int) -> F.Column:
        return F.max(F.when((F.col("p") == p) & (F.col("side") == k), F.col("value")))

    per_column = picked.groupBy("column_name").agg(
        *[side(p, 0).alias(f"v0_{i}") for i, p in enumerate(QUANTILES)],
        *[side(p, 1).alias(f"v1_{i}") for i, p in enumerate(QUANTILES)],
        *[F.max(F.when(F.col("p") == p, F.col("frac"))).alias(f"f_{i}") for i, p in enumerate(QUANTILES)],
    )

    def interpolated(i: int) -> F.Column:
        v0, v1, frac = F.col(f"v0_{i}"), F.coalesce(F.col(f"v1_{i}"), F.col(f"v0_{i}")), F.col(f"f_{i}")
        return F.when(frac == 0, v0).otherwise(v0 + frac * (v1 - v0))

    quartiles = per_column.select(
        "column_name", *[interpolated(i).alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    )
    stats = moments.join(quartiles, "column_name", "left")
    return _all_columns(columns, stats).select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_describe_columns(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Like ``describe_columns`` but with sketch-based quartiles (rank error about
    ``count / accuracy``); each task keeps a bounded summary per column."""
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    stacked = _stacked(df, columns).filter(F.col("value").isNotNull())
    stats = stacked.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    return _all_columns(columns, stats).select(
        "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
