"""Sales KPIs over the fact table and its dimensions.

Every KPI aggregates with partial (map-side) aggregation before its shuffle;
top-k results keep only k rows per task before merging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import money_total


def _count(c: str = "*") -> F.Column:
    return F.count(F.lit(1)) if c == "*" else F.count(c)


def total_revenue(fact: DataFrame) -> DataFrame:
    """One row: the exact sum of ``total_amount``; 0 when there are no sales."""
    return fact.agg(money_total("total_amount").alias("total_revenue"))


def total_orders(fact: DataFrame) -> DataFrame:
    """One row: the number of sale rows (an order holds one product)."""
    return fact.agg(_count().cast("bigint").alias("total_orders"))


def total_customers(fact: DataFrame) -> DataFrame:
    """One row: the exact number of distinct buying customers."""
    return fact.agg(F.count_distinct("customer_id").cast("bigint").alias("total_customers"))


def approx_total_customers(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct buying customers.

    The sketch has a fixed size per task, so the count stays cheap however
    large the fact table is; ``rsd`` 0.005 keeps the error well within 2%.
    """
    return fact.agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("total_customers"))


def _avg_amount(amount_col: str = "total_amount") -> F.Column:
    return F.coalesce(F.try_divide(F.sum(amount_col).cast("double"), _count()), F.lit(0.0))


def avg_order_value(fact: DataFrame) -> DataFrame:
    """One row: revenue / orders as a double; 0 when there are no sales."""
    return fact.agg(_avg_amount().alias("avg_order_value"))


def sales_cards(fact: DataFrame) -> DataFrame:
    """Revenue, orders, customers and average order value in one pass over the fact."""
    return fact.agg(
        money_total("total_amount").alias("total_revenue"),
        _count().cast("bigint").alias("total_orders"),
        F.count_distinct("customer_id").cast("bigint").alias("total_customers"),
        _avg_amount().alias("avg_order_value"),
    )


def with_region(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each sale with its customer's state as ``region``."""
    return fact.join(dim_customer.select("customer_id", F.col("state").alias("region")), "customer_id")


def filter_sales(
    fact: DataFrame,
    dim_customer: DataFrame,
    year: int | str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Sales joined to their customer, optionally for one sale year and one region.

    An empty or missing parameter means no filter. The year becomes a half-open
    date range so it reaches the Parquet scan; the region is compared as a
    literal value, exactly (case and spaces matter).
    """
    sales = with_region(fact, dim_customer)
    if year not in (None, ""):
        y = int(year)
        if "year" in sales.columns:  # a fact stored by year skips the other years' files
            sales = sales.filter(F.col("year") == y)
        sales = sales.filter(
            (F.col("transaction_date") >= F.lit(dt.date(y, 1, 1)))
            & (F.col("transaction_date") < F.lit(dt.date(y + 1, 1, 1)))
        )
    if region not in (None, ""):
        sales = sales.filter(F.col("region") == F.lit(region))
    return sales


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("transaction_date").cast(T.IntegerType())).withColumn(
        "month", F.month("transaction_date").cast(T.IntegerType())
    )


def revenue_by_region(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue per customer state, highest first (ties by region)."""
    return (
        with_region(fact, dim_customer)
        .groupBy("region")
        .agg(money_total("total_amount").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("region"))
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month of sale, in time order; months without sales are absent."""
    return (
        _ym(fact)
        .groupBy("year", "month")
        .agg(money_total("total_amount").alias("monthly_revenue"))
        .orderBy("year", "month")
    )


def monthly_sales_filtered(
    fact: DataFrame, dim_customer: DataFrame, year: int | str | None = None, region: str | None = None
) -> DataFrame:
    """Monthly revenue, optionally for one sale year and one region."""
    return (
        _ym(filter_sales(fact, dim_customer, year, region))
        .groupBy("year", "month")
        .agg(money_total("total_amount").alias("revenue"))
        .orderBy("year", "month")
    )


def revenue_by_region_month(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and sales for every region and month at once (serves any region filter)."""
    return (
        _ym(with_region(fact, dim_customer))
        .groupBy("region", "year", "month")
        .agg(money_total("total_amount").alias("revenue"), _count().cast("bigint").alias("sales"))
        .orderBy("region", "year", "month")
    )


def _top_names(sales: DataFrame, dim_product: DataFrame, k: int, name_col: str, value_col: str) -> DataFrame:
    named = sales.join(dim_product.select("product_id", "name"), "product_id")
    return (
        named.groupBy("name")
        .agg(money_total("total_amount").alias(value_col))
        .orderBy(F.desc(value_col), F.asc("name"))
        .limit(k)
        .withColumnRenamed("name", name_col)
    )


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue; ids sharing a name are merged."""
    return _top_names(fact, dim_product, k, "name", "total_revenue")


def top_products_filtered(
    fact: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    year: int | str | None = None,
    region: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Top k product names by revenue, optionally for one sale year and one region."""
    return _top_names(filter_sales(fact, dim_customer, year, region), dim_product, k, "product", "revenue")


def top_products_by_region_year(
    fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, k: int = 10
) -> DataFrame:
    """Top k product names by revenue within every region and sale year.

    Sales are summed per product id before they meet the names, so single sales are
    not moved for that. The rank filter lets Spark keep only k rows per group in each
    task before the window's shuffle.
    """
    per_product = (
        with_region(fact, dim_customer)
        .withColumn("year", F.year("transaction_date").cast(T.IntegerType()))
        .groupBy("region", "year", "product_id")
        .agg(money_total("total_amount").alias("revenue"))
    )
    per_name = (
        per_product.join(dim_product.select("product_id", F.col("name").alias("product")), "product_id")
        .groupBy("region", "year", "product")
        .agg(money_total("revenue").alias("revenue"))
    )
    w = Window.partitionBy("region", "year").orderBy(F.desc("revenue"), F.asc("product"))
    return (
        per_name.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
        .filter(F.col("rank") <= k)
        .select("region", "year", "rank", "product", "revenue")
    )


def revenue_by_attribute(fact: DataFrame, dimension: DataFrame, key: str, attribute: str) -> DataFrame:
    """Revenue, sales and distinct buyers per value of a dimension attribute
    (product category, customer segment), highest revenue first."""
    return (
        fact.join(dimension.select(key, F.col(attribute)), key)
        .groupBy(attribute)
        .agg(
            money_total("total_amount").alias("revenue"),
            _count().cast("bigint").alias("sales"),
            F.count_distinct("customer_id").cast("bigint").alias("customers"),
        )
        .orderBy(F.desc("revenue"), F.asc(attribute))
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per month of sale: buyers, those with two or more sales in that month, and their share."""
    buyers = _ym(fact).groupBy("year", "month", "customer_id").agg(_count().alias("sales"))
    repeat = F.count_if(F.col("sales") > 1)
    return buyers.groupBy("year", "month").agg(
        _count().alias("buyers"), repeat.alias("repeat_buyers"), (repeat / _count()).alias("repeat_rate")
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """How many buyers of each first-purchase month buy again in each later month.

    Every later month up to the latest sale has a row, also when nobody returned. Each customer
    is first reduced to the months it bought in, so a heavy buyer weighs no more than others.
    """
    month = F.trunc("transaction_date", "month").alias("bought")
    active = fact.select("customer_id", month).distinct()
    first = F.min("bought").over(Window.partitionBy("customer_id"))
    returned = active.withColumn("cohort", first).groupBy("cohort", "bought").agg(_count().alias("returning_buyers"))
    # One row per cohort from here on, at most one per calendar month.
    cohorts = returned.groupBy("cohort").agg(
        F.max(F.when(F.col("bought") == F.col("cohort"), F.col("returning_buyers"))).alias("cohort_buyers"),
        F.max("bought").alias("last"),
    )
    latest = cohorts.withColumn("latest", F.max("last").over(Window.partitionBy())).where("cohort < latest")
    later = latest.select(
        "cohort", "cohort_buyers", F.explode(F.expr("sequence(add_months(cohort, 1), latest, interval 1 month)")).alias("bought")
    )
    returning = F.coalesce("returning_buyers", F.lit(0).cast("bigint"))
    return later.join(returned, ["cohort", "bought"], "left").select(
        F.year("cohort").alias("cohort_year"),
        F.month("cohort").alias("cohort_month"),
        F.year("bought").alias("year"),
        F.month("bought").alias("month"),
        "cohort_buyers",
        returning.alias("returning_buyers"),
        (returning / F.col("cohort_buyers")).alias("retention"),
    )
