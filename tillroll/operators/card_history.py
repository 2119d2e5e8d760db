"""The sales cards as they stood at the end of each month, from the arrival times of the sales.

A sale counts from the month its first version arrives until a second version arrives, since an
id with several versions is not accepted. So each sale is one interval of months, and the cards
are running totals of what each month adds and takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import MICROS_PER_DAY
from tillroll.schemas import AMOUNT_LIMIT


def arrival_month(received_at: str) -> Column:
    """First day of the UTC month of an instant, whatever the session's time zone."""
    day = F.floor(F.unix_micros(F.col(received_at)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def counted_intervals(clean_sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """``(customer_id, amount, since, until)`` of every sale that counts for a month or longer.

    ``until`` is the month in which a second version arrives, null if none does.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("received_at")
    versions = clean_sales.withColumn("version", F.row_number().over(in_order)).where("version <= 2")
    first = F.min_by(F.struct("customer_id", "product_id", "quantity"), "version").alias("first")
    months = F.min(arrival_month("received_at")), F.max(F.when(F.col("version") == 2, arrival_month("received_at")))
    sales = versions.groupBy("transaction_id").agg(first, months[0].alias("since"), months[1].alias("until"))
    return (
        sales.where("until IS NULL OR until > since")
        .select("first.*", "since", "until")
        .join(dim_product.select("product_id", "price"), "product_id")
        .join(dim_customer.select("customer_id"), "customer_id")
        .withColumn("amount", F.col("quantity").cast("decimal(10,0)") * F.col("price"))
        .where(F.abs("amount") < AMOUNT_LIMIT)
        .select("customer_id", "amount", "since", "until")
    )


def card_history(clean_sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row of cards for each month from the earliest to the latest ``received_at`` of ``arrivals``."""
    counted = counted_intervals(clean_sales, dim_product, dim_customer)
    one = F.lit(1).cast("bigint")
    steps = counted.select(
        "customer_id",
        F.inline(F.array(
            F.struct(F.col("since").alias("month"), one.alias("sales"), F.col("amount").alias("amount")),
            F.struct(F.col("until").alias("month"), (-one).alias("sales"), (-F.col("amount")).alias("amount")),
        )),
    ).where("month IS NOT NULL")
    # From here on at most one row for each customer and month.
    steps = steps.groupBy("customer_id", "month").agg(F.sum("sales").alias("sales"), F.sum("amount").alias("amount"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    buys = (F.sum("sales").over(by_month) > 0).cast("int")
    changes = (
        steps.withColumn("buys", buys)
        .withColumn("customers", F.col("buys") - F.coalesce(F.lag("buys").over(by_month), F.lit(0)))
        .groupBy("month")
        .agg(*(F.sum(c).alias(c) for c in ("sales", "amount", "customers")))
    )
    ends = arrivals.agg(F.min(arrival_month("received_at")).alias("a"), F.max(arrival_month("received_at")).alias("b"))
    months = ends.where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    # One row for each month, so this window is small at any size of the sales.
    so_far = Window.orderBy("month")

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast(kind)

    cards = months.join(changes, "month", "left").select(
        F.year("month").cast(T.IntegerType()).alias("year"),
        F.month("month").cast(T.IntegerType()).alias("month"),
        total("amount", "decimal(22,2)").alias("total_revenue"),
        total("sales", "bigint").alias("total_orders"),
        total("customers", "bigint").alias("total_customers"),
    )
    mean = F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders"))
    return cards.withColumn("avg_order_value", F.coalesce(mean, F.lit(0.0)))
