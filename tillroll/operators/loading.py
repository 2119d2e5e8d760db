"""Pricing and acceptance rules that turn the clean layers into the star schema.

Every rule is a grouped aggregation on a near-unique key (product, customer or
transaction id), so hot products or customers never concentrate in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import amount, to_cents
from tillroll.schemas import (
    AMOUNT_LIMIT,
    CUSTOMER_TEXT_LIMITS,
    MONEY,
    PRICE,
    PRICE_LIMIT,
    PRODUCT_TEXT_LIMITS,
    SALE_COLUMNS,
)
from tillroll.session import clustered


class Verdicts(NamedTuple):
    """Accepted rows of one table, the (id, reason) rows it rejects, and the verdict
    table both are filtered from (worth persisting when both are used)."""

    accepted: DataFrame
    rejected: DataFrame
    verdicts: DataFrame


def price_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each sale's product price and ``total_amount = quantity x price``.

    A sale whose product has k rows appears k times; a sale of an unknown
    product appears once with null price and amount.
    """
    prices = products.select("product_id", "price")
    return sales.select(*SALE_COLUMNS).join(prices, "product_id", "left").select(
        *SALE_COLUMNS,
        F.col("price"),
        amount("quantity", "price", 24).alias("total_amount"),
    )


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """Array of the reason names whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]), lambda r: r.isNotNull())


def _split(grouped: DataFrame, id_col: str, table: str, keep: list[Column]) -> Verdicts:
    accepted = grouped.filter(F.size("reasons") == 0).select(*keep)
    rejected = grouped.filter(F.size("reasons") > 0).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).alias("id"),
        F.explode("reasons").alias("reason"),
    )
    return Verdicts(accepted, rejected, grouped)


def accept_products(clean_products: DataFrame) -> Verdicts:
    """A product id is accepted when it has one clean row that fits the warehouse columns."""
    g = clean_products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.char_length("name")).alias("name_len"),
        F.max(F.char_length("category")).alias("category_len"),
        F.max("price").alias("max_price"),
        F.any_value("name").alias("name"),
        F.any_value("category").alias("category"),
        F.any_value("price").alias("price"),
    )
    g = g.withColumn(
        "reasons",
        _reasons(
            (F.col("rows") > 1, "several_rows"),
            (F.col("name_len") > PRODUCT_TEXT_LIMITS["name"], "name_too_long"),
            (F.col("category_len") > PRODUCT_TEXT_LIMITS["category"], "category_too_long"),
            (F.col("max_price") >= PRICE_LIMIT, "price_overflow"),
        ),
    )
    return _split(
        g,
        "product_id",
        "products",
        [F.col("product_id"), F.col("name"), F.col("category"), to_cents("price").cast(PRICE).alias("price")],
    )


def accept_customers(clean_customers: DataFrame) -> Verdicts:
    """A customer id is accepted when it has one clean row that fits the warehouse columns."""
    other_text = [c for c in CUSTOMER_TEXT_LIMITS if c != "name"]
    g = clean_customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.char_length("name")).alias("name_len"),
        F.max(F.greatest(*[F.char_length(c) - F.lit(CUSTOMER_TEXT_LIMITS[c]) for c in other_text])).alias(
            "text_excess"
        ),
        *[F.any_value(c).alias(c) for c in ["name", "city", "state", "join_date", "segment"]],
    )
    g = g.withColumn(
        "reasons",
        _reasons(
            (F.col("rows") > 1, "several_rows"),
            (F.col("name_len") > CUSTOMER_TEXT_LIMITS["name"], "name_too_long"),
            (F.col("text_excess") > 0, "text_too_long"),
        ),
    )
    return _split(
        g, "customer_id", "customers", [F.col(c) for c in ["customer_id", "name", "city", "state", "join_date", "segment"]]
    )


def accept_sales(clean_sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> Verdicts:
    """A transaction id is accepted when it has one clean version whose product and
    customer are accepted and whose amount fits ``NUMERIC(12,2)``.

    The accepted side is the fact table: transaction_id, customer_id,
    product_id, quantity, total_amount, transaction_date. The verdicts are the clean versions
    themselves, each with its own ``reasons`` (null when accepted). Versions are counted before
    the joins, where the sales still lie together by id, so they need not be brought together again.
    The dimensions grow with the sales, so both are dealt out by the key they share; no task and
    no driver ever holds a whole dimension. Each task looks its sales up in its share of the
    dimension, so the sales need not be sorted, which would spill them to disk.
    """
    same_id = Window.partitionBy("transaction_id")
    amount_due = F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("_price")
    judged = (
        clean_sales.withColumn("_several", F.count(F.lit(1)).over(same_id) > 1)
        .join(dim_product.select("product_id", F.col("price").alias("_price")).hint("shuffle_hash"), "product_id", "left")
        .join(dim_customer.select("customer_id", F.lit(True).alias("_known")).hint("shuffle_hash"), "customer_id", "left")
        .withColumn("_amount", amount_due)
    )
    reasons = _reasons(
        (F.col("_several"), "several_versions"),
        (F.col("_price").isNull(), "product_not_accepted"),
        (F.col("_known").isNull(), "customer_not_accepted"),
        (F.abs("_amount") >= AMOUNT_LIMIT, "amount_overflow"),
    )
    verdicts = judged.withColumn("reasons", F.when(F.size(reasons) > 0, reasons)).select(
        *clean_sales.columns,
        F.when(F.col("reasons").isNull(), F.col("_amount").cast(MONEY)).alias("total_amount"),
        "reasons",
    )
    return split_sales(verdicts)


def split_sales(verdicts: DataFrame) -> Verdicts:
    """The accepted sales and the rejected ids of judged sale versions (see ``accept_sales``)."""
    accepted = verdicts.where("reasons IS NULL").select(
        "transaction_id", "customer_id", "product_id", "quantity", "total_amount", "transaction_date"
    )
    rejected = (
        verdicts.where("reasons IS NOT NULL")
        .select(F.lit("transactions").alias("table_name"), F.col("transaction_id").alias("id"), F.explode("reasons").alias("reason"))
        .distinct()
    )
    return Verdicts(accepted, rejected, verdicts)


def sale_versions(
    rows: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    arrival: str = "latest",
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """Distinct sale versions of raw transaction rows with their validity.

    A version is a distinct set of the five sale columns, timed by its
    ``latest`` (or ``earliest``) ``received_at``. It is valid when complete, its
    date a real ``yyyy-MM-dd`` date, its product and customer accepted and its
    amount within ``NUMERIC(12,2)``; otherwise ``reason`` names the first failed
    rule. Adds ``sale_date`` (the parsed date), ``total_amount`` and ``copies`` (rows of the version).
    ``extra_keys`` (a drop id, say) keep versions apart per key value.

    The rows meet the dimensions first and are brought together by transaction id last, so the
    result still lies together by it and later steps on a sale need not move the rows again.
    """
    from tillroll.functions import iso_date

    pick = F.max if arrival == "latest" else F.min
    known = rows.join(
        dim_product.select("product_id", F.col("price").alias("_price")).hint("shuffle_hash"), "product_id", "left"
    ).join(dim_customer.select("customer_id", F.lit(True).alias("_known")).hint("shuffle_hash"), "customer_id", "left")
    priced = (
        clustered(known, "transaction_id", rows=rows.count())
        .groupBy(*SALE_COLUMNS, *(extra_keys or []), "_price", "_known")
        .agg(pick("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
        .withColumn("sale_date", iso_date("transaction_date"))
        .withColumn("_amount", F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("_price"))
    )
    complete = F.lit(True)
    for c in SALE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    reason = (
        F.when(~complete, "incomplete")
        .when(F.col("sale_date").isNull(), "unreadable_transaction_date")
        .when(F.col("_price").isNull(), "product_not_accepted")
        .when(F.col("_known").isNull(), "customer_not_accepted")
        .when(F.abs(F.col("_amount")) >= AMOUNT_LIMIT, "amount_overflow")
    )
    return priced.withColumn("reason", reason).withColumn(
        "total_amount", F.when(F.col("reason").isNull(), F.col("_amount").cast(MONEY))
    ).drop("_price", "_known", "_amount")
