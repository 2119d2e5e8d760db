"""Raw inputs to the clean layer: complete rows, verbatim repeats once, strict dates.

Rows whose date text cannot be read are set aside with a reason instead of
failing the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import iso_date
from tillroll.schemas import SALE_COLUMNS


class Cleaned(NamedTuple):
    clean: DataFrame
    rejected: DataFrame


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop a row when any of ``columns`` (default: all) is null."""
    return df.na.drop("any", subset=columns or df.columns)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column."""
    return df.distinct()


def split_by_date(df: DataFrame, column: str, reason: str) -> Cleaned:
    """Parse ``column`` as a strict ``yyyy-MM-dd`` date.

    Rows that parse keep the column as a date; the others go to the rejected
    side with ``reason`` and their original text.
    """
    parsed = df.withColumn("_parsed", iso_date(column))
    clean = parsed.filter(F.col("_parsed").isNotNull()).withColumn(column, F.col("_parsed")).drop(
        "_parsed"
    )
    rejected = parsed.filter(F.col("_parsed").isNull()).drop("_parsed").withColumn(
        "reason", F.lit(reason)
    )
    return Cleaned(clean, rejected)


def clean_products(raw: DataFrame) -> DataFrame:
    """Complete product rows, each distinct row once; nothing else changes."""
    cols = ["product_id", "name", "category", "price"]
    return drop_duplicate_rows(drop_incomplete(raw.select(*cols)))


def clean_customers(raw: DataFrame) -> Cleaned:
    """Complete, distinct customer rows with ``join_date`` parsed as a date."""
    cols = ["customer_id", "name", "city", "state", "join_date", "segment"]
    rows = drop_duplicate_rows(drop_incomplete(raw.select(*cols)))
    return split_by_date(rows, "join_date", "unreadable_join_date")


def clean_transactions(raw: DataFrame) -> Cleaned:
    """Complete sales, one row per distinct sale version with its earliest arrival.

    A resent copy (same sale columns, later ``received_at``) never adds a row;
    a correction (changed quantity) is a second version of the same id.
    """
    complete = drop_incomplete(raw, SALE_COLUMNS)
    versions = complete.groupBy(*SALE_COLUMNS).agg(F.min("received_at").alias("received_at"))
    return split_by_date(versions, "transaction_date", "unreadable_transaction_date")
