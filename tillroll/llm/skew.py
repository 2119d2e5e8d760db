"""Joins between a table and groups of its own rows that stay balanced when a group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row per ``key``.

    Grouped rows are already placed by their key, and a join that reuses this placement cannot
    be split. Joining on the key and its hash makes Spark place both sides for the join alone,
    so that adaptive execution can spread a key with many rows over several tasks.
    """
    placed = F.xxhash64(key)
    return rows.withColumn("placed", placed).join(groups.withColumn("placed", placed), [key, "placed"], how).drop("placed")
