"""Intermediate tables of the text-corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import materialize


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored; see ``materialize``."""
    return materialize(df)
