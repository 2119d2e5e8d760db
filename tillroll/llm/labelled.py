"""Labelled documents: the held-out split and the bounded sample that models are fitted on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> pd.DataFrame:
    """At most ``max_rows`` labelled texts (columns ``text`` and ``label``) outside the held-out part.

    The rows with the smallest hash of their id are taken, so the sample is the same in every
    run and does not depend on the order of the tables. A document labelled twice counts once,
    with its larger label; null texts count as empty.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows rows, so this side is safe to broadcast at any corpus size.
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
        .toPandas()
    )
    return rows.sort_values("doc_id", ignore_index=True)[["text", "label"]]
