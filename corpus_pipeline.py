"""Turn raw documents into packed training sequences.

Each stage works on all that the one before kept. Between stages the documents are written as
Parquet in the shared workspace, so a lost executor never costs more than the current stage.

A null text counts as empty. Rows that repeat a document are judged each; equal texts are one
group of copies, whatever their ids. An empty table gives no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_duplicates, mixing, near_duplicates, packing, quality_classifier
from tillroll.session import workspace


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.train(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn so that the sources reach their weights; some occur more than once."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each piece of each document, and where it goes in the training sequences.

    A document that the mix draws several times is packed each time; ``copy`` tells them apart.
    """
    return packing.packed_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one makes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{workspace(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
