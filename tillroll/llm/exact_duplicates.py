"""Exact duplicates by two passes over a Bloom filter.

The first pass marks the filter cells that more than one document falls into; the second
sends only documents in marked cells to the shuffle that compares them. All other documents
are certainly unique and pass straight through. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.skew import join_groups

# Bits of one bitmap row, fixed by Spark's bitmap functions.
BITMAP_BITS = 32768


def marked_cells(cells: DataFrame) -> DataFrame:
    """Bitmap rows of the values that column ``cell`` holds at least twice."""
    return bitmap_rows(cells.groupBy("cell").agg(F.count("*").alias("hits")).where("hits > 1"))


def bitmap_rows(cells: DataFrame) -> DataFrame:
    """``(part, bits)`` with a bit set for every value of column ``cell``."""
    part = F.expr(f"cell div {BITMAP_BITS}").alias("part")
    return cells.groupBy(part).agg(F.bitmap_construct_agg(F.expr(f"cell % {BITMAP_BITS}")).alias("bits"))


def in_bitmap() -> Column:
    """Whether the bit of column ``cell`` is set in column ``bits``, the bitmap row of its part."""
    byte = F.conv(F.hex(F.expr(f"substring(bits, cast(cell % {BITMAP_BITS} div 8 as int) + 1, 1)")), 16, 10)
    return F.getbit(byte.cast("bigint"), F.expr("cast(cell % 8 as int)")) == 1


def filtered(documents: DataFrame, filter_bits: int = 1 << 28) -> DataFrame:
    """Each row packed as ``row``, with its text's SHA-256 as ``digest`` and ``repeated``.

    ``repeated`` is false for texts that are certainly unique. The filter has ``filter_bits``
    bits at any corpus size (32 MB by default), which bounds its broadcast. A corpus too large
    for it only sends more rows to the comparison; no repeat is missed.
    """
    hashed = documents.select(F.struct("*").alias("row")).withColumn(
        "digest", F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256)
    )
    hashed = hashed.withColumn("cell", F.conv(F.substring("digest", 1, 15), 16, 10).cast("bigint") % filter_bits)
    return (
        hashed.withColumn("part", F.expr(f"cell div {BITMAP_BITS}"))
        .join(F.broadcast(marked_cells(hashed.select("cell"))), "part", "left")
        .withColumn("repeated", F.coalesce(in_bitmap(), F.lit(False)))
        .select("row", "digest", "repeated")
    )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    ``documents`` needs ``doc_id`` and ``text``. Texts are equal when no character differs; null
    counts as empty. Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat the kept id are all marked
    as kept here; ``drop_exact_duplicates`` keeps just one of them.
    """
    rows = filtered(documents.select("doc_id", "text")).select("row.doc_id", "digest", "repeated")
    unique = rows.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest"
    )
    compared = rows.where("repeated").select("doc_id", "digest")
    groups = compared.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    repeated = join_groups(compared, groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return unique.unionByName(repeated).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, the one with the largest ``doc_id``, all columns kept.

    The row is an aggregate, so a text that fills a third of the corpus shrinks to one row per
    task before anything is shuffled.
    """
    rows = filtered(documents)
    compared = rows.where("repeated").groupBy("digest").agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return rows.where("not repeated").select("row.*").unionByName(compared.select("row.*"))


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates among all documents, as ``exact_duplicates`` returns them."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
