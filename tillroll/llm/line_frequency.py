"""Quality rules from lines that many documents of a host share.

Menus, notices and licence lines recur across the documents of a host; prose does not. Lines
are normalised and hashed, and a line found in more distinct documents of its host than a
limit is boilerplate. A document that is mostly boilerplate is rejected, as are documents that
are too short or repeat themselves. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.skew import join_groups

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def line_key(source: Column, line: Column) -> Column:
    """Hash of a host and a line, with white space made uniform and letters in lower case."""
    return F.xxhash64(source.isNull(), source, F.lower(F.trim(F.regexp_replace(line, SPACE, " "))))


def document_lines(documents: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``document`` (hash of the text), ``at`` (place), ``line`` (hash with the host) and ``words``."""
    return (
        documents.select("doc_id", "source", F.xxhash64("text").alias("document"), F.posexplode(F.split("text", "\n")).alias("at", "raw"))
        .select("doc_id", "document", "at", line_key(F.col("source"), F.col("raw")).alias("line"), F.regexp_count("raw", F.lit(WORD)).alias("words"))
        .where("words > 0")
    )


def frequent_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Each ``line`` found in more than ``limit`` distinct documents of its host.

    Exact copies of a document count once: they are a matter for deduplication.
    """
    return lines.groupBy("line").agg(F.count_distinct("document").alias("found")).where(F.col("found") > limit).select("line")


def frequent_of(documents: DataFrame, limit: int) -> DataFrame:
    """Per ``doc_id`` with any: ``lost``, the words in its lines above the limit, and those ``lines``."""
    lines = document_lines(documents)
    # A set of places counts the lines of a repeated row once.
    lost = F.aggregate(F.collect_set(F.struct("at", "words")), F.lit(0).cast("bigint"), lambda total, line: total + line["words"])
    return (
        join_groups(lines, frequent_lines(lines, limit), "line", "left_semi")
        .groupBy("doc_id")
        .agg(lost.alias("lost"), F.collect_set("line").alias("lines"))
    )


def remove_frequent_lines(documents: DataFrame, limit: int = 50) -> DataFrame:
    """The documents with lines above the limit taken out of ``text``; all other columns stay."""
    rows = documents.select(F.struct("*").alias("row"))
    kept = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("lines", line_key(F.col("row.source"), line)))
    return (
        rows.join(frequent_of(documents, limit), F.expr("row.doc_id <=> doc_id"), "left")
        .withColumn("row", F.when(F.col("lines").isNull(), F.col("row")).otherwise(F.col("row").withField("text", F.array_join(kept, "\n"))))
        .select("row.*")
    )


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts within each text, beside ``doc_id``; a null text has none of anything.

    ``n_words``, ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words inside runs of three words
    that the text has more than once).
    """
    text = F.coalesce("text", F.lit(""))
    base = documents.select(
        "doc_id",
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        F.length(F.regexp_replace(text, SPACE, "")).alias("word_chars"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.filter(F.split(text, SPACE), lambda word: word != "").alias("words"),
    )
    # Runs of three words as (hash, position), sorted, so that equal runs are neighbours.
    runs = base.select(
        "doc_id",
        F.size("words").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(
            "sort_array(transform(slice(words, 3, size(words)), "
            "(w, i) -> struct(xxhash64(words[i], words[i + 1], w) as run, i as at)))"
        ).alias("runs"),
    )
    again = runs.withColumn(
        "again",
        F.expr("sort_array(transform(filter(runs, (r, i) -> r.run = get(runs, i - 1).run or r.run = get(runs, i + 1).run), r -> r.at))"),
    )
    # A repeated run adds three words, less those that the next one covers as well.
    covered = "aggregate(transform(again, (at, i) -> least(3, coalesce(get(again, i + 1) - at, 3))), 0, (sum, n) -> sum + n)"
    return again.select(
        "doc_id",
        *(F.col(c).cast("bigint") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.expr(covered).cast("bigint").alias("n_repeat_words"),
    )


def check_quality(documents: DataFrame, limit: int = 50, min_words: int = 50) -> DataFrame:
    """The measures of every document and whether it is ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with over half their words
    in repeated runs. Of the others, a document is dropped if more than half of its words are
    in lines that over ``limit`` distinct documents of its source have. A null source is a
    source of its own. Repeated rows are judged each.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Rows that share an id but not a text or source are told apart by their content.
    rows = documents.select(F.struct("doc_id", F.xxhash64(F.col("source").isNull(), "source", "text").alias("content")).alias("doc_id"), "text", "source")
    lost = frequent_of(rows, limit).select(F.col("doc_id").alias("id"), "lost")
    return (
        text_measures(rows)
        .join(lost, F.expr("doc_id <=> id"), "left")
        .withColumn("n_frequent_words", F.coalesce("lost", F.lit(0)).cast("bigint"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (2 * F.col("n_frequent_words") <= F.col("n_words")))
        .withColumn("doc_id", F.col("doc_id.doc_id"))
        .drop("id", "lost")
    )


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict for every document, as ``check_quality`` returns them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    measures = check_quality(documents)
    return measures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_frequent_words"
    )
