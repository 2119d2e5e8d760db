"""CSV and JSON files, SQL results and catalog tables as DataFrame sources and sinks."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that spreadsheet-style CSV exports use for a missing value; the empty
# field is one of them. A lone space is a value.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",  # a quoted field may hold line breaks
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other storage error is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: list[str] | None = None,
) -> DataFrame:
    """Read a headed CSV; every null token becomes null, then columns take ``schema``'s types.

    Fields are read as text first, so a token such as ``NA`` in a numeric
    column is a null rather than a parse error. Without a schema the columns
    stay text.
    """
    tokens = CSV_NULL_TOKENS if null_tokens is None else null_tokens
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", None)
    if schema is not None:
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        df = reader.schema(text_schema).csv(path)
    else:
        df = reader.option("inferSchema", "false").csv(path)
    cols = []
    for name in df.columns:
        c = F.when(~F.col(name).isin(tokens) & F.col(name).isNotNull(), F.col(name))
        if schema is not None:
            c = c.cast(schema[name].dataType)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, lines_may_break: bool = True) -> DataFrame:
    """Read a headed CSV export with declared types; ``broken_line`` holds what does not fit them.

    Null tokens become null in every column. A line with too few or too many fields, or with text
    in a numeric or time column, keeps its fields as null and is returned as it was written in
    ``broken_line``, which is null for all other lines. A header that differs from the schema
    raises an error. With ``lines_may_break`` fields may hold line breaks, and one task reads each
    file; without it large files are split.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", lines_may_break)
        .option("enforceSchema", "false")
        .option("columnNameOfCorruptRecord", "broken_line")
        .schema(text.add("broken_line", T.StringType()))
        .csv(path)
    )
    fields = {f.name: F.when(~F.col(f.name).isin(CSV_NULL_TOKENS), F.col(f.name)) for f in schema.fields}
    typed = {f.name: fields[f.name].try_cast(f.dataType) for f in schema.fields}
    unfit = [fields[name].isNotNull() & typed[name].isNull() for name in fields]
    written = F.to_csv(F.struct(*schema.names), {"escape": '"'})
    broken = F.coalesce("broken_line", F.when(reduce(Column.__or__, unfit), written))
    rows = rows.select(broken.alias("broken_line"), *(c.alias(name) for name, c in typed.items()))
    return rows.select(*(F.when(F.col("broken_line").isNull(), F.col(name)).alias(name) for name in schema.names), "broken_line")


# Null is written as an empty field and empty text as a quoted one.
_EXACT_CSV_OPTIONS = _CSV_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def exact_csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV from which ``exact_csv_scan`` gets the same rows, replacing an earlier copy.

    The only loss CSV allows: a row whose single column is null is an empty line, which readers skip.
    """
    df.write.mode("overwrite").options(**_EXACT_CSV_OPTIONS).csv(path)


def exact_csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back what ``exact_csv_sink`` wrote."""
    # An empty field is read as this text, which no value has, and so told from a quoted one.
    missing = "\u0000missing\u0000"
    return spark.read.options(**_EXACT_CSV_OPTIONS).option("nullValue", missing).schema(schema).csv(path)


def list_as_text(c) -> F.Column:
    """An array written as ``[a, b, c]``."""
    return F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ", "), F.lit("]"))


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder, replacing an earlier copy; arrays become ``[a, b]`` text.

    ``single_file`` is for small, bounded results (a top-k report) only.
    """
    out = df.select(
        *[
            list_as_text(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.ArrayType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", "").csv(path)


def json_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON records (one object per line), replacing an earlier copy."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON records back with a declared schema."""
    return spark.read.schema(schema).json(path)


def sql_scan(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """A SQL query's result; parameters are bound as literals, never spliced into text."""
    return spark.sql(query, args=args or {})


def table_append(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    df.write.mode("append").saveAsTable(table)
