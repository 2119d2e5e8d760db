"""Incremental load: merge drops of raw transactions into the fact table by transaction id.

Each run reads only rows that arrived since the last one, keeps per sale the valid version with
the latest arrival, and adds these as a run of its own. The fact is the merge of all runs: the
latest arrival of each sale wins, and two versions with the same arrival tie. This merge does not
depend on how rows are split into drops, and applying a drop again changes nothing.

A run counts from the moment it is entered in the list of applied runs, its last step. A stop
before that leaves files that nobody reads, and no run ever changes the files of another.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.loading import sale_versions
from tillroll.plans.star import STAR_SCHEMA_SQL, accepted_dimensions, input_state
from tillroll.schemas import MONEY
from tillroll.session import checkpoint_dir, dataset_dir
from tillroll.sources.files import path_exists
from tillroll.sources.raw import RawTables

VERSION_COLUMNS = ["customer_id", "product_id", "quantity", "total_amount", "transaction_date"]
STATE_SCHEMA = (
    "transaction_id bigint, customer_id bigint, product_id bigint, quantity int, total_amount decimal(12,2),"
    " transaction_date date, received_at timestamp, tied boolean"
)
APPLIED_SCHEMA = "applied_at bigint, run string, whole boolean, dimensions string, inputs string, until timestamp"
RUNS_BEFORE_MERGE = 20  # then a run holds the merge of all, so that readers open few runs


def drop_candidates(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-id best valid version, invalid versions with their reason) from timed
    versions (see ``sale_versions``); a version seen in several drops counts once,
    at its latest arrival."""
    invalid = versions.filter(F.col("reason").isNotNull())
    valid = (
        versions.filter(F.col("reason").isNull())
        .withColumn("transaction_date", F.col("sale_date"))
        .groupBy("transaction_id", *VERSION_COLUMNS)
        .agg(F.max("received_at").alias("received_at"))
    )
    best = valid.groupBy("transaction_id").agg(
        F.max_by(F.struct(*VERSION_COLUMNS), "received_at").alias("_v"),
        F.sort_array(F.collect_list("received_at"), asc=False).alias("_times"),
    )
    candidates = best.select(
        "transaction_id",
        *[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS],
        F.col("_times")[0].alias("received_at"),
        ((F.size("_times") > 1) & (F.col("_times")[0] == F.col("_times")[1])).alias("tied"),
    )
    return candidates, invalid


def applied_runs(spark: SparkSession, root: str, dimensions: str) -> list[Row]:
    """The runs that make up the fact, oldest first: none when products or customers have changed since."""
    if not path_exists(spark, f"{root}/applied"):
        return []
    runs = spark.read.schema(APPLIED_SCHEMA).json(f"{root}/applied").where(F.col("dimensions") == dimensions)
    last_whole = runs.select(F.max(F.when(F.col("whole"), F.col("applied_at")))).scalar()
    return runs.where(F.col("applied_at") >= F.coalesce(last_whole, F.lit(0))).orderBy("applied_at").collect()


def merged_state(spark: SparkSession, root: str, runs: list[Row]) -> DataFrame:
    """Per sale the version with the latest arrival of all runs; ``tied`` if there are several."""
    if not runs:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = spark.read.schema(STATE_SCHEMA).parquet(*(f"{root}/runs/{r.run}" for r in runs))
    if len(runs) == 1:  # a run holds each sale once
        return rows
    latest = Window.partitionBy("transaction_id").orderBy(F.desc("received_at"))
    last = rows.withColumn("place", F.rank().over(latest)).where("place = 1").drop("place")
    version = F.struct(*VERSION_COLUMNS)
    tied = (F.min(version) != F.max(version)) | F.max("tied")
    return last.groupBy("transaction_id").agg(F.min(version).alias("v"), F.max("received_at").alias("received_at"), tied.alias("tied")).select(
        "transaction_id", "v.*", "received_at", "tied"
    )


def apply_drop(rows: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, root: str, dimensions: str = "", inputs: str = "") -> None:
    """Merge raw transaction rows into the fact kept under ``root``.

    Invalid versions go to ``root/quarantine`` with their reason, as do the sales that tie once
    this drop is merged. ``dimensions`` names the state of products and customers that the rows
    are checked against, ``inputs`` that of the files they come from.
    """
    spark = rows.sparkSession
    run, runs = uuid.uuid4().hex, applied_runs(spark, root, dimensions)
    versions = sale_versions(rows, dim_product, dim_customer, "latest").drop("copies").persist()
    candidates, invalid = drop_candidates(versions)
    candidates.write.parquet(f"{root}/runs/{run}")
    columns = ["transaction_id", "product_id", "customer_id", "quantity", "transaction_date", "received_at", "reason"]
    until = versions.agg(F.max("received_at")).first()[0]
    whole = len(runs) >= RUNS_BEFORE_MERGE
    merged = merged_state(spark, root, [*runs, Row(run=run)])
    own_ids = versions.select("transaction_id").distinct()
    ties = merged.where("tied").join(own_ids, "transaction_id", "left_semi").withColumn("reason", F.lit("tie"))
    ties = ties.withColumn("transaction_date", F.col("transaction_date").cast("string"))
    invalid.select(columns).unionByName(ties.select(columns)).write.parquet(f"{root}/quarantine/run={run}")
    if whole:
        merged.write.parquet(f"{root}/runs/{run}-merged")
        run = f"{run}-merged"
    versions.unpersist()
    until = max((t for t in (until, *(r.until for r in runs)) if t), default=None)
    entry = spark.createDataFrame([(time.time_ns(), run, whole, dimensions, inputs, until)], APPLIED_SCHEMA)
    entry.coalesce(1).write.mode("append").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{root}/applied")


def merged_fact(spark: SparkSession, root: str, dimensions: str = "") -> DataFrame:
    """The fact rows: every sale with a valid version, unless two tie."""
    state = merged_state(spark, root, applied_runs(spark, root, dimensions))
    return state.where("NOT tied").withColumn("total_amount", F.col("total_amount").cast(MONEY)).drop("tied")


def state_of(*tables: DataFrame) -> str:
    """A checksum of the tables' rows."""
    sums = [t.agg(F.coalesce(F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)")), F.lit(0))).first()[0] for t in tables]
    return "-".join(map(str, sums))


def merge_sales_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the raw transactions that arrived since the last run into the fact; returns the fact.

    Corrections replace earlier versions. When accepted products or customers have changed, older
    sales may count or not count for it, so all rows are merged anew.
    """
    checkpoint_dir(spark)
    dims = accepted_dimensions(spark, source_dir)
    root = f"{dataset_dir(spark, source_dir)}/increments"
    dimensions, inputs = state_of(*dims), input_state(spark, source_dir)
    runs = applied_runs(spark, root, dimensions)
    if not runs or runs[-1].inputs != inputs:
        rows = RawTables(spark, source_dir).transactions
        # Rows of the last moment are read again: more of them may have arrived since.
        known = max((r.until for r in runs if r.until), default=None)
        apply_drop(rows if known is None else rows.where(F.col("received_at") >= F.lit(known)), *dims, root, dimensions, inputs)
    return merged_fact(spark, root, dimensions)


# Reference SQL (DuckDB): the final merged fact over the raw tables.
MERGE_SALES_INCREMENTS_SQL = STAR_SCHEMA_SQL + """
, versions AS (
    SELECT transaction_id, product_id, customer_id, quantity, transaction_date, max(received_at) AS received_at
    FROM raw_transactions GROUP BY transaction_id, product_id, customer_id, quantity, transaction_date
), valid AS (
    SELECT v.transaction_id, v.customer_id, v.product_id, v.quantity,
           CAST(CAST(v.quantity AS DECIMAL(10,0)) * p.price AS DECIMAL(12,2)) AS total_amount,
           CAST(try_strptime(v.transaction_date, '%Y-%m-%d') AS DATE) AS transaction_date, v.received_at
    FROM versions v
    JOIN dim_product p ON v.product_id = p.product_id
    JOIN dim_customer c ON v.customer_id = c.customer_id
    WHERE v.transaction_id IS NOT NULL AND v.quantity IS NOT NULL
      AND regexp_full_match(v.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND strftime(try_strptime(v.transaction_date, '%Y-%m-%d'), '%Y-%m-%d') = v.transaction_date
      AND abs(CAST(v.quantity AS DECIMAL(10,0)) * p.price) < 10000000000
), latest AS (
    SELECT transaction_id, max(received_at) AS t FROM valid GROUP BY transaction_id
), at_latest AS (
    SELECT v.* FROM valid v JOIN latest l ON v.transaction_id = l.transaction_id AND v.received_at = l.t
)
SELECT transaction_id, any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
       any_value(quantity) AS quantity, any_value(total_amount) AS total_amount,
       any_value(transaction_date) AS transaction_date, any_value(received_at) AS received_at
FROM at_latest GROUP BY transaction_id HAVING count(*) = 1
"""
