"""The star schema: clean layers, accepted dimensions and the fact table.

``build_star_schema`` returns lazy plans only; ``load_star_schema`` writes a
full refresh. Readers of the warehouse go through ``read_warehouse``.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import clean_customers, clean_products, clean_transactions
from tillroll.operators.loading import accept_customers, accept_products, accept_sales, split_sales
from tillroll.schemas import FACT_SALES, JUDGED_SALES, SALE_COLUMNS, WAREHOUSE_SCHEMAS
from tillroll.session import clustered, dataset_dir
from tillroll.sources.files import path_exists
from tillroll.sources.raw import RawTables, raw_path


class StarSchema(NamedTuple):
    clean_products: DataFrame
    clean_customers: DataFrame
    clean_sales: DataFrame
    cleaning_rejects: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame
    rejections: DataFrame
    quarantine: DataFrame
    set_aside: DataFrame


def build_star_schema(products: DataFrame, customers: DataFrame, transactions: DataFrame) -> StarSchema:
    """Clean the three raw inputs, validate them and derive the star schema (lazily)."""
    # Cluster each table by its id once: dropping repeats and counting the rows of an id both
    # work on this partitioning.
    cp = clean_products(clustered(products, "product_id"))
    cc = clean_customers(clustered(customers, "customer_id"))
    ct = clean_transactions(clustered(transactions, "transaction_id"))
    prod = accept_products(cp)
    cust = accept_customers(cc.clean)
    sales = accept_sales(ct.clean, prod.accepted, cust.accepted)
    cleaning_rejects = cc.rejected.select(
        F.lit("customers").alias("table_name"), F.col("customer_id").alias("id"), "reason"
    ).unionByName(
        ct.rejected.select(F.lit("transactions").alias("table_name"), F.col("transaction_id").alias("id"), "reason")
    )
    rejections = prod.rejected.unionByName(cust.rejected).unionByName(sales.rejected)
    set_aside = (
        rejected_rows(cp, "product_id", prod.rejected)
        .unionByName(rejected_rows(cc.clean, "customer_id", cust.rejected))
        .unionByName(unreadable_rows(cc.rejected, "customer_id", "customers"))
        .unionByName(unreadable_rows(ct.rejected, "transaction_id", "transactions"))
    )
    return StarSchema(
        clean_products=cp,
        clean_customers=cc.clean,
        clean_sales=ct.clean,
        cleaning_rejects=cleaning_rejects,
        dim_product=prod.accepted,
        dim_customer=cust.accepted,
        fact_sales=sales.accepted,
        rejections=rejections,
        quarantine=set_aside.unionByName(refused_sales(sales.verdicts)),
        set_aside=set_aside,
    )


def refused_sales(verdicts: DataFrame) -> DataFrame:
    """Every version of the refused sales, in the form of the quarantine."""
    # All versions of a rejected id are refused, so the clean sales need not be read again.
    versions = verdicts.where("reasons IS NOT NULL").select(*SALE_COLUMNS, "received_at")
    return rejected_rows(versions, "transaction_id", split_sales(verdicts).rejected)


def rejected_rows(clean: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """Every clean row of the rejected ids, whole (as JSON in ``row``), with each reason."""
    rows = clean.select(F.col(key).alias("id"), F.to_json(F.struct("*")).alias("row"))
    # Both sides grow with the input, so neither is ever sent to the driver and to every task.
    return rows.join(rejected.hint("merge"), "id").select("table_name", "id", "reason", "row")


def unreadable_rows(rejected: DataFrame, key: str, table: str) -> DataFrame:
    """Rows that cleaning set aside, in the form of the quarantine."""
    row = F.to_json(F.struct(*(c for c in rejected.columns if c != "reason")))
    return rejected.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "reason", row.alias("row"))


def star_from_source(spark: SparkSession, source_dir: str) -> StarSchema:
    raw = RawTables(spark, source_dir)
    return build_star_schema(raw.products, raw.customers, raw.transactions)


PUBLISHED = "published_at bigint, snapshot string, inputs string"
# Where a snapshot keeps each table.
FOLDERS = {
    "dim_product": "dim_product",
    "dim_customer": "dim_customer",
    "fact_sales": "sales/refused=false",
    "quarantine": "quarantine",
}


def load_star_schema(star: StarSchema, warehouse_dir: str, inputs: str = "") -> dict[str, str]:
    """Full refresh: write all tables of a new snapshot, then publish it at once.

    All three inputs are validated before any table is replaced: the verdicts
    are part of each table's plan, and readers keep seeing the previous
    snapshot until the list of published snapshots names the new one. A stop part-way leaves
    an unpublished folder; a rerun writes the same tables again. Returns the
    paths of the published tables.

    The sales are judged against the dimensions as written, and written once: the accepted and
    the refused ones into folders of their own. Nothing is held in memory between the steps.
    """
    spark = star.fact_sales.sparkSession
    snapshot = f"refresh-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    base = f"{warehouse_dir.rstrip('/')}/{snapshot}"
    paths = {name: f"{base}/{folder}" for name, folder in FOLDERS.items()}
    star.dim_product.write.mode("overwrite").parquet(paths["dim_product"])
    star.dim_customer.write.mode("overwrite").parquet(paths["dim_customer"])
    dims = [spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(paths[name]) for name in ("dim_product", "dim_customer")]
    verdicts = accept_sales(star.clean_sales, *dims).verdicts
    refused = F.col("reasons").isNotNull()
    # Stored by year, so that a chart of one year opens no other year's files.
    judged = verdicts.withColumns({
        "received_at": F.when(refused, F.col("received_at")),  # the fact has no arrival times
        "refused": refused,
        "year": F.year("transaction_date"),
    })
    judged.write.mode("overwrite").partitionBy("refused", "year").parquet(f"{base}/sales")
    refused_rows = refused_sales(stored_sales(spark, base).where("refused"))
    star.set_aside.unionByName(refused_rows).write.mode("overwrite").parquet(paths["quarantine"])
    _publish(spark, warehouse_dir, snapshot, inputs)
    return paths


def input_state(spark: SparkSession, source_dir: str) -> str:
    """A checksum of the names, sizes and times of the raw files; their content is not read."""
    paths = [raw_path(source_dir, t) for t in ("raw_products", "raw_customers", "raw_transactions")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return str(files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])


def _publish(spark: SparkSession, warehouse_dir: str, snapshot: str, inputs: str) -> None:
    """Add the snapshot to the list of published ones; readers never find the list missing."""
    entry = spark.createDataFrame([(time.time_ns(), snapshot, inputs)], PUBLISHED)
    entry.coalesce(1).write.mode("append").json(f"{warehouse_dir.rstrip('/')}/_published")


def latest_published(spark: SparkSession, warehouse_dir: str) -> Row | None:
    """``snapshot`` and ``inputs`` of the last refresh, or None when there was none."""
    path = f"{warehouse_dir.rstrip('/')}/_published"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(PUBLISHED).json(path).orderBy(F.desc("published_at")).first()


def current_snapshot(spark: SparkSession, warehouse_dir: str) -> str:
    row = latest_published(spark, warehouse_dir)
    if row is None:
        raise FileNotFoundError(f"no published warehouse under {warehouse_dir}")
    return f"{warehouse_dir.rstrip('/')}/{row.snapshot}"


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The published tables of the latest refresh."""
    base = current_snapshot(spark, warehouse_dir)
    tables = {name: spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(f"{base}/{name}") for name in FOLDERS if name != "fact_sales"}
    fact = stored_fact(spark, warehouse_dir).drop("year")
    return {name: tables.get(name, fact) for name in FOLDERS}


def stored_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The published fact with the ``year`` it is stored by; a filter on it skips the other years' files."""
    sales = stored_sales(spark, current_snapshot(spark, warehouse_dir))
    return sales.where("NOT refused").select(*FACT_SALES.names, "year")


def stored_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Every clean sale version of a snapshot: the accepted ones, and the ``refused`` ones with their reasons."""
    return spark.read.schema(JUDGED_SALES).parquet(f"{snapshot}/sales")


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{dataset_dir(spark, source_dir)}/warehouse"


def published_warehouse(spark: SparkSession, source_dir: str, refresh: bool = False) -> dict[str, DataFrame]:
    """The published warehouse of a source folder, refreshing it first when asked to,
    when nothing has been published yet or when the raw files have changed since."""
    target = warehouse_dir(spark, source_dir)
    inputs = input_state(spark, source_dir)
    published = None if refresh else latest_published(spark, target)
    if published and published.inputs == inputs:
        return read_warehouse(spark, target)
    load_star_schema(star_from_source(spark, source_dir), target, inputs)
    return read_warehouse(spark, target)


def accepted_dimensions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The accepted products and customers of a source folder, for jobs that judge its sales themselves.

    They are those of the published warehouse, unless the raw files have changed since. Then they
    are judged anew and stored by themselves; the sales are not loaded for it.
    """
    target = warehouse_dir(spark, source_dir)
    published = latest_published(spark, target)
    if published and published.inputs == input_state(spark, source_dir):
        base = f"{target}/{published.snapshot}"
    else:
        base = f"{target}/dimensions-{uuid.uuid4().hex}"
        star = star_from_source(spark, source_dir)
        star.dim_product.write.parquet(f"{base}/dim_product")
        star.dim_customer.write.parquet(f"{base}/dim_customer")
    products, customers = (spark.read.schema(WAREHOUSE_SCHEMAS[d]).parquet(f"{base}/{d}") for d in ("dim_product", "dim_customer"))
    return products, customers


# Reference SQL (DuckDB dialect) for the star schema over the raw tables
# ``raw_products``, ``raw_customers`` and ``raw_transactions``: the clean
# layers, the accepted dimensions and the accepted fact, as common table
# expressions that the reference SQL of the other jobs builds on.
STAR_SCHEMA_SQL = """
WITH clean_products AS (
    SELECT DISTINCT product_id, name, category, price
    FROM raw_products
    WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
),
customer_rows AS (
    SELECT DISTINCT customer_id, name, city, state, join_date, segment
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
      AND join_date IS NOT NULL AND segment IS NOT NULL
),
clean_customers AS (
    SELECT customer_id, name, city, state, CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) AS join_date, segment
    FROM customer_rows
    WHERE regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND strftime(try_strptime(join_date, '%Y-%m-%d'), '%Y-%m-%d') = join_date
),
sale_rows AS (
    SELECT transaction_id, product_id, customer_id, quantity, transaction_date, min(received_at) AS received_at
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
      AND quantity IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY transaction_id, product_id, customer_id, quantity, transaction_date
),
clean_sales AS (
    SELECT transaction_id, product_id, customer_id, quantity,
           CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) AS transaction_date, received_at
    FROM sale_rows
    WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND strftime(try_strptime(transaction_date, '%Y-%m-%d'), '%Y-%m-%d') = transaction_date
),
product_verdict AS (
    SELECT product_id, count(*) AS n, max(length(name)) AS name_len, max(length(category)) AS category_len,
           max(price) AS max_price, any_value(name) AS name, any_value(category) AS category,
           any_value(price) AS price
    FROM clean_products GROUP BY product_id
),
dim_product AS (
    SELECT product_id, name, category, CAST(price AS DECIMAL(10,2)) AS price
    FROM product_verdict
    WHERE n = 1 AND name_len <= 100 AND category_len <= 50 AND max_price < 100000000
),
customer_verdict AS (
    SELECT customer_id, count(*) AS n, max(length(name)) AS name_len,
           max(greatest(length(city) - 50, length(state) - 50, length(segment) - 50)) AS text_excess,
           any_value(name) AS name, any_value(city) AS city, any_value(state) AS state,
           any_value(join_date) AS join_date, any_value(segment) AS segment
    FROM clean_customers GROUP BY customer_id
),
dim_customer AS (
    SELECT customer_id, name, city, state, join_date, segment
    FROM customer_verdict
    WHERE n = 1 AND name_len <= 100 AND text_excess <= 0
),
priced_versions AS (
    SELECT s.transaction_id, s.customer_id, s.product_id, s.quantity, s.transaction_date,
           p.price AS unit_price, c.customer_id IS NOT NULL AS known_customer,
           CAST(s.quantity AS DECIMAL(10,0)) * p.price AS amount
    FROM clean_sales s
    LEFT JOIN dim_product p ON s.product_id = p.product_id
    LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
),
sale_verdict AS (
    SELECT transaction_id, count(*) AS versions,
           bool_or(unit_price IS NULL) AS no_product, bool_or(NOT known_customer) AS no_customer,
           coalesce(bool_or(abs(amount) >= 10000000000), false) AS overflow,
           any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
           any_value(quantity) AS quantity, any_value(transaction_date) AS transaction_date,
           any_value(amount) AS amount
    FROM priced_versions GROUP BY transaction_id
),
fact_sales AS (
    SELECT transaction_id, customer_id, product_id, quantity,
           CAST(amount AS DECIMAL(12,2)) AS total_amount, transaction_date
    FROM sale_verdict
    WHERE versions = 1 AND NOT no_product AND NOT no_customer AND NOT overflow
)
"""


def register_warehouse_views(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Expose the published tables as session views (``dim_product``,
    ``dim_customer``, ``fact_sales``, ``quarantine``) so SQL written against the
    warehouse runs unchanged through ``spark.sql``."""
    tables = read_warehouse(spark, warehouse_dir)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
