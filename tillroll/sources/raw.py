"""Read the raw warehouse inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table (``raw_products``, ``raw_customers``, ``raw_transactions``,
    ``basket_lines``) from ``<source_dir>/<table>.parquet``, typed by its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


class RawTables:
    """Lazy handles on the raw inputs of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @property
    def products(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "raw_products")

    @property
    def customers(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "raw_customers")

    @property
    def transactions(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "raw_transactions")

    @property
    def basket_lines(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "basket_lines")
