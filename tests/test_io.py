"""CSV, JSON, SQL and catalog sources and sinks."""

import os

from pyspark.sql import types as T

from tillroll.sources import files
from tillroll.schemas import RAW_PRODUCTS


def test_csv_null_tokens_and_quotes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "products.csv")
    # made-up product export with spreadsheet null tokens and a quoted name
    with open(path, "w") as f:
        f.write('product_id,name,category,price\n1,Lamp,Toys,10.0\n2,Desk,,25.50\n3,NA,Books,4.25\n')
        f.write('4,Kite, ,n/a\n5,"Mug, ""XL""",Home & Kitchen,7.50\n')
    rows = {r.product_id: r for r in files.csv_scan(spark, path, RAW_PRODUCTS).collect()}
    assert rows[2].category is None and rows[3].name is None and rows[4].price is None
    assert rows[4].category == " "
    assert rows[5].name == 'Mug, "XL"' and rows[5].price == 7.5
    assert files.csv_scan(spark, path, RAW_PRODUCTS).schema == RAW_PRODUCTS


def test_csv_round_trip_writes_lists_as_text(spark, scratch_dir):
    df = spark.createDataFrame([([1, 2], "a, b", 0.5)], "ids array<bigint>, label string, x double")
    path = os.path.join(scratch_dir, "rules")
    files.csv_sink(df, path, single_file=True)
    back = files.csv_scan(spark, path, T.StructType.fromDDL("ids string, label string, x double")).first()
    assert (back.ids, back.label, back.x) == ("[1, 2]", "a, b", 0.5)


def test_json_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "High", 0.75, None)], "customer_id bigint, risk string, p double, note string")
    path = os.path.join(scratch_dir, "scores")
    files.json_sink(df, path)
    back = files.json_scan(spark, path, df.schema)
    assert back.collect() == df.collect()


def test_sql_parameters_are_literals(spark):
    spark.createDataFrame([("Ohio",), ("x' OR '1'='1",)], "state string").createOrReplaceTempView("regions_case")
    q = "SELECT count(*) AS n FROM regions_case WHERE state = :region"
    assert files.sql_scan(spark, q, {"region": "x' OR '1'='1"}).first().n == 1
    assert files.sql_scan(spark, q, {"region": "ohio"}).first().n == 0


def test_table_append_matches_columns_by_name(spark):
    spark.sql("DROP TABLE IF EXISTS append_case")
    files.table_append(spark.createDataFrame([(1, "a")], "id bigint, name string"), "append_case")
    files.table_append(spark.createDataFrame([("b", 2)], "name string, id bigint"), "append_case")
    assert sorted(tuple(r) for r in spark.table("append_case").collect()) == [(1, "a"), (2, "b")]
    spark.sql("DROP TABLE append_case")
