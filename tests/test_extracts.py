"""Extracts by the caller's own SQL. The odd texts are made up."""

from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.plans import extracts
from tillroll.sources import files

ODD = ["", None, "NA", "null", " a ", 'say "x"', '"', "a,b", "two\nlines", "c\r\nd", "back\\", "é", "#1", "\\\"", '""', "\t"]


def test_text_comes_back_exactly(spark, scratch_dir):
    rows = [(i, text, None if i % 2 else i) for i, text in enumerate(ODD)]
    frame = spark.createDataFrame(rows, "id int, text string, n bigint")
    files.exact_csv_sink(frame, f"{scratch_dir}/texts")
    back = files.exact_csv_scan(spark, f"{scratch_dir}/texts", frame.schema)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_default_extract_matches_reference_sql(spark):
    for scale in ("sf0.001", "odd"):
        assert_same_rows(extracts.sales_extract(spark, source(scale)), source(scale), extracts.SALES_EXTRACT_SQL)


def test_callers_query_with_parameters(spark, scratch_dir):
    query = "SELECT state, count(*) AS n FROM dim_customer WHERE state <> :state GROUP BY state"
    found = extracts.sales_extract(spark, source("sf0.001"), query, {"state": "x' OR '1'='1"}, f"{scratch_dir}/extract")
    assert found.columns == ["state", "n"] and found.count() > 5
