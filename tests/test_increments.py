import pytest

from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import source
from tests.oracle import assert_same_rows
from tillroll.plans import increments
from tillroll.plans.star import accepted_dimensions, build_star_schema, latest_published, published_warehouse, warehouse_dir
from tillroll.sources.raw import RawTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_sales_increments_matches_reference_sql(spark, scale):
    assert_same_rows(
        increments.merge_sales_increments(spark, source(scale)), source(scale), increments.MERGE_SALES_INCREMENTS_SQL
    )


def merged(spark, root):
    return sorted(tuple(r) for r in increments.merged_fact(spark, root).collect())


def test_drops_one_by_one_and_again_give_the_same_fact(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(increments, "RUNS_BEFORE_MERGE", 4)
    src = source("sf0.001")
    tables = published_warehouse(spark, src)
    dims = tables["dim_product"], tables["dim_customer"]
    rows = RawTables(spark, src).transactions
    increments.apply_drop(rows, *dims, f"{scratch_dir}/once")
    expected = merged(spark, f"{scratch_dir}/once")
    for part in (3, 0, 2, 4, 1, 0):  # in any order, and one twice
        increments.apply_drop(rows.where(F.pmod(F.xxhash64("received_at"), F.lit(5)) == part), *dims, f"{scratch_dir}/parts")
    assert expected and merged(spark, f"{scratch_dir}/parts") == expected


def test_ties_are_quarantined_and_an_unfinished_run_is_ignored(spark, scratch_dir):
    star = build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))

    def drop(*sales):
        increments.apply_drop(fx.sales(spark, list(sales)), star.dim_product, star.dim_customer, scratch_dir)

    drop((1, 1, 1, 2, "2025-01-01"), (2, 1, 1, 1, "2025-01-01"), (3, 1, 77, 1, "2025-01-01"))
    drop((2, 1, 1, 3, "2025-01-01"))
    assert [r[0] for r in merged(spark, scratch_dir)] == [1]
    reasons = {(r.transaction_id, r.reason) for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()}
    assert reasons == {(2, "tie"), (3, "customer_not_accepted")}
    # A run that stopped before it was entered in the list.
    spark.createDataFrame([(9,) + (None,) * 7], increments.STATE_SCHEMA).write.parquet(f"{scratch_dir}/runs/stopped")
    assert [r[0] for r in merged(spark, scratch_dir)] == [1]


def test_only_new_arrivals_are_read_and_empty_tables_have_no_rows(spark, tmp_path):
    def land(name, frame):
        frame.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    land("raw_products", fx.products(spark))
    land("raw_customers", fx.customers(spark))
    land("raw_transactions", fx.sales(spark).limit(0))
    assert increments.merge_sales_increments(spark, str(tmp_path)).collect() == []
    land("raw_transactions", fx.sales(spark))
    first = increments.merge_sales_increments(spark, str(tmp_path)).collect()
    assert len(first) == 5
    # Older rows are gone from the drop folder; the fact still has them.
    land("raw_transactions", fx.sales(spark, [(6, 1, 1, 1, "2025-01-01")]).withColumn("received_at", F.expr("received_at + interval 1 day")))
    assert len(increments.merge_sales_increments(spark, str(tmp_path)).collect()) == 6


def test_a_merge_judges_products_and_customers_without_loading_the_sales(spark, tmp_path):
    src = str(tmp_path)
    fx.products(spark).write.parquet(f"{src}/raw_products.parquet")
    fx.customers(spark).write.parquet(f"{src}/raw_customers.parquet")
    fx.sales(spark).write.parquet(f"{src}/raw_transactions.parquet")
    assert increments.merge_sales_increments(spark, src).count() == 5
    assert latest_published(spark, warehouse_dir(spark, src)) is None
    judged = [sorted(map(tuple, d.collect())) for d in accepted_dimensions(spark, src)]
    tables = published_warehouse(spark, src)
    assert judged == [sorted(map(tuple, tables[d].collect())) for d in ("dim_product", "dim_customer")]
    assert judged == [sorted(map(tuple, d.collect())) for d in accepted_dimensions(spark, src)]
