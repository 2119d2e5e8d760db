"""The refresh publishes whole snapshots; the laid-out fact prunes by year."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import source
from tillroll.plans.star import build_star_schema, current_snapshot, load_star_schema, read_warehouse, stored_sales
from tillroll.session import clustered


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_two_refreshes_equal_one(spark, scratch_dir):
    star = build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))
    load_star_schema(star, scratch_dir)
    first = {k: rows(v) for k, v in read_warehouse(spark, scratch_dir).items()}
    snap = current_snapshot(spark, scratch_dir)
    load_star_schema(star, scratch_dir)
    assert current_snapshot(spark, scratch_dir) != snap
    assert {k: rows(v) for k, v in read_warehouse(spark, scratch_dir).items()} == first
    assert len(first["fact_sales"]) == 5 and len(first["dim_product"]) == 4


def test_failed_refresh_keeps_the_published_tables(spark, scratch_dir):
    star = build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))
    load_star_schema(star, scratch_dir)
    before = rows(read_warehouse(spark, scratch_dir)["fact_sales"])
    # made-up bad input: a division by zero under ANSI mode fails the refresh mid-way
    broken = star._replace(fact_sales=star.fact_sales.withColumn("quantity", (F.col("quantity") / F.lit(0)).cast("int")))
    try:
        load_star_schema(broken, scratch_dir)
    except Exception:
        pass
    assert rows(read_warehouse(spark, scratch_dir)["fact_sales"]) == before


def test_rejected_and_accepted_sales_partition_the_clean_ids(spark):
    src = source("sf0.001")
    from tillroll.plans.star import star_from_source

    star = star_from_source(spark, src)
    accepted = {r[0] for r in star.fact_sales.select("transaction_id").collect()}
    rejected = {r[0] for r in star.rejections.filter("table_name = 'transactions'").select("id").distinct().collect()}
    clean = {r[0] for r in star.clean_sales.select("transaction_id").distinct().collect()}
    assert accepted and rejected and not accepted & rejected and accepted | rejected == clean


def test_warehouse_sql_runs_over_the_published_views(spark, scratch_dir):
    from tillroll.plans.star import register_warehouse_views
    from tillroll.sources.files import sql_scan

    star = build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))
    load_star_schema(star, scratch_dir)
    assert register_warehouse_views(spark, scratch_dir) == ["dim_product", "dim_customer", "fact_sales", "quarantine"]
    unsold = sql_scan(
        spark,
        "SELECT count(*) AS n FROM dim_product WHERE product_id NOT IN (SELECT product_id FROM fact_sales) AND price >= :least",
        {"least": 0},
    ).first()
    sold = {r.product_id for r in star.fact_sales.collect()}
    assert unsold.n == sum(r.product_id not in sold and r.price >= 0 for r in star.dim_product.collect())


def test_sales_meet_by_id_only_once(spark):
    star = build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        star.fact_sales.explain("simple")
    shuffles = [line for line in out.getvalue().splitlines() if "Exchange hashpartitioning(transaction_id" in line]
    assert len(shuffles) == 1


def test_sales_that_cannot_be_checked_keep_the_published_tables(spark, scratch_dir):
    star = build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))
    load_star_schema(star, scratch_dir)
    published = current_snapshot(spark, scratch_dir)
    # made-up bad input: a division by zero under ANSI mode fails the refresh mid-way
    broken = star._replace(clean_sales=star.clean_sales.withColumn("quantity", (F.col("quantity") / F.lit(0)).cast("int")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        load_star_schema(broken, scratch_dir)
    assert current_snapshot(spark, scratch_dir) == published


def test_a_refresh_stores_refused_sales_apart_from_the_fact(spark, scratch_dir):
    sales = fx.sales(spark, [(1, 1, 1, 2, "2024-12-15"), (2, 9, 1, 1, "2024-12-15"), (3, 1, 1, 1, "2025-12-15"), (3, 1, 1, 2, "2025-12-15")])
    load_star_schema(build_star_schema(fx.products(spark), fx.customers(spark), sales), scratch_dir)
    stored = stored_sales(spark, current_snapshot(spark, scratch_dir)).collect()
    assert sorted((r.transaction_id, r.quantity, r.reasons, r.received_at is None) for r in stored) == [
        (1, 2, None, True),
        (2, 1, ["product_not_accepted"], False),
        (3, 1, ["several_versions"], False),
        (3, 2, ["several_versions"], False),
    ]
    tables = read_warehouse(spark, scratch_dir)
    assert [r.transaction_id for r in tables["fact_sales"].collect()] == [1]
    assert sorted(r.id for r in tables["quarantine"].collect()) == [2, 3, 3]


def test_larger_tables_are_brought_together_in_more_tasks(spark):
    rows = spark.range(1000).withColumn("key", F.col("id") % 300)
    by_key = clustered(rows, "key", rows_per_task=50)
    assert by_key.rdd.getNumPartitions() == 20
    assert by_key.groupBy("key").count().count() == 300


def test_dimensions_do_not_pass_through_the_driver(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark)).fact_sales.explain("simple")
    assert "BroadcastExchange" not in out.getvalue()


def test_sales_are_not_sorted_to_meet_the_dimensions(spark):
    star = build_star_schema(fx.products(spark), fx.customers(spark), fx.sales(spark))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        star.fact_sales.explain()
    assert "SortMergeJoin" not in plan.getvalue() and plan.getvalue().count("ShuffledHashJoin") == 2
