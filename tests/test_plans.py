"""Plan shape: period filters reach the Parquet scan, no Python UDFs, no single-task order windows,
stored keys probed without a shuffle."""

import os

import pytest
from pyspark.sql import functions as F

from revline.operators import base, ingest, ledger, measures, monthly, repair, reports
from revline.sources.tables import load_model


@pytest.fixture(scope="module")
def m(spark):
    return load_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(m):
    p = plan(monthly.month_totals(m))
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "created_at" not in scan and "order_id" not in scan


def test_running_total_is_range_partitioned_not_single_task(m):
    p = plan(ledger.running_revenue(m))
    assert "rangepartitioning" in p
    assert "SinglePartition" not in p.split("BroadcastExchange")[0]


def test_batch_load_scans_stored_order_numbers_without_shuffling_them(m):
    spark = m.spark
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # With size-based broadcasts off, only the checked broadcast of the batch's keys remains.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = ingest.added_rows(m, m.order_intake)
        p = plan(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    semi = [line for line in p.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line and "BuildRight" in line for line in semi)


def test_checks_of_new_orders_are_compiled(m):
    # A lambda function would evaluate every rule of every row uncompiled.
    assert "lambdafunction" not in plan(ingest.validate_intake(m, m.order_intake))


def test_repair_sends_few_repeated_order_numbers_out_instead_of_shuffling_the_fact(m, spark):
    # Rows of an RDD have no size estimate, so only measuring shows that few order numbers repeat.
    sales = spark.createDataFrame(m.sales.limit(50).union(m.sales.limit(50).withColumn("id", -F.col("id"))).rdd, m.sales.schema)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = repair.judged_sales(m.with_tables(sales=sales))
        assert "SortMergeJoin" not in plan(judged)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_order_numbers_of_a_large_batch_are_not_sent_to_every_task(spark, tmp_path):
    # Files hold these order numbers in a small part of the memory that a broadcast of them takes.
    number = F.format_string("ORD-%09d", "id").alias("order_id")
    spark.range(1_500_000).select(number).write.parquet(str(tmp_path / "batch"))
    spark.range(1_499_990, 1_600_000).select("id", number).write.parquet(str(tmp_path / "stored"))
    batch, stored = spark.read.parquet(str(tmp_path / "batch")), spark.read.parquet(str(tmp_path / "stored"))
    assert base.estimated_bytes(batch) < base.BROADCAST_LIMIT < base.key_bytes(batch, "order_id")
    ids = ingest.assign_ids(batch, stored)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "HashedRelationBroadcastMode(List(input[0, string" not in plan(ids)
        assert ids.agg(F.count("*"), F.min("id"), F.max("id")).first()[:] == (1_499_990, 1_600_000, 3_099_989)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_sized_broadcast_marks_only_sides_under_the_limit(m):
    dim = m.products.select("id")
    assert base.estimated_bytes(dim) > 0
    hinted = base.sized_broadcast(dim)
    refused = base.sized_broadcast(dim, limit=0)
    spark = m.spark
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = m.sales.select(F.col("product_id").alias("id"))
        assert "BroadcastHashJoin" in plan(fact.join(hinted, "id"))
        assert "BroadcastHashJoin" not in plan(fact.join(refused, "id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("report, since", [
    (measures.yoy_growth, "2023-01-01"), (measures.yoy_growth_label, "2023-01-01"), (measures.mom_trend_label, None),
    (reports.mom_waterfall, "2023-12-01"), (measures.revenue_qtd, "2023-01-01")])
def test_period_measures_scan_the_needed_months_once(m, report, since):
    p = plan(report(m))
    scans = [line for line in p.splitlines() if "FileScan" in line and "order_date" in line]
    assert len(scans) == 1 and f"GreaterThanOrEqual(order_date,{since or ''}" in scans[0]


def test_month_end_reports_read_the_fact_once(m, spark):
    for report in (monthly.monthly_report, reports.kpi_comparison):
        p = plan(report(m))
        assert "sales_orders" not in p  # its totals were stored while the report was built
