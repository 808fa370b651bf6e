"""Month-end run, cascading restatement, fact repair and measures under a context, on hand-built rows."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from builders import model
from revline.operators import measures, month_end, repair
from revline.schemas import ORDER_INTAKE, REPORT_CACHE

NOW = dt.datetime(2025, 1, 1)
OLD = dt.datetime(2024, 6, 1)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"revline-{name}-")


def sale(i, amount, day, region="North", status="Completed", product=1):
    return (i, 1, product, 1, amount, "0", day, region, status)


def cache(spark, rows):
    """rows: (id, report_month, total_revenue, mom_growth_pct)"""
    path = fresh("cache")
    month_end.store_report_cache(spark.createDataFrame(
        [(i, k, D(t), 1, D(t), "x", "y", None if g is None else D(g), OLD) for i, k, t, g in rows], REPORT_CACHE), path)
    return path


def test_cascade_stops_at_the_first_settled_month(spark):
    m = model(spark, [sale(1, "10.00", dt.date(2024, 1, 5)), sale(2, "20.00", dt.date(2024, 2, 5)),
                      sale(3, "30.00", dt.date(2024, 3, 5)), sale(4, "60.00", dt.date(2024, 5, 5))])
    # February's growth is out of date, March has no row, April is settled.
    path = cache(spark, [(1, "2024-01", "5.00", None), (2, "2024-02", "9.00", "80.00"), (3, "2024-04", "1.00", None),
                         (4, "2024-05", "1.00", "7.00")])
    out = {r.report_month: r for r in month_end.restate_cascade(m, path, "2024-01", "2024-05", NOW).collect()}
    assert [out[k].total_revenue for k in ("2024-01", "2024-02", "2024-03")] == [D("10.00"), D("20.00"), D("30.00")]
    assert (out["2024-03"].id, out["2024-03"].mom_growth_pct) == (5, D("50.00"))
    # An empty month's growth is NULL, as stored: the chain ends there and later rows stay.
    assert (out["2024-04"].generated_at, out["2024-05"].mom_growth_pct) == (OLD, D("7.00"))


def test_month_end_run_reports_and_closes_touched_months(spark):
    m = model(spark, [sale(1, "10.00", dt.date(2024, 9, 5)), sale(2, "10.00", dt.date(2024, 10, 5)),
                      sale(3, "40.00", dt.date(2024, 11, 5))])
    sales, quarantine = fresh("sales"), fresh("quarantine")
    m.sales.write.mode("overwrite").parquet(sales)
    path = cache(spark, [(1, "2024-09", "1.00", None), (2, "2024-10", "1.00", None), (3, "2024-11", "1.00", None)])
    batch = spark.createDataFrame(
        [(s, 1, o, 1, 1, 1, D(p), d, day, "north", status, NOW) for s, o, p, d, day, status in [
            (1, "ORD-9001", "10.00", D("0.00"), dt.date(2024, 10, 9), "Completed"),
            (2, "ORD-9002", "99.00", D("0.00"), dt.date(2024, 10, 9), "Pending"),
            (3, "ORD-9003", "5.00", None, dt.date(2024, 12, 9), "completed")]], ORDER_INTAKE)

    def run():
        stored = m.with_tables(sales=spark.read.parquet(sales))
        return sorted(tuple(r) for r in month_end.month_end_run(stored, batch, sales, path, quarantine, NOW).collect())

    assert run() == [("2024-10", 2, D("10.00"), D("20.00"), 2, D("100.00")), ("2024-12", 1, None, None, 1, None)]
    closed = {r.report_month: r for r in month_end.read_report_cache(spark, path).collect()}
    assert closed["2024-09"].generated_at == OLD  # neither touched nor after a touched month
    assert closed["2024-11"].mom_growth_pct == D("100.00")  # its base, October, changed
    assert set(closed) == {"2024-09", "2024-10", "2024-11", "2024-12"}  # January 2025 is not over
    assert run() == []


def test_repair_keeps_the_first_valid_row_and_loses_none(spark):
    m = model(spark, [sale(1, "10.00", dt.date(2024, 1, 5), "Mars"), sale(2, "10.00", dt.date(2024, 1, 5), " north"),
                      sale(3, "10.00", dt.date(2024, 1, 5)), sale(4, "5.00", dt.date(2024, 1, 5), "East", None),
                      sale(5, "5.00", dt.date(2024, 1, 5), product=99)])
    same = m.sales.withColumn("order_id", F.when(F.col("id") <= 3, "ORD-A").otherwise(F.col("order_id")))
    m = m.with_tables(sales=same)
    q = fresh("quarantine")
    out = repair.repair_sales_fact(m, fresh("repaired"), q)
    assert sorted((r.id, r.revenue, r.region, r.status) for r in out.collect()) == [
        (2, D("10.00"), "North", "Completed"), (4, D("5.00"), "East", None)]
    assert sorted((r.id, r.reason) for r in spark.read.parquet(q).collect()) == [
        (1, "invalid region"), (3, "repeated order_id"), (5, "unknown product")]
    again = repair.repair_sales_fact(m.with_tables(sales=out), fresh("repaired"), q)
    assert sorted(again.collect()) == sorted(out.collect()) and spark.read.parquet(q).count() == 0


@pytest.mark.parametrize("limit", [0, repair.BROADCAST_LIMIT])
def test_repair_with_many_or_few_repeated_order_numbers(spark, monkeypatch, limit):
    monkeypatch.setattr(repair, "BROADCAST_LIMIT", limit)
    m = model(spark, [sale(i, "10.00", dt.date(2024, 1, 5)) for i in range(1, 8)])
    number = F.when(F.col("id") <= 3, "ORD-A").when(F.col("id") > 5, F.lit(None)).otherwise(F.col("order_id"))
    sales = m.sales.withColumn("order_id", number)
    q = fresh("quarantine")
    # The rows with ids 1 and 4 are stored twice.
    out = repair.repair_sales_fact(m.with_tables(sales=sales.union(sales.filter("id IN (1, 4)"))), fresh("repaired"), q)
    assert sorted(r.id for r in out.collect()) == [1, 1, 4, 4, 5]
    assert sorted((r.id, r.reason) for r in spark.read.parquet(q).collect()) == [
        (2, "repeated order_id"), (3, "repeated order_id"), (6, "missing order_id"), (7, "missing order_id")]


def test_measures_by_category_and_day_and_salesperson(spark):
    m = model(spark, [sale(1, "10.00", dt.date(2023, 3, 31)), sale(2, "20.00", dt.date(2024, 2, 29)),
                      sale(3, "30.00", dt.date(2024, 3, 1)), sale(4, "10.00", dt.date(2024, 3, 1), product=2),
                      sale(5, "70.00", dt.date(2024, 3, 1), "South")])
    got = {(r.year_month, r.category): r for r in
           measures.measures_in_context(m, "category", "month", {"region": ["North"]}, "2024-03", "2024-03").collect()}
    soft, hard = got["2024-03", "Software"], got["2024-03", "Hardware"]
    assert len(got) == 2 and (soft.total_revenue, soft.total_orders, soft.avg_order_value) == (D("30.00"), 1, 30.0)
    assert (soft.revenue_prior_year, soft.yoy_growth, soft.revenue_prior_month, soft.mom_growth) == (
        D("10.00"), 2.0, D("20.00"), 0.5)
    assert (soft.revenue_ytd, soft.category_share, hard.category_share) == (D("50.00"), 0.75, 0.25)
    assert (hard.revenue_prior_year, hard.yoy_growth) == (None, None)
    days = measures.measures_in_context(m, "region", "day", {"region": ["South"]}, "2024-03", "2024-03")
    assert days.count() == 31
    first = days.filter("date = '2024-03-01'").first()
    assert (first.total_revenue, first.region_share) == (D("70.00"), 70 / 110)
    year = measures.total_revenue(m, ["salesperson"], "year", {"category": ["Hardware"]}).collect()
    assert [tuple(r) for r in year] == [("2024", "Ann Example", D("10.00"))]
