"""Loading: defaults, ids, insert-ignore rules, stored-key probe, reruns, quarantine, CSV round trip, upserts."""

import csv
import datetime as dt
import tempfile
import time
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from builders import model, people_rows, sales_rows
from revline.operators import ingest, month_end
from revline.schemas import ORDER_INTAKE
from revline.sources.files import csv_scan
from revline.sources.tables import SchemaMismatch, table_scan

NOW = dt.datetime(2025, 1, 1)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"revline-{name}-")


def intake(spark, rows):
    """rows: (seq, order_id, salesperson_id, product_id, quantity, region, status)"""
    full = [(r[0], 1, r[1], r[2], r[3], r[4], D("10.00"), D("0.00"), dt.date(2024, 12, 1), r[5], r[6], NOW)
            for r in rows]
    return spark.createDataFrame(full, ORDER_INTAKE)


def test_apply_defaults_fills_only_omitted_columns(spark):
    df = intake(spark, [(1, "A", 1, 1, None, "North", None)]).drop("discount_pct", "status")
    r = ingest.apply_defaults(df, "sales_orders", NOW).first()
    assert (r.quantity, r.discount_pct, r.status, r.created_at) == (None, D("0.00"), "Completed", NOW)


def test_every_broken_rule_is_named_in_order(spark):
    m = model(spark, [])
    batch = intake(spark, [(1, None, None, 99, None, None, " "), (2, "X" * 21, 1, 1, 1, " north ", None), (3, "A", 1, None, 0, "East", "PENDING")])
    got = {r.seq: r.reasons for r in ingest.validate_intake(m, batch).collect()}
    assert got == {1: ["missing order_id", "missing quantity", "invalid region", "invalid status", "unknown salesperson", "unknown product"],
                   2: ["order_id too long"], 3: ["unknown product"]}
    assert ingest.validate_intake(m, batch).filter("size(reasons) = 0").count() == 0


def test_load_is_insert_ignore_and_idempotent(spark):
    m = model(spark, [(1, 1, 1, 1, "10.00", "0", dt.date(2024, 1, 5), "North", "Completed")])
    path, quarantine = fresh("sales"), fresh("quarantine")
    m.sales.write.mode("overwrite").parquet(path)
    batch = intake(spark, [(1, "ORD-0001", 1, 1, 1, "North", None),   # already stored
                           (2, "ORD-0500", 1, 1, 2, " south", "completed"),
                           (3, "ORD-0500", 1, 1, 9, "South", None),  # resend: the first arrival wins
                           (4, "ORD-0400", 99, 1, 1, "North", None),  # unknown salesperson
                           (5, "ORD-0300", 1, 1, 1, "Mars", None),
                           (6, "ORD-0200", 1, 1, 1, "East", "Pending")])
    stored = m.with_tables(sales=spark.read.parquet(path))
    res = ingest.load_order_batch(stored, batch, path, quarantine, NOW)
    got = sorted((r.order_id, r.id, r.quantity, r.region, r.status) for r in res.added.collect())
    assert got == [("ORD-0200", 2, 1, "East", "Pending"), ("ORD-0500", 3, 2, "South", "Completed")]
    assert res.quarantined_count == 2
    again = ingest.load_order_batch(m.with_tables(sales=spark.read.parquet(path)), batch, path, quarantine, NOW)
    assert again.added_count == 0
    assert spark.read.parquet(path).count() == 3
    assert spark.read.parquet(quarantine).count() == 2  # a rerun quarantines nothing twice
    reasons = {r.order_id: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons["ORD-0400"] == "unknown salesperson" and reasons["ORD-0300"] == "invalid region"


def test_assign_ids_in_code_point_order(spark):
    existing = spark.createDataFrame([(7, "b")], "id long, order_id string")
    batch = spark.createDataFrame([("b",), ("a",), ("B",), (None,), ("a",)], "order_id string")
    assert sorted(tuple(r) for r in ingest.assign_ids(batch, existing).collect()) == [("B", 8), ("a", 9)]


def test_table_scan_refuses_a_changed_schema(spark):
    path = fresh("scan")
    spark.createDataFrame([(1, "x")], "id int, order_id string").write.mode("overwrite").parquet(path)
    try:
        table_scan(spark, path, "sales_orders")
    except SchemaMismatch:
        return
    raise AssertionError("a differing schema must be refused")


def test_table_scan_refuses_one_differing_file(spark):
    path = fresh("scan-files")
    rows = people_rows(spark, [(1, "Ann Example", "North")])
    rows.write.mode("overwrite").parquet(path)
    assert table_scan(spark, path, "salespersons").count() == 1
    rows.withColumn("id", F.col("id").cast("int")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        table_scan(spark, path, "salespersons")


@pytest.mark.parametrize("change", [
    lambda rows: rows.withColumn("unit_price", F.col("unit_price").cast("decimal(8,2)")), lambda rows: rows.drop("status"),
    lambda rows: rows.drop("created_at"), lambda rows: rows.withColumn("extra", F.lit(1))])
@pytest.mark.parametrize("first", [True, False])
def test_table_scan_refuses_what_merging_would_hide(spark, change, first):
    path = fresh("scan-merged")
    rows = sales_rows(spark, [(1, 1, 1, 1, "10.00", "0", dt.date(2024, 1, 5), "North", "Completed")])
    for df in (change(rows), rows) if first else (rows, change(rows)):
        df.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        table_scan(spark, path, "sales_orders")


@pytest.mark.parametrize("table, header, rows", [
    # Made-up people and products for the test, with spaces, commas, quotes and accents.
    ("salespersons", "id,name,email,region,hire_date,is_active", [
        (1, '  Zoë, "Z" Example ', None, "North", dt.date(2024, 1, 2), True), (2, 'Ann ""Q""', "a@example.com", " s", None, None)]),
    ("products", "id,product_name,category,unit_price,is_active", [
        (1, 'Desk, 24" "Pro"', "Hardware", D("2400.00"), False), (2, "Plain", None, D("129.99"), True), (3, "Ü ", "x", D("-1.00"), None)]),
])
def test_csv_files_of_other_writers(spark, tmp_path, table, header, rows):
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(header.split(","))
        writer.writerows([[int(v) if isinstance(v, bool) else v for v in r] for r in rows])
    assert sorted(tuple(r) for r in csv_scan(spark, str(tmp_path), table).collect()) == rows


def test_default_instant_does_not_depend_on_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = ingest.apply_defaults(spark.range(1), "products", dt.datetime(2025, 1, 1)).select(
            F.unix_timestamp("created_at")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert row[0] == 1735689600


def test_close_month_upserts_one_month_and_reruns_the_same(spark):
    m = model(spark, [(1, 1, 1, 1, "10.00", "0", dt.date(2024, 10, 5), "North", "Completed"),
                      (2, 1, 1, 2, "10.00", "0", dt.date(2024, 11, 5), "North", "Completed")])
    path = fresh("cache")
    old = spark.createDataFrame(
        [(5, "2024-10", D("1.00"), 1, D("1.00"), "x", "y", None, dt.datetime(2024, 11, 1)),
         (6, "2024-11", D("2.00"), 1, D("2.00"), "x", "y", None, dt.datetime(2024, 12, 1))],
        month_end.REPORT_CACHE)
    month_end.store_report_cache(old, path)
    later = dt.datetime(2025, 1, 2)
    first = {r.report_month: r for r in month_end.close_month_report(m, path, dt.date(2024, 12, 1), later).collect()}
    assert first["2024-10"].total_revenue == D("1.00")
    nov = first["2024-11"]
    assert (nov.id, nov.total_revenue, nov.mom_growth_pct, nov.generated_at) == (6, D("20.00"), D("100.00"), later)
    second = {r.report_month: tuple(r)[:-1] for r in month_end.close_month_report(m, path, dt.date(2024, 12, 1), NOW).collect()}
    assert second == {k: tuple(v)[:-1] for k, v in first.items()}
    dec = month_end.close_month_report(m, path, dt.date(2025, 1, 1), NOW).filter("report_month = '2024-12'").first()
    assert (dec.id, dec.total_orders) == (7, 0)


def test_restate_recomputes_late_months_and_the_next(spark):
    m = model(spark, [(1, 1, 1, 1, "10.00", "0", dt.date(2024, 1, 5), "North", "Completed", dt.datetime(2024, 1, 6)),
                      (2, 1, 1, 1, "30.00", "0", dt.date(2024, 2, 5), "North", "Completed", dt.datetime(2024, 2, 6)),
                      (3, 1, 1, 1, "50.00", "0", dt.date(2024, 3, 5), "North", "Completed", dt.datetime(2024, 5, 9))])
    path = fresh("cache")
    stale = dt.datetime(2024, 4, 1)
    old = spark.createDataFrame(
        [(1, "2024-01", D("10.00"), 1, D("10.00"), "Ann Example", "Widget", None, dt.datetime(2024, 2, 1)),
         (2, "2024-02", D("99.00"), 1, D("99.00"), "Ann Example", "Widget", None, dt.datetime(2024, 3, 1)),
         (3, "2024-03", D("0.00"), 0, None, None, None, None, stale),
         (4, "2024-04", None, 0, None, None, None, None, dt.datetime(2024, 5, 1))],
        month_end.REPORT_CACHE)
    month_end.store_report_cache(old, path)
    out = {r.report_month: r for r in month_end.restate_late_months(m, path, NOW, "2024-01", "2024-04").collect()}
    assert out["2024-02"].total_revenue == D("99.00")  # not stale: kept as stored
    assert (out["2024-03"].id, out["2024-03"].total_revenue, out["2024-03"].generated_at) == (3, D("50.00"), NOW)
    assert out["2024-04"].generated_at == NOW  # the month after a restated one
    assert out["2024-01"].generated_at == dt.datetime(2024, 2, 1)


def test_unseen_keeps_rows_whose_key_is_not_stored(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "A-1"), (2, "B-2"), (3, "B-2"), (4, None), (5, "C-3"), (6, "b-2")],
                                 "seq long, order_id string")
    known = spark.createDataFrame([("B-2",), ("X-9",), (None,), ("B-2",)], "order_id string")
    want = [(1, "A-1"), (4, None), (5, "C-3"), (6, "b-2")]

    def got(df):
        return sorted((r.seq, r.order_id) for r in df.collect())

    assert got(ingest.unseen(rows, known)) == want
    # Keys taken from a wider plan give the same rows.
    wider = rows.unionByName(spark.createDataFrame([(9, "X-9")], "seq long, order_id string"))
    assert got(ingest.unseen(rows, known, keys_from=wider)) == want
    # Past the size check the same result comes from shuffle joins.
    monkeypatch.setattr(ingest, "sized_broadcast", lambda df: df)
    assert got(ingest.unseen(rows, known)) == want


def test_stored_rows_of_a_large_batch_are_found_like_those_of_a_small_one(spark, monkeypatch):
    stored = spark.createDataFrame([(i, None if i % 50 == 0 else f"ORD-{i % 300}") for i in range(400)], "id long, order_id string")
    batch = spark.createDataFrame([(f"ORD-{i}",) for i in range(0, 600, 3)] * 2 + [(None,)], "order_id string")
    want = [i for i in range(400) if i % 50 and i % 300 % 3 == 0]

    def got():
        return sorted(r.id for r in ingest.in_batch(stored, batch).collect())

    assert got() == want
    monkeypatch.setattr(ingest, "BROADCAST_LIMIT", 0)
    assert got() == want
    monkeypatch.setattr(ingest, "FILTER_BITS", 128)  # nearly every bit is set, so the filter alone decides nothing
    assert got() == want
