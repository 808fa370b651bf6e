"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows, late rows update months."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal as D

from builders import model, sales_rows
from revline.operators.ingest import load_order_batch
from revline.schemas import ORDER_INTAKE
from revline.sources.tables import table_scan
from revline.streaming.intake import OUTPUT_COLUMNS, stream_order_intake
from revline.streaming.live import live_month_revenue

NOW = dt.datetime(2025, 1, 2)


def drop_file(spark, df, folder, i):
    """Adds one Parquet file to a watched folder, with a modification time that orders it."""
    tmp = tempfile.mkdtemp(prefix="revline-drop-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"part-{i:04d}.parquet")
    os.rename(os.path.join(tmp, name), target)
    stamp = time.time() - 1000 + i
    os.utime(target, (stamp, stamp))


def intake_rows(spark, batch, rows, region="North"):
    return spark.createDataFrame(
        [(s, batch, o, 1, 1, 1, D("10.00"), D("0.00"), dt.date(2024, 12, 1), region, None, NOW) for s, o in rows],
        ORDER_INTAKE)


def stream_folders(spark):
    """A model whose sales table is stored, and the folders of one stream."""
    m = model(spark, [(1, 1, 1, 1, "10.00", "0", dt.date(2024, 1, 5), "North", "Completed")])
    root = tempfile.mkdtemp(prefix="revline-stream-")
    folders = [os.path.join(root, p) for p in ("src", "sales", "added", "quarantine", "ck")]
    m.sales.write.parquet(folders[1])
    return m, folders


def test_intake_stream_restarts_without_loss_or_repeats(spark):
    m, (src, sales, added, q, ck) = stream_folders(spark)
    drop_file(spark, intake_rows(spark, 1, [(1, "ORD-0001"), (2, "ORD-0100"), (3, "ORD-0101")]), src, 1)
    drop_file(spark, intake_rows(spark, 2, [(4, "ORD-0100"), (5, "ORD-0102")]), src, 2)
    first = stream_order_intake(m, src, sales, added, q, ck, files_per_batch=1)
    assert sorted(r.order_id for r in first.collect()) == ["ORD-0100", "ORD-0101", "ORD-0102"]
    drop_file(spark, intake_rows(spark, 3, [(6, "ORD-0102"), (7, "ORD-0103")]), src, 3)
    second = stream_order_intake(m, src, sales, added, q, ck, files_per_batch=1)
    got = {r.order_id: r.id for r in second.collect()}
    assert set(got) == {"ORD-0100", "ORD-0101", "ORD-0102", "ORD-0103"}
    stored = table_scan(spark, sales, "sales_orders")  # the declared schema holds
    assert {r.order_id: r.id for r in stored.collect()} == got | {"ORD-0001": 1}
    # A batch load afterwards sees the streamed orders and continues after their ids.
    batch = intake_rows(spark, 4, [(8, "ORD-0103"), (9, "ORD-0104")])
    load = load_order_batch(m.with_tables(sales=stored), batch, sales, q + "-batch", NOW)
    assert [(r.order_id, r.id) for r in load.added.collect()] == [("ORD-0104", max(got.values()) + 1)]


def test_replayed_micro_batch_appends_only_what_is_missing(spark):
    m, (src, sales, added, q, ck) = stream_folders(spark)
    drop_file(spark, intake_rows(spark, 1, [(1, "ORD-0100"), (2, "ORD-0101")]), src, 1)
    stream_order_intake(m, src, sales, added, q, ck)
    # As if the run had stopped with one of the two orders stored and the micro-batch uncommitted.
    half = sales + "-half"
    spark.read.parquet(sales).filter("order_id <> 'ORD-0101'").write.parquet(half)
    commits = os.path.join(ck, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    for _ in range(2):
        again = stream_order_intake(m, src, half, added, q, ck)
        assert sorted((r.order_id, r.id) for r in again.collect()) == [("ORD-0100", 2), ("ORD-0101", 3)]
        assert sorted(r.id for r in spark.read.parquet(half).collect()) == [1, 2, 3]


def test_stream_of_invalid_orders_adds_nothing(spark):
    m, (src, sales, added, q, ck) = stream_folders(spark)
    drop_file(spark, intake_rows(spark, 1, [(1, "ORD-0100")], region="Mars"), src, 1)
    out = stream_order_intake(m, src, sales, added, q, ck)
    assert out.columns == OUTPUT_COLUMNS and out.count() == 0
    assert spark.read.parquet(q).first().reason == "invalid region" and spark.read.parquet(sales).count() == 1


def test_live_month_revenue_counts_late_rows_once(spark):
    root = tempfile.mkdtemp(prefix="revline-live-")
    src, sink, ck = (os.path.join(root, p) for p in ("src", "sink", "ck"))
    early = sales_rows(spark, [(1, 1, 1, 1, "10.00", "0", dt.date(2024, 1, 5), "North", "Completed"),
                               (2, 1, 1, 1, "10.00", None, dt.date(2024, 2, 5), "North", "Completed")])
    late = sales_rows(spark, [(3, 1, 1, 2, "10.00", "0", dt.date(2024, 1, 20), "North", " completed")])
    drop_file(spark, early, src, 1)
    a = {r.report_month: tuple(r)[1:] for r in live_month_revenue(spark, src, sink, ck).collect()}
    assert a == {"2024-01": (D("10.00"), 1, 0), "2024-02": (None, 1, 1)}
    drop_file(spark, late, src, 2)
    b = {r.report_month: tuple(r)[1:] for r in live_month_revenue(spark, src, sink, ck).collect()}
    assert b == {"2024-01": (D("30.00"), 2, 0), "2024-02": (None, 1, 1)}
