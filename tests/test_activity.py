"""Runs of rising months, active sellers and summaries from stored totals, on figures made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from builders import model
from revline.compare import diff_rows
from revline.operators import activity, rolling
from revline.operators.base import sales_with_revenue
from revline.operators.ingest import added_rows
from revline.operators.monthly import monthly_report
from revline.schemas import SALES_ORDERS
from revline.session import work_dir
from revline.sources.tables import load_model


def sale(i, seller, month, price, product=1, status="Completed", discount="0"):
    return (i, seller, product, 1, price, discount, dt.date(2023, month, 3), "North", status)


def test_streaks_by_hand(spark):
    figures = {1: [5, 6, 7, 7, 8, 9, 3], 2: [5, 0, 1, 2, None, 4, 5], 3: [9, 8, 7], 4: [None, None, None, None, None, None, 1]}
    rows = [sale(10 * s + k, s, k + 1, f"{v}.00") for s, months in figures.items() for k, v in enumerate(months) if v is not None]
    rows += [sale(90, 3, 5, "99.00", status="Pending"), sale(91, 5, 2, "9.00", discount=None)]
    got = {r[0]: tuple(r)[1:] for r in activity.seller_streaks(model(spark, rows), "2023-01", "2023-07").collect()}
    assert got == {
        1: (2, "2023-05", "2023-06", D("2.00"), 0),  # as long as the run from February, but later
        2: (2, "2023-06", "2023-07", D("5.00"), 2),  # May has no sales and ends the run before
        3: (0, None, None, D("0.00"), 0), 4: (1, "2023-07", "2023-07", D("1.00"), 1), 5: (0, None, None, D("0.00"), 0)}


def test_activity_counts_everyone_once_and_months_are_replaced(spark):
    rows = [sale(1, 1, 1, "1.00"), sale(2, 1, 2, "1.00", 40_000), sale(3, 2, 2, "1.00", 2), sale(4, 1, 4, "1.00"), sale(5, 3, 3, "1.00", status="Cancelled")]
    path = work_dir(spark, "activity")
    activity.store_activity(model(spark, rows), path, "2023-01", "2023-04")
    late = model(spark, [*rows, sale(6, 3, 4, "1.00", 3)])
    activity.store_activity(late, path, "2023-04", "2023-04")
    got = {(r[0][-1], r[1]): (r[2], r[3]) for r in activity.active_by_period(late, path, "2023-01", "2023-04", (1, 3)).collect()}
    assert got == {("1", 1): (1, 1), ("2", 1): (2, 2), ("3", 1): (0, 0), ("4", 1): (2, 2), ("3", 3): (2, 3), ("4", 3): (3, 4)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_totals_equal_a_rebuild_after_several_loads(spark, scale):
    m = load_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    path = work_dir(spark, "month-totals")
    sales = sales_with_revenue(m, completed_only=False)
    for part in (0, 1, 2, 1):  # one load is repeated
        rolling.store_load(sales.filter(f"pmod(id, 3) = {part}"), path, f"load {part}")
    got, want = rolling.current_report(m, path).collect(), monthly_report(m).collect()
    assert len(want) == 24 and diff_rows([tuple(r) for r in got], [tuple(r) for r in want])[0] == 0


def test_waiting_orders_are_counted_as_if_loaded(spark):
    m = load_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    added = added_rows(m, m.order_intake)[0].selectExpr(*(c if c != "created_at" else "timestamp'2025-01-01' AS created_at" for c in SALES_ORDERS.fieldNames()))
    loaded = m.with_tables(sales=m.sales.select(*SALES_ORDERS.fieldNames()).unionByName(added))
    got, want = rolling.report_with_waiting_orders(m, work_dir(spark, "month-totals")).collect(), monthly_report(loaded).collect()
    assert added.count() and diff_rows([tuple(r) for r in got], [tuple(r) for r in want])[0] == 0
