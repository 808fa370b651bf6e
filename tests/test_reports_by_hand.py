"""Reports on nine made-up orders, each against rows worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from builders import model
from revline.operators import  quality
from revline.plans import views

d = dt.date
ANN, BO, CY = "Ann Example", "Bo Example", "Cy Example"


@pytest.fixture(scope="module")
def m(spark):
    # Revenues: 100, 90, 200, unknown, 30, 999 (not completed), 70, 200, and 5 by an unknown salesperson.
    return model(spark, [
        (1, 1, 1, 1, "100.00", "0", d(2023, 11, 30), "North", "Completed"),
        (2, 2, 2, 2, "50.00", "10", d(2023, 12, 31), "South", "Completed"),
        (3, 1, 1, 1, "200.00", "0", d(2024, 1, 1), "North", "Completed"),
        (4, 2, 1, 1, "40.00", None, d(2024, 1, 31), "South", "Completed"),
        (5, 2, 2, 3, "20.00", "50", d(2024, 2, 29), " south ", "completed"),
        (6, 1, 2, 1, "999.00", "0", d(2024, 2, 29), "North", "Pending"),
        (7, 3, 1, 1, "70.00", "0", d(2024, 4, 1), "East", "Completed"),
        (8, 1, 2, 1, "200.00", "0", d(2024, 4, 1), "North", "Completed"),
        (9, 9, 1, 1, "5.00", "0", d(2024, 4, 2), "West", "Completed")])


def in_order(rows):
    """The rows as sorted tuples, with every number as a float."""
    plain = [tuple(float(v) if isinstance(v, (D, int)) else v for v in r) for r in rows]
    return sorted(plain, key=lambda r: [(v is None, str(v)) for v in r])


def table(df, *columns):
    return in_order(df.select(*columns).collect())


def test_audit_names_every_broken_rule(spark):
    dirty = model(spark, [
        (1, 1, 1, 1, "100.00", "0", d(2023, 11, 30), "North", "Completed"),
        (2, 9, 8, 0, "50.00", "101", d(2023, 12, 31), "Mars", "Done"),
        (3, 2, 1, 1, "1.00", "0", d(2024, 1, 1), None, None),
        (4, 2, 1, 1, "40.00", None, d(2024, 1, 31), " south ", "completed")],
        people=[(1, ANN, "North"), (2, BO, "Mars", " P1@EXAMPLE.test"), (3, "C" * 101, None, None)],
        products=[(1, "Widget", "Software"), (2, "Gadget", "Toys"), (3, "W" * 151, None)])
    assert sorted(map(tuple, quality.data_quality_audit(dirty).collect())) == [
        ("products", 2, "category", "enum"), ("products", 3, "category", "not_null"), ("products", 3, "product_name", "length"),
        ("sales_orders", 2, "product_id", "foreign_key"), ("sales_orders", 2, "region", "enum"),
        ("sales_orders", 2, "salesperson_id", "foreign_key"), ("sales_orders", 2, "status", "enum"),
        ("sales_orders", 3, "region", "enum"), ("sales_orders", 3, "region", "not_null"),
        ("salespersons", 1, "email", "unique"), ("salespersons", 2, "email", "unique"), ("salespersons", 2, "region", "enum"),
        ("salespersons", 3, "email", "not_null"), ("salespersons", 3, "name", "length"), ("salespersons", 3, "region", "not_null")]


def test_views_answer_sql(m, spark):
    board = views.register_views(m, d(2024, 4, 15))
    assert table(board, "salesperson", "total_revenue") == [(ANN, 400), (BO, 30), (CY, 70)]
    pending = spark.sql("SELECT salesperson, category, revenue, month_label FROM v_sales_detail WHERE status = 'Pending'")
    assert [tuple(r) for r in pending.collect()] == [(ANN, "Hardware", D("999.00"), "Feb 2024")]
    assert spark.sql("SELECT max(ytd_revenue) FROM v_monthly_kpi").first()[0] == 500
