"""Semantics on small hand-built rows: rounding, empty periods, ties, namesakes, statuses, labels."""

import datetime as dt
from decimal import Decimal as D

from builders import model
from revline.operators import measures, monthly, quality, reports

d = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_null_revenue_counts_as_order_but_not_in_sql_average(spark):
    m = model(spark, [(1, 1, 1, 1, "100.00", "0", d(2024, 3, 1), "North", "Completed"),
                      (2, 1, 1, 1, "100.00", None, d(2024, 3, 2), "North", "Completed")])
    t = monthly.month_totals(m, "2024-03", "2024-03").first()
    assert (t.total_orders, t.avg_order_value) == (2, D("100.00"))
    aov = measures.avg_order_value(m, 2024).first()
    assert aov.avg_order_value == 50.0


def test_status_labels_are_trimmed_and_case_blind(spark):
    m = model(spark, [(1, 1, 1, 1, "10.00", "0", d(2024, 3, 1), "North", " completed "),
                      (2, 1, 1, 1, "10.00", "0", d(2024, 3, 1), "north", "COMPLETED"),
                      (3, 1, 1, 1, "10.00", "0", d(2024, 3, 1), "North", "Done"),
                      (4, 1, 1, 1, "10.00", "0", d(2024, 3, 1), "North", None)])
    assert monthly.month_totals(m, "2024-03", "2024-03").first().total_orders == 2
    assert rows(measures.total_orders(m), "region", "total_orders") == [("North", 2)]


def test_winner_counts_every_status(spark):
    m = model(spark, [(1, 1, 1, 1, "1000.00", "0", d(2024, 3, 1), "North", "Cancelled"),
                      (2, 2, 1, 1, "10.00", "0", d(2024, 3, 1), "North", "Completed")])
    r = monthly.monthly_report(m, "2024-03", "2024-03").first()
    assert (r.total_revenue, r.top_salesperson) == (D("10.00"), "Ann Example")
    c = monthly.month_top_salesperson(m, "2024-03", "2024-03", completed_only=True).first()
    assert c.top_salesperson == "Bo Example"


def test_previous_month_step_versus_calendar(spark):
    m = model(spark, [(1, 1, 1, 1, "100.00", "0", d(2024, 1, 5), "North", "Completed"),
                      (2, 1, 1, 1, "150.00", "0", d(2024, 3, 5), "North", "Completed")])
    step = dict(rows(monthly.mom_growth(m), "report_month", "mom_growth_pct"))
    assert step == {"2024-01": None, "2024-03": D("50.00")}
    cal = dict(rows(monthly.month_calendar_growth(m, "2024-01", "2024-03"), "report_month", "mom_growth_pct"))
    assert cal == {"2024-01": None, "2024-02": None, "2024-03": None}
    ratio = dict(rows(measures.mom_growth_ratio(m, "2024-01", "2024-03"), "year_month", "mom_growth"))
    assert ratio == {"2024-01": None, "2024-02": -1.0, "2024-03": None}
    labels = dict(rows(measures.mom_trend_label(m, "2024-01", "2024-03"), "year_month", "label"))
    assert labels == {"2024-01": "→ Flat", "2024-02": "▼ 100.0%", "2024-03": "→ Flat"}


def test_empty_month_in_monthly_report(spark):
    m = model(spark, [(1, 1, 1, 1, "100.00", "0", d(2024, 1, 5), "North", "Completed")])
    feb = [r for r in monthly.monthly_report(m, "2024-01", "2024-02").collect() if r.report_month == "2024-02"][0]
    assert (feb.total_revenue, feb.total_orders, feb.mom_growth_pct) == (None, 0, None)


def test_large_growth_fits(spark):
    m = model(spark, [(1, 1, 1, 1, "1.00", "0", d(2024, 1, 5), "North", "Completed"),
                      (2, 1, 1, 1, "200.00", "0", d(2024, 2, 5), "North", "Completed")])
    g = dict(rows(monthly.month_calendar_growth(m, "2024-01", "2024-02"), "report_month", "mom_growth_pct"))
    assert g["2024-02"] == D("19900.00")


def test_current_year_only_gives_zero_or_null_prior(spark):
    m = model(spark, [(1, 1, 1, 1, "10.00", "0", d(2024, 1, 5), "North", "Completed")])
    k = monthly.kpi_summary(m, 2024).first()
    assert (k.revenue_2023, k.orders_2023, k.yoy_growth_pct) == (D("0.00"), 0, None)
    f = monthly.executive_feed(m, d(2024, 12, 15)).first()
    assert f.last_year_revenue is None


def test_region_share_ignores_region_slicer(spark):
    m = model(spark, [(1, 1, 1, 1, "75.00", "0", d(2024, 1, 5), "North", "Completed"),
                      (2, 1, 1, 1, "25.00", "0", d(2024, 1, 5), "South", "Completed")])
    share = rows(measures.region_revenue_share(m, 2024, ("South",)), "region", "revenue", "share")
    assert share == [("South", D("25.00"), 0.25)]
    assert rows(measures.region_dense_rank(m, 2024, ("South",)), "region", "dense_rank") == [("South", 1)]


def test_labels_for_growth(spark):
    m = model(spark, [(1, 1, 1, 1, "100.00", "0", d(2023, 1, 5), "North", "Completed"),
                      (2, 1, 1, 1, "112.34", "0", d(2024, 1, 5), "North", "Completed"),
                      (3, 1, 1, 1, "100.00", "0", d(2023, 2, 5), "North", "Completed"),
                      (4, 1, 1, 1, "100.00", "0", d(2023, 3, 5), "North", "Completed"),
                      (5, 1, 1, 1, "100.00", "0", d(2024, 3, 5), "North", "Completed")])
    lab = dict(rows(measures.yoy_growth_label(m, 2024), "year_month", "label"))
    assert (lab["2024-01"], lab["2024-02"], lab["2024-03"], lab["2024-04"]) == ("+12.34%", "-100.00%", "0.00%", "N/A")


def test_tree_levels_add_up(spark):
    m = model(spark, [(1, 1, 1, 1, "10.00", "0", d(2024, 1, 5), "North", "Completed"),
                      (2, 1, 2, 1, "5.00", "0", d(2024, 1, 5), "North", "Completed")])
    t = {(r.level, r.category, r.product_name): r.revenue for r in reports.category_product_tree(m).collect()}
    assert t[(2, None, None)] == D("15.00") and t[(1, "Software", None)] == D("10.00")


def test_unique_check_flags_every_row_of_a_repeated_key(spark, monkeypatch):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A"), (4, None), (5, None), (6, "a"), (7, "A")],
                               "id long, order_id string")
    want = [(1,), (3,), (7,)]
    assert sorted(rows(quality.check_unique(df, "t", "order_id"), "row_id")) == want
    # Above the broadcast bound the duplicated keys are matched by a shuffle join instead.
    monkeypatch.setattr(quality, "BROADCAST_LIMIT", 0)
    assert sorted(rows(quality.check_unique(df, "t", "order_id"), "row_id")) == want


def test_kpi_comparison_month_previous_month_and_year(spark):
    m = model(spark, [(1, 1, 1, 1, "100.00", "0", d(2024, 12, 5), "North", "Completed"),
                      (2, 2, 2, 1, "50.00", "0", d(2024, 12, 20), "South", "Completed"),
                      (3, 2, 1, 1, "60.00", "0", d(2024, 11, 10), "South", "Completed"),
                      (4, 1, 2, 1, "1000.00", "0", d(2024, 12, 7), "North", "Pending"),
                      (5, 9, 1, 1, "500.00", "0", d(2024, 12, 9), "East", "Completed"),
                      (6, 1, 1, 1, "40.00", "0", d(2024, 3, 1), "North", "Completed"),
                      (7, 2, 2, 1, "70.00", "0", d(2023, 12, 1), "South", "Completed")])
    got = rows(reports.kpi_comparison(m, "2024-12"), "metric", "current_month", "previous_month", "mom_change",
               "ytd_total")
    # The unknown salesperson's order counts in the totals but cannot lead.
    assert got == [("Total Revenue", "$650", "$60", "+983.33%", "$750"),
                   ("Total Orders", "3", "1", "+200.00%", "5"),
                   ("Avg Order Value", "$217", "$60", "+261.11%", "$150"),
                   ("Top Salesperson", "Ann Example", "Bo Example", "—", "Ann Example"),
                   ("Top Product", "Widget", "Widget", "—", "Widget")]
