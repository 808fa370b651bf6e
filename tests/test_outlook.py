"""Forecasts, growth drivers and last prices on figures made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from builders import model
from revline.operators import outlook
from revline.sources.tables import load_model

CATALOGUE = [(1, "Widget", "Software"), (2, "Gadget", " hardware "), (3, "Care", "Services"), (4, "Case", "Nonsense")]


def day(month, d=5):
    """The given day of a month counted from January 2023."""
    return dt.date(2023 + month // 12, month % 12 + 1, d)


def sale(i, product, quantity, price, on, discount="0", status="Completed"):
    return (i, 1, product, quantity, price, discount, on, "North", status)


def forecasts(m):
    return {(r.category, r.report_month): r for r in outlook.revenue_forecast(m).collect()}


def seasonal_sales(levels, season, growth=1.0, skip=()):
    return [sale(100 * p + t, p, 1, f"{level * season[t % 12] * growth ** (t // 12):.2f}", day(t))
            for p, level in levels.items() for t in range(24) if t not in skip]


def test_a_repeated_year_is_forecast_again(spark):
    season = [80, 70, 110, 90, 100, 100, 95, 60, 100, 120, 160, 170]
    got = forecasts(model(spark, seasonal_sales({1: 5, 2: 1, 3: 0.3, 4: 9}, season), products=CATALOGUE))
    assert len(got) == 48 and {c for c, _ in got} == {"Software", "Hardware", "Services", "Accessories"}
    for (category, month), r in got.items():
        if category == "Accessories":
            assert (r.forecast_revenue, r.actual_revenue, r.last_year_revenue) == (0.0, None, None)
        else:
            assert r.forecast_revenue == pytest.approx(float(r.last_year_revenue), rel=0.001)
            assert (r.actual_revenue is None) == (month > "2024-12")


def test_forecasts_scale_with_revenue_and_follow_half_the_growth(spark):
    season = [100] * 12
    one, ten = (forecasts(model(spark, seasonal_sales({1: k, 2: 2 * k}, season, growth=1.21), products=CATALOGUE)) for k in (1, 10))
    for key, r in one.items():
        assert ten[key].forecast_revenue == pytest.approx(10 * r.forecast_revenue)
    assert one["Software", "2024-07"].forecast_revenue == pytest.approx(110, rel=0.001)


def test_an_empty_month_is_a_gap_and_later_sales_are_unknown(spark):
    rows = seasonal_sales({1: 1}, [100] * 12, skip=[7])
    got = forecasts(model(spark, rows, products=CATALOGUE))
    assert got["Software", "2024-08"].forecast_revenue == pytest.approx(100)
    changed = [r if r[6] < dt.date(2024, 7, 1) else (*r[:4], "9999.00", *r[5:]) for r in rows]
    again = forecasts(model(spark, changed, products=CATALOGUE))
    assert all(again[k].forecast_revenue == r.forecast_revenue for k, r in got.items() if k[1] < "2025")
    assert again["Software", "2025-01"].forecast_revenue != got["Software", "2025-01"].forecast_revenue


def test_no_sales_at_all(spark):
    m = model(spark, [sale(1, 1, 1, "5.00", day(0), status="Pending")], products=CATALOGUE)
    assert {r.forecast_revenue for r in outlook.revenue_forecast(m).collect()} == {0.0}
    assert outlook.last_price_charged(m).count() == 0
    assert {tuple(r)[1:] for r in outlook.growth_drivers(m).collect()} == {(D("0.00"), 0.0, 0.0, 0.0, 0.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_year(spark, scale):
    rows = outlook.revenue_forecast(load_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))).collect()
    known = [[float(v or 0) for v in (r.forecast_revenue, r.last_year_revenue, r.actual_revenue)] for r in rows if r.report_month < "2025"]
    assert len(known) == 24
    assert sum(abs(f - a) for f, _, a in known) < 0.9 * sum(abs(y - a) for _, y, a in known)


def test_drivers_by_hand(spark):
    m = model(spark, [
        sale(1, 1, 10, "2.00", day(0)), sale(2, 2, 10, "6.00", day(0)), sale(3, 3, 1, "7.00", day(0)),
        sale(4, 1, 30, "3.00", day(1)), sale(5, 2, 10, "6.00", day(1)), sale(6, 9, 2, "4.00", day(1)),
        sale(7, 1, 5, "1.00", day(1), discount=None)])
    got = {r.report_month: tuple(r)[1:] for r in outlook.growth_drivers(m, "2023-02", "2023-04").collect()}
    # 20 units for 80 before, 40 now: +80. At old prices the new mix brings 120, not 160: -40. Product 1 got dearer: +30. Product 3 went, 9 came: +1.
    assert got["2023-02"] == (D("71.00"), 80.0, 30.0, -40.0, 1.0)
    assert got["2023-03"] == (D("-158.00"), 0.0, 0.0, 0.0, -158.0) and got["2023-04"] == (D("0.00"), 0.0, 0.0, 0.0, 0.0)


def test_drivers_add_up(spark):
    rows = outlook.growth_drivers(load_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))).collect()
    assert len(rows) == 23
    for r in rows:
        assert sum(tuple(r)[2:]) == pytest.approx(float(r.revenue_change), abs=0.005)


def test_last_price_by_a_plain_loop(spark):
    rows = [sale(i, i % 3, 1, f"{(i * 7919) % 50}.50" if i % 11 else "0.00", day(0, 1 + (i * 31) % 28), status=["Completed", "Pending"][i % 5 == 0])
            for i in range(200)]
    m = model(spark, rows)
    done = [r for r in rows if r[8] == "Completed"]
    got = {r.id: (r.last_sale_date, r.last_price) for r in outlook.last_price_charged(m).collect()}
    for r in done:
        before = max(((o[6], o[0], D(o[4])) for o in done if o[2] == r[2] and o[6] < r[6]), default=(None, None, None))
        assert got[r[0]] == (before[0], before[2])
    assert len(got) == len(done)
    late = outlook.last_price_charged(m, lo=dt.date(2023, 1, 20)).collect()
    assert {r.id: (r.last_sale_date, r.last_price) for r in late} == {r[0]: got[r[0]] for r in done if r[6] >= dt.date(2023, 1, 20)}


def test_prices_are_looked_back_for_among_days(spark):
    """The window runs over days already reduced, so a best-seller's sales never meet in one task."""
    m = load_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = outlook.last_price_charged(m)._jdf.queryExecution().optimizedPlan().toString()
    window = plan.index("Window [")
    assert "Aggregate [product_id" in plan[window:] and plan.count("Window [") == 1


def test_late_revenue_by_hand(spark):
    def stored(i, price, month, created):
        return (*sale(i, 1, 1, price, day(month)), created)

    m = model(spark, [
        stored(1, "100.00", 0, dt.datetime(2023, 1, 9)), stored(2, "50.00", 0, dt.datetime(2023, 2, 9)), stored(3, "30.00", 0, dt.datetime(2023, 3, 9)),
        stored(4, "200.00", 1, dt.datetime(2023, 2, 9)), stored(5, "40.00", 1, dt.datetime(2023, 3, 9)), stored(6, "10.00", 2, None),
        stored(7, "5.00", 2, dt.datetime(2023, 4, 1))])
    got = {r.report_month: tuple(r)[1:] for r in outlook.late_revenue_estimate(m, dt.datetime(2023, 4, 1), "2023-01", "2023-03").collect()}
    # After one month revenue had grown from 300 to 390, after another from 150 to 180.
    assert got["2023-01"] == (D("180.00"), 180.0, D("180.00"))
    assert got["2023-02"] == (D("240.00"), pytest.approx(288.0), D("240.00"))
    assert got["2023-03"] == (D("10.00"), pytest.approx(10 * 1.3 * 1.2), D("15.00"))
