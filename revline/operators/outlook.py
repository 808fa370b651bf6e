"""What revenue to expect, what moved it, and what was charged before.

The forecast and the growth drivers reduce the fact to one row per month and category or product first;
the last price charged reduces it to one row per product and day.  What follows works on those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.functions.calendar import add_months, in_range, month_key, month_range, month_start, months_frame, parse_month, utc
from revline.functions.labels import CATEGORIES, is_completed
from revline.functions.money import growth_pct, round_ratio, total, zero_if_null
from revline.operators.base import sales_with_revenue, sized_broadcast, with_products
from revline.schemas import GROWTH, TOTAL
from revline.session import checkpoint_root
from revline.sources.tables import Model


def _expected(months: DataFrame, starts: list[dt.date], ahead: int) -> DataFrame:
    """``month, start, expected``: all categories' revenue in the ``ahead`` months from each start on.

    ``months`` is a dense calendar with ``revenue``.  A month is expected to earn what it did a year earlier,
    moved by half of the latest growth: a trend rarely lasts in full.  An empty month a year earlier stands for
    a gap, not for a season, and takes the mean of its neighbours, or of the year.
    """
    known = months.select("*", F.explode(F.lit(starts)).alias("start")).filter("month < start")
    order = Window.partitionBy("start").orderBy("month")
    sold = F.when(F.col("revenue") > 0, F.col("revenue"))
    known = known.withColumns({"sold": sold, "year_before": F.lag(sold, 12).over(order),
                               "around": F.array_compact(F.array(F.lag(sold).over(order), F.lead(sold).over(order)))})
    both = (F.col("month") >= F.add_months("start", -6)) & F.col("sold").isNotNull() & F.col("year_before").isNotNull()
    growth = known.groupBy("start").agg(
        F.sqrt(F.coalesce(F.sum(F.when(both, F.col("sold"))) / F.sum(F.when(both, F.col("year_before"))), F.lit(1.0))).alias("growth"),
        F.coalesce(F.avg(F.when(F.col("month") >= F.add_months("start", -12), F.col("sold"))), F.lit(0.0)).alias("usual"))
    near = F.aggregate("around", F.lit(0.0), lambda a, b: a + b) / F.nullif(F.size("around"), F.lit(0))
    again = known.filter(F.col("month") >= F.add_months("start", -12)).filter(F.col("month") < F.add_months("start", ahead - 12))
    return again.join(growth, "start").select(
        F.add_months("month", 12).alias("month"), "start", (F.coalesce("sold", near, "usual") * F.col("growth")).alias("expected"))


def revenue_forecast(m: Model, first: str = "2024-07", ahead: int = 6) -> DataFrame:
    """Forecast revenue of each product category: ``ahead`` months from ``first`` on, known by now, and as many after them.

    Both halves are forecast alike, each from the sales before it, so the first shows how far the method can be
    trusted.  A month's season and trend come from all categories together, which evens out chance; the
    category's share of the last twelve months gives its level.
    """
    start = parse_month(first)
    starts = [start, add_months(start, ahead)]
    end = add_months(start, 2 * ahead)
    checkpoint_root(m.spark)
    sales = with_products(sales_with_revenue(m, lo=add_months(start, -24), hi=end), m).filter(F.col("category").isNotNull())
    sold = (sales.groupBy("category", month_start("order_date").alias("month")).agg(total("revenue").alias("revenue"))
            .checkpoint(eager=True))  # one row for each category and month
    calendar = months_frame(m.spark, f"{add_months(start, -24):%Y-%m}", f"{add_months(end, -1):%Y-%m}")
    months = calendar.join(sold.groupBy("month").agg(F.sum(F.col("revenue").cast("double")).alias("revenue")), "month", "left")

    latest = (sold.select("*", F.explode(F.lit(starts)).alias("start"))
              .filter((F.col("month") < F.col("start")) & (F.col("month") >= F.add_months("start", -12))))
    own = latest.groupBy("start", "category").agg(F.sum("revenue").cast("double").alias("own"))
    share = own.withColumn("share", F.col("own") / F.nullif(F.sum("own").over(Window.partitionBy("start")), F.lit(0.0)))

    grid = _expected(months, starts, ahead).withColumn("category", F.explode(F.lit(list(CATEGORIES))))
    earlier = sold.select("category", F.add_months("month", 12).alias("month"), F.col("revenue").alias("last_year_revenue"))
    return (grid.join(share, ["start", "category"], "left").join(sold, ["category", "month"], "left").join(earlier, ["category", "month"], "left")
            .select("category", month_key("month").alias("report_month"),
                    F.coalesce(F.col("expected") * F.col("share"), F.lit(0.0)).alias("forecast_revenue"),
                    F.col("revenue").alias("actual_revenue"), "last_year_revenue"))


def growth_drivers(m: Model, first: str = "2023-02", last: str = "2024-12") -> DataFrame:
    """Why completed revenue differs from the calendar month before: volume, price, product mix and product range.

    Products with units sold in both months are compared.  The volume effect is what selling more or fewer units of the
    earlier month's mix would have brought; the mix effect what the shift between dearer and cheaper products
    did; the price effect the rest of the compared products' change.  The range effect is the change of all
    other products.  Together they are the whole change.
    """
    lo, hi = month_range(first, last)
    sales = sales_with_revenue(m, lo=add_months(lo, -1), hi=hi).filter(F.col("revenue").isNotNull())
    sold = sales.groupBy("product_id", month_start("order_date").alias("month")).agg(
        F.sum("quantity").alias("q"), total("revenue").alias("r"))

    # Every month's figures count once as its own and once as the earlier ones of the month that follows.
    def figures(month: Column, of: int) -> Column:
        return F.struct(month.alias("month"), *((F.col(c) if n == of else F.lit(0)).cast(t).alias(f"{c}{n}")
                                                for n in (0, 1) for c, t in (("q", "long"), ("r", "decimal(22,2)"))))

    sides = sold.select("product_id", F.inline(F.array(figures(F.col("month"), 1), figures(F.add_months("month", 1), 0))))
    pairs = sides.groupBy("month", "product_id").agg(*(F.sum(c).alias(c) for c in ("q0", "r0", "q1", "r1")))
    compared = (F.col("q0") > 0) & (F.col("q1") > 0)

    def over_compared(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(compared, value)).cast("double"), F.lit(0.0))

    sums = pairs.groupBy("month").agg(
        F.sum(F.col("r1") - F.col("r0")).cast(TOTAL).alias("revenue_change"),
        *(over_compared(F.col(c)).alias(c) for c in ("q0", "r0", "q1", "r1")),
        over_compared(F.col("q1") * F.col("r0").cast("double") / F.col("q0")).alias("at_old_prices"),
        F.coalesce(F.sum(F.when(~compared, F.col("r1") - F.col("r0"))).cast("double"), F.lit(0.0)).alias("range_effect"))
    at_old_mix = F.coalesce(F.col("r0") * F.col("q1") / F.nullif("q0", F.lit(0.0)), F.lit(0.0))
    effects = {"volume_effect": at_old_mix - F.col("r0"), "price_effect": F.col("r1") - F.col("at_old_prices"),
               "mix_effect": F.col("at_old_prices") - at_old_mix, "range_effect": F.col("range_effect")}
    return months_frame(m.spark, first, last).join(sums, "month", "left").select(
        month_key("month").alias("report_month"), zero_if_null("revenue_change").alias("revenue_change"),
        *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in effects.items()))


def last_price_charged(m: Model, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Every completed sale beside the price last charged for its product on an earlier day, however long ago.

    A day's price is that of the sale stored last.  Prices are looked back for among the days on which a product was
    sold, not among its sales, so a best-seller costs no more than any product that sells daily.  ``lo`` and ``hi``
    (half-open) limit the sales that are shown, not how far back prices are looked for.
    """
    sales = m.sales.filter(is_completed("status"))
    if hi is not None:
        sales = sales.filter(F.col("order_date") < F.lit(hi))
    days = sales.groupBy("product_id", "order_date").agg(F.max_by("unit_price", "id").alias("price"))
    order = Window.partitionBy("product_id").orderBy("order_date")
    before = days.select("product_id", "order_date", F.lag("order_date").over(order).alias("last_sale_date"),
                         F.lag("price").over(order).alias("last_price"))
    shown = sales.select("id", "product_id", "order_date", "unit_price")
    if lo is not None:
        shown, before = (df.filter(in_range("order_date", lo, hi or dt.date.max)) for df in (shown, before))
    change = F.when(F.col("last_price") > 0, growth_pct("unit_price", "last_price", GROWTH))
    return shown.join(sized_broadcast(before), ["product_id", "order_date"], "left").select(
        "id", "product_id", "order_date", "unit_price", "last_sale_date", "last_price", change.alias("price_change_pct"))


def _months_between(later: Column, earlier: Column) -> Column:
    """Calendar months from one date's month to another's."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def late_revenue_estimate(m: Model, as_of: dt.datetime, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Each month's revenue known at ``as_of``, what it should come to once its late sales are in, and what it came to.

    A factor for each delay says how much revenue grew from being so many months old to a month older, over all
    months that have reached that age.  A month is carried on by the factors of the ages that lie before it.
    """
    lo, hi = month_range(first, last)
    oldest = (hi.year - lo.year) * 12 + hi.month - lo.month - 1
    delay = F.greatest(F.coalesce(_months_between(F.col("created_at"), F.col("order_date")), F.lit(0)), F.lit(0))
    known = F.col("created_at").isNull() | (F.col("created_at") < F.lit(utc(as_of)))
    checkpoint_root(m.spark)
    arrived = (sales_with_revenue(m, lo=lo, hi=hi).groupBy(month_start("order_date").alias("month"), delay.alias("delay"), known.alias("known"))
               .agg(F.sum("revenue").alias("revenue")).checkpoint(eager=True))  # a row for each month and delay at most
    age = _months_between(F.lit(add_months(hi, -1)), F.col("month"))
    steps = arrived.filter("known").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(oldest)))).filter(F.col("k") < age)

    def by(k: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("delay") <= k, F.col("revenue"))).cast("double"), F.lit(0.0))

    factors = steps.groupBy("k").agg(F.coalesce(by(F.col("k") + 1) / F.nullif(by(F.col("k")), F.lit(0.0)), F.lit(1.0)).alias("factor"))
    ahead = factors.agg(F.coalesce(F.map_from_entries(F.collect_list(F.struct("k", "factor"))), F.expr("map()"))).scalar()
    grown = F.aggregate(F.sequence(F.lit(0), F.lit(oldest)), F.lit(1.0), lambda f, k: F.when(
        k >= age, f * F.coalesce(F.try_element_at("factors", k), F.lit(1.0))).otherwise(f))
    sums = arrived.groupBy("month").agg(F.sum(F.when(F.col("known"), F.col("revenue"))).alias("known_revenue"), F.sum("revenue").alias("final_revenue"))
    return months_frame(m.spark, first, last).join(sums, "month", "left").withColumn("factors", ahead).select(
        month_key("month").alias("report_month"), zero_if_null("known_revenue").alias("known_revenue"),
        (zero_if_null("known_revenue").cast("double") * grown).alias("expected_revenue"), zero_if_null("final_revenue").alias("final_revenue"))


def seller_ramp_up(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Revenue per head of each quarter's hires by months since they were hired, as far as any of them has come.

    Members count from the month in which they reach an age, with sales or without.
    """
    lo, hi = month_range(first, last)
    hired = m.salespersons.filter(in_range("hire_date", lo, hi)).select(
        F.col("id").alias("salesperson_id"), "hire_date", F.date_format("hire_date", "yyyy-'Q'Q").alias("hire_quarter"))
    ages = F.sequence(F.lit(0), _months_between(F.lit(add_months(hi, -1)), F.col("hire_date")))
    members = hired.select("hire_quarter", F.explode(ages).alias("months_since_hire")).groupBy("hire_quarter", "months_since_hire").agg(
        F.count(F.lit(1)).alias("members"))
    own = sales_with_revenue(m, lo=lo, hi=hi).join(sized_broadcast(hired), "salesperson_id").filter(F.col("order_date") >= F.col("hire_date"))
    age = _months_between(F.col("order_date"), F.col("hire_date")).alias("months_since_hire")
    by_seller = own.groupBy("hire_quarter", age, "salesperson_id").agg(F.sum("revenue").alias("revenue"))
    sold = by_seller.groupBy("hire_quarter", "months_since_hire").agg(
        F.count(F.lit(1)).alias("selling"), F.sum("revenue").alias("revenue"))
    return members.join(sold, ["hire_quarter", "months_since_hire"], "left").select(
        "hire_quarter", "months_since_hire", "members", F.coalesce("selling", F.lit(0)).cast("long").alias("selling_members"),
        zero_if_null("revenue").alias("total_revenue"),
        round_ratio(zero_if_null("revenue"), "members", dtype=TOTAL.simpleString()).alias("revenue_per_member"))
