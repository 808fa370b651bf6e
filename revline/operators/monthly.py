"""Monthly revenue series, growth, moving averages, yearly KPIs and the month-end summary.

All of these reduce the fact to one row per month first (a partial-then-final
hash aggregate), so the windows that follow -- lag, lead, moving averages,
year-to-date sums -- run over a few hundred rows at most.

Two meanings of "previous month" coexist, as in the reports they serve:
``mom_growth``, ``moving_average``, ``next_month_growth`` and ``monthly_kpi``
step over the months that have sales and skip gaps, while
``month_calendar_growth`` and ``monthly_report`` compare with the calendar
month before, which may be empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.functions.calendar import (
    add_months,
    in_range,
    month_key,
    month_label,
    month_range,
    month_start,
    months_frame,
)
from revline.functions.labels import is_completed
from revline.functions.money import average, growth_pct, round_ratio, total
from revline.operators.base import (
    catalogue,
    known_both,
    people,
    sales_with_revenue,
    sized_broadcast,
)
from revline.schemas import TOTAL
from revline.session import checkpoint_root
from revline.sources.tables import Model


def monthly_revenue(df: DataFrame) -> DataFrame:
    """One row per month present in ``df`` (rows with revenue): month (date), revenue, orders, avg."""
    return (df.groupBy(month_start("order_date").alias("month"))
              .agg(total("revenue").alias("revenue"),
                   F.count(F.lit(1)).alias("orders"),
                   average("revenue").alias("avg")))


def _present_months(m: Model, known: bool = False) -> DataFrame:
    df = sales_with_revenue(m)
    if known:
        df = known_both(df, m)
    return monthly_revenue(df)


def _by_month():
    return Window.orderBy("month")


def mom_growth(m: Model) -> DataFrame:
    """Growth of each month with sales on the previous month with sales, and its trend."""
    mon = _present_months(m)
    prev = F.lag("revenue").over(_by_month())
    return (mon.withColumn("prev", prev)
               .select(month_key("month").alias("report_month"),
                       F.col("revenue").alias("monthly_revenue"),
                       F.col("orders"),
                       F.col("prev").alias("prev_month_revenue"),
                       growth_pct("revenue", "prev").alias("mom_growth_pct"),
                       F.when(F.col("revenue") > F.col("prev"), "Growth")
                        .when(F.col("revenue") < F.col("prev"), "Decline")
                        .otherwise("Flat").alias("trend")))


def moving_average(m: Model, widths: tuple[int, ...] = (3, 6)) -> DataFrame:
    """Moving averages of monthly revenue over each month with sales and up to w-1 before it."""
    mon = _present_months(m)
    cols = [month_key("month").alias("report_month"), F.col("revenue").alias("monthly_revenue")]
    for w in widths:
        frame = _by_month().rowsBetween(-(w - 1), 0)
        cols.append(round_ratio(F.sum("revenue").over(frame), F.count("revenue").over(frame),
                                dtype=TOTAL.simpleString()).alias(f"moving_avg_{w}m"))
    return mon.select(*cols)


def next_month_growth(m: Model) -> DataFrame:
    """Each month with sales beside the next month with sales and the growth to it."""
    mon = _present_months(m).withColumn("next", F.lead("revenue").over(_by_month()))
    return mon.select(month_key("month").alias("report_month"),
                      F.col("revenue").alias("monthly_revenue"),
                      F.col("next").alias("next_month_revenue"),
                      growth_pct("next", "revenue").alias("projected_growth_pct"))


def monthly_kpi(m: Model) -> DataFrame:
    """Monthly KPIs over sales of known salespersons and products: revenue, orders, average,
    year-to-date revenue (resets each January) and growth on the previous month with sales."""
    mon = _present_months(m, known=True)
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("revenue").over(_by_month())
    return (mon.withColumn("prev", prev)
               .select(month_key("month").alias("year_month"),
                       month_label("month").alias("month_label"),
                       F.col("revenue").alias("monthly_revenue"),
                       F.col("orders"),
                       F.col("avg").alias("avg_order_value"),
                       F.sum("revenue").over(ytd).cast(TOTAL).alias("ytd_revenue"),
                       growth_pct("revenue", "prev").alias("mom_growth_pct")))


def kpi_summary(m: Model, year: int = 2024) -> DataFrame:
    """One row: revenue, orders and average order of ``year``, the year before, and the growth."""
    y, p = year, year - 1
    df = sales_with_revenue(m, lo=dt.date(p, 1, 1), hi=dt.date(y + 1, 1, 1))
    in_y = F.year("order_date") == y
    in_p = F.year("order_date") == p
    zero = F.lit(0).cast(TOTAL)

    def rev(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.coalesce("revenue", zero)).otherwise(zero)), zero).cast(TOTAL)

    agg = df.agg(rev(in_y).alias(f"revenue_{y}"),
                 F.count(F.when(in_y, 1)).alias(f"orders_{y}"),
                 round_ratio(F.sum(F.when(in_y, F.col("revenue"))), F.count(F.when(in_y, F.col("revenue"))),
                             places=6, dtype="decimal(16,6)").alias(f"aov_{y}"),
                 rev(in_p).alias(f"revenue_{p}"),
                 F.count(F.when(in_p, 1)).alias(f"orders_{p}"))
    return agg.withColumn("yoy_growth_pct", growth_pct(f"revenue_{y}", f"revenue_{p}"))


def executive_feed(m: Model, as_of: dt.date = dt.date(2024, 12, 15)) -> DataFrame:
    """One row: this and last calendar year's revenue, this year's orders and average order."""
    cy = as_of.year
    df = known_both(sales_with_revenue(m, lo=dt.date(cy - 1, 1, 1), hi=dt.date(cy + 1, 1, 1)), m)
    cur = F.year("order_date") == cy
    last = F.year("order_date") == cy - 1
    cur_rev = F.when(cur, F.col("revenue"))
    return df.agg(F.sum(cur_rev).cast(TOTAL).alias("current_year_revenue"),
                  F.sum(F.when(last, F.col("revenue"))).cast(TOTAL).alias("last_year_revenue"),
                  F.count(F.when(cur, 1)).alias("current_year_orders"),
                  round_ratio(F.sum(cur_rev), F.count(cur_rev), dtype="decimal(16,2)").alias("current_aov"))


def _months(m: Model, first: str, last: str) -> DataFrame:
    return months_frame(m.spark, first, last)


def month_totals(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Revenue, orders and average order of each requested month, empty months included."""
    lo, hi = month_range(first, last)
    mon = monthly_revenue(sales_with_revenue(m, lo=lo, hi=hi))
    return (_months(m, first, last).join(mon, "month", "left")
            .select(month_key("month").alias("report_month"),
                    F.col("revenue").alias("total_revenue"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"),
                    F.col("avg").cast("decimal(10,2)").alias("avg_order_value")))


def month_calendar_growth(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Each month's growth on the calendar month before; NULL unless that month's revenue is > 0."""
    lo, hi = month_range(first, last)
    mon = monthly_revenue(sales_with_revenue(m, lo=add_months(lo, -1), hi=hi)).select("month", "revenue")
    prev = mon.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev"))
    out = _months(m, first, last).join(mon, "month", "left").join(prev, "month", "left")
    return out.select(month_key("month").alias("report_month"),
                      F.col("revenue").alias("total_revenue"),
                      F.col("prev").alias("prev_month_revenue"),
                      F.when(F.col("prev") > 0, growth_pct("revenue", "prev")).alias("mom_growth_pct"))


def _month_leader(m: Model, lo: dt.date, hi: dt.date, key: str, dim: DataFrame, name: str,
                  completed_only: bool) -> DataFrame:
    """Per month, the ``name`` with the largest non-null revenue sum; ties to the smallest name.

    The fact is first reduced to (month, key) totals, then names are joined on the small
    result and totals merged per name, so namesakes merge.
    """
    df = sales_with_revenue(m, completed_only=completed_only, lo=lo, hi=hi)
    by_key = df.groupBy(month_start("order_date").alias("month"), key).agg(F.sum("revenue").alias("rev"))
    return _leader_from_totals(by_key, key, dim, name)


def _leader_from_totals(by_key: DataFrame, key: str, dim: DataFrame, name: str) -> DataFrame:
    """Per month, the ``name`` with the largest total from per-id month totals ``rev``."""
    named = by_key.join(sized_broadcast(dim.select(key, name)), key, "inner")
    by_name = named.groupBy("month", name).agg(F.sum("rev").cast(TOTAL).alias("rev")).filter(F.col("rev").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("rev").desc(), F.col(name).asc())
    return by_name.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def month_top_salesperson(m: Model, first: str = "2023-01", last: str = "2024-12",
                          completed_only: bool = False) -> DataFrame:
    """Per month, the salesperson name with the most revenue, counting every status by default."""
    lo, hi = month_range(first, last)
    top = _month_leader(m, lo, hi, "salesperson_id", people(m), "salesperson", completed_only)
    return top.select(month_key("month").alias("report_month"),
                      F.col("salesperson").alias("top_salesperson"), F.col("rev").alias("top_revenue"))


def month_top_product(m: Model, first: str = "2023-01", last: str = "2024-12",
                      completed_only: bool = False) -> DataFrame:
    """Per month, the product name with the most revenue, counting every status by default."""
    lo, hi = month_range(first, last)
    top = _month_leader(m, lo, hi, "product_id", catalogue(m), "product_name", completed_only)
    return top.select(month_key("month").alias("report_month"),
                      F.col("product_name").alias("top_product"), F.col("rev").alias("top_revenue"))


def _in_months(months: set[dt.date]) -> Column:
    """Whether order_date lies in one of ``months``: a date range for each run of adjacent months."""
    found = F.lit(False)
    for start in sorted(d for d in months if add_months(d, -1) not in months):
        end = start
        while end in months:
            end = add_months(end, 1)
        found = found | in_range("order_date", start, end)
    return found


def report_totals(sales: DataFrame) -> DataFrame:
    """All totals that month-end summaries need, from one pass over ``sales`` (with ``revenue``).

    Three levels (``level``): a month (3), a month and salesperson (1), a month and product (2).  ``done_*`` count
    completed orders only, ``done_priced`` those of known revenue.  Totals of separate sales add up.
    """
    df = sales.withColumn("month", month_start("order_date")).withColumn("_done", is_completed("status"))
    done = F.when(F.col("_done"), F.col("revenue"))
    return df.groupingSets([["month"], ["month", "salesperson_id"], ["month", "product_id"]],
                           "month", "salesperson_id", "product_id").agg(
        total(done).alias("done_revenue"), F.count(F.when(F.col("_done"), 1)).alias("done_orders"),
        F.count(done).alias("done_priced"), total("revenue").alias("revenue"), F.grouping_id().cast("int").alias("level"))


def monthly_report_rows(m: Model, months: DataFrame) -> DataFrame:
    """Cache-shaped summary rows for the months in ``months`` (a column ``month`` of first days).

    Reads only the requested months and the month before each.
    """
    # As many values as there are months to summarise; they become literal scan bounds.
    wanted = sorted(r.month for r in months.select("month").distinct().collect())
    sales = sales_with_revenue(m, completed_only=False).filter(_in_months({*wanted, *(add_months(d, -1) for d in wanted)}))
    # The totals are small and feed four branches: stored once, the fact is read once.
    checkpoint_root(m.spark)
    return report_from_totals(m, report_totals(sales).checkpoint(eager=True), wanted)


def report_from_totals(m: Model, totals: DataFrame, wanted: list[dt.date]) -> DataFrame:
    """Cache-shaped summary rows for the months ``wanted``, from totals as ``report_totals`` gives them."""
    months = m.spark.createDataFrame([(d,) for d in wanted], "month date")
    completed = totals.filter((F.col("level") == 3) & (F.col("done_orders") > 0)).select(
        "month", F.col("done_revenue").alias("revenue"), F.col("done_orders").alias("orders"),
        round_ratio("done_revenue", "done_priced", dtype="decimal(16,2)").alias("avg"))
    prev = completed.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev"))
    in_months = F.col("month").isin(wanted)
    people_top = _leader_from_totals(
        totals.filter((F.col("level") == 1) & in_months).select("month", "salesperson_id", F.col("revenue").alias("rev")),
        "salesperson_id", people(m), "salesperson").select("month", F.col("salesperson").alias("top_salesperson"))
    product_top = _leader_from_totals(
        totals.filter((F.col("level") == 2) & in_months).select("month", "product_id", F.col("revenue").alias("rev")),
        "product_id", catalogue(m), "product_name").select("month", F.col("product_name").alias("top_product"))
    out = (months.join(completed, "month", "left").join(prev, "month", "left")
           .join(people_top, "month", "left").join(product_top, "month", "left"))
    return out.select(
        F.col("month"),
        month_key("month").alias("report_month"),
        F.col("revenue").alias("total_revenue"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"),
        F.col("avg").cast("decimal(10,2)").alias("avg_order_value"),
        "top_salesperson",
        "top_product",
        F.when(F.col("prev") > 0, growth_pct("revenue", "prev")).alias("mom_growth_pct"),
    )


def monthly_report(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Cache-shaped month-end summary rows for every month from ``first`` to ``last``."""
    return monthly_report_rows(m, _months(m, first, last)).drop("month")


__all__ = [
    "monthly_revenue", "mom_growth", "moving_average", "next_month_growth", "monthly_kpi", "kpi_summary",
    "executive_feed", "month_totals", "month_calendar_growth", "month_top_salesperson", "month_top_product",
    "report_totals", "report_from_totals", "monthly_report_rows", "monthly_report",
]
