"""Dashboard measures: revenue, orders, averages, period shifts, to-date sums, labels, ranks, shares.

Every measure follows one evaluation order: filter the completed rows,
aggregate the fact to (period, dimension) totals, densify the small result to
the requested calendar grid, then shift, accumulate and divide.  Densifying
after aggregating costs groups x periods rows, never fact rows.

Measures differ from the SQL reports on purpose where a dashboard would:
blanks subtract as zero (an empty month after a full one has growth -1), ratios
are unrounded fractions, and ranks are dense.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.functions.calendar import add_months, month_key, month_range, month_start
from revline.functions.labels import canonical_region
from revline.functions.money import fraction, round_ratio, sum_or_zero, total, zero_if_null
from revline.operators.base import people, sales_with_revenue, sized_broadcast, with_people, with_products
from revline.schemas import TOTAL
from revline.session import checkpoint_root
from revline.sources.tables import Model


# Period grains: the label's column name, its format and the period's length.
GRAINS = {"day": ("date", "yyyy-MM-dd", "1 DAY"), "month": ("year_month", "yyyy-MM", "1 MONTH"),
          "quarter": ("year_quarter", "yyyy-'Q'Q", "3 MONTH"), "year": ("year", "yyyy", "12 MONTH")}


def _period(c: Column, grain: str) -> Column:
    """First day of the ``grain`` that holds the date ``c``."""
    return c if grain == "day" else F.trunc(c, grain)


def _label(c: str, grain: str) -> Column:
    name, pattern, _ = GRAINS[grain]
    return F.date_format(c, pattern).alias(name)


def totals(m: Model, by=(), grain: str = "month", where: dict | None = None, lo: dt.date | None = None,
           hi: dt.date | None = None, period: str = "month") -> DataFrame:
    """Completed revenue and orders per ``grain`` and the ``by`` columns, from ``lo`` up to ``hi``.

    ``by`` and the keys of ``where`` (column to the values it may take) name any of region (of
    the sale), category, product_name, salesperson and salesperson_region; sales of unknown
    products or people have NULL there.  The fact is totalled by ids before names are joined.
    """
    where = where or {}
    used = {*by, *where}
    df = sales_with_revenue(m, lo=lo, hi=hi).withColumn("region", canonical_region("region"))
    keys = [k for k, cols in (("region", {"region"}), ("product_id", {"category", "product_name"}),
                              ("salesperson_id", {"salesperson", "salesperson_region"})) if used & cols]
    t = df.groupBy(_period(F.col("order_date"), grain).alias(period), *keys).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    if "product_id" in keys:
        t = with_products(t, m, "left")
    if "salesperson_id" in keys:
        t = with_people(t, m, "left")
    for column, values in where.items():
        t = t.filter(F.col(column).isin(list(values)))
    return t.groupBy(period, *by).agg(total("revenue").alias("revenue"), F.sum("orders").alias("orders"))


def _category_months(m: Model) -> DataFrame:
    """Totals of each category and month, stored, as several parts of a measure read them: the fact is read once."""
    checkpoint_root(m.spark)
    return totals(m, ["category"]).checkpoint(eager=True)


def _region_months(m: Model) -> DataFrame:
    return totals(m, ["region"])


def _grid(keys: DataFrame, first: str, last: str) -> DataFrame:
    """Every month from ``first`` to ``last`` for each row of ``keys`` (generated per key row)."""
    lo, hi = month_range(first, last)
    months = F.sequence(F.lit(lo), F.add_months(F.lit(hi), -1), F.expr("INTERVAL 1 MONTH"))
    return keys.select("*", F.explode(months).alias("month"))


def _shifted(totals: DataFrame, keys: list[str], months: int, name: str) -> DataFrame:
    """``totals`` moved ``months`` later, so each month sees the value ``months`` before it."""
    return totals.select(*keys, F.add_months("month", months).alias("month"), F.col("revenue").alias(name))


def _left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (a NULL label is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _growth(cur: Column, prev: Column) -> Column:
    """(coalesce(cur, 0) - prev) / prev as a double; NULL when prev is NULL or 0."""
    return fraction(zero_if_null(cur) - prev, prev)


def total_revenue(m: Model, by=("category",), grain: str = "month", where: dict | None = None) -> DataFrame:
    """Completed revenue per period and ``by`` columns (see ``totals``)."""
    return totals(m, by, grain, where).select(_label("month", grain), *by, F.col("revenue").alias("total_revenue"))


def total_orders(m: Model, by=("region",), grain: str = "month", where: dict | None = None) -> DataFrame:
    """Completed order rows per period and ``by`` columns (see ``totals``)."""
    return totals(m, by, grain, where).select(_label("month", grain), *by, F.col("orders").alias("total_orders"))


def avg_order_value(m: Model, year: int = 2024) -> DataFrame:
    """Per salesperson name (NULL for unknown sellers): revenue / orders with NULL revenue as 0
    and every order in the divisor, unrounded."""
    df = sales_with_revenue(m, year=year)
    by_id = df.groupBy("salesperson_id").agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("n"))
    named = by_id.join(sized_broadcast(people(m).select("salesperson_id", "salesperson")), "salesperson_id", "left")
    g = named.groupBy("salesperson").agg(sum_or_zero("rev").alias("total_revenue"),
                                         F.sum("n").cast("long").alias("total_orders"))
    return g.withColumn("avg_order_value",
                        F.coalesce(fraction("total_revenue", "total_orders"), F.lit(0.0)))


def revenue_prior_year(m: Model, year: int = 2024) -> DataFrame:
    """Every month of ``year`` x every category of completed rows: revenue and the same month a year earlier."""
    t = _category_months(m)
    grid = _grid(t.select("category").distinct(), f"{year}-01", f"{year}-12")
    out = _left(_left(grid, t, ["category", "month"]),
                _shifted(t, ["category"], 12, "revenue_prior_year"), ["category", "month"])
    return out.select(month_key("month").alias("year_month"), "category", "revenue", "revenue_prior_year")


def _overall_months(m: Model, lo: dt.date, hi: dt.date) -> DataFrame:
    """Completed revenue per month, from ``lo`` up to but not including ``hi``."""
    df = sales_with_revenue(m, lo=lo, hi=hi)
    return df.groupBy(month_start("order_date").alias("month")).agg(total("revenue").alias("revenue"))


def _with_shift(m: Model, first: str, last: str, months: int, name: str) -> DataFrame:
    """Months ``first`` to ``last`` with their revenue and, as ``name``, that of ``months`` before.

    One scan covers both: the calendar is dense, so the earlier month is a fixed number of rows back.
    """
    start, hi = month_range(first, last)
    lo = add_months(start, -months)
    grid = _grid(m.spark.range(1).select(), f"{lo:%Y-%m}", last).join(_overall_months(m, lo, hi), "month", "left")
    earlier = F.lag("revenue", months).over(Window.orderBy("month"))
    return grid.withColumn(name, earlier).filter(F.col("month") >= F.lit(start))


def yoy_growth(m: Model, year: int = 2024) -> DataFrame:
    """Per month of ``year``: revenue, the same month a year earlier and the unrounded growth."""
    out = _with_shift(m, f"{year}-01", f"{year}-12", 12, "revenue_prior_year")
    return out.select(month_key("month").alias("year_month"), "revenue", "revenue_prior_year",
                      _growth(F.col("revenue"), F.col("revenue_prior_year")).alias("yoy_growth"))


def _sign(c: Column) -> Column:
    return F.when(c > 0, 1).when(c < 0, -1).otherwise(0)


def yoy_growth_label(m: Model, year: int = 2024) -> DataFrame:
    """Per month of ``year``: '+12.34%', '-12.34%', '0.00%', or 'N/A' without a prior-year base."""
    out = _with_shift(m, f"{year}-01", f"{year}-12", 12, "py")
    num = zero_if_null("revenue") - F.col("py")
    sign = _sign(num) * _sign(F.col("py"))
    v = F.abs(round_ratio(num, F.col("py"), places=2, times=100, dtype="decimal(38,2)")).cast("string")
    label = (F.when(F.col("py").isNull() | (F.col("py") == 0), F.lit("N/A"))
              .when(sign > 0, F.concat(F.lit("+"), v, F.lit("%")))
              .when(sign < 0, F.concat(F.lit("-"), v, F.lit("%")))
              .otherwise(F.lit("0.00%")))
    return out.select(month_key("month").alias("year_month"), label.alias("label"))


def revenue_ytd(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Per month x sale region of completed rows: revenue from 1 January to the month's end."""
    t = _region_months(m).select("month", "region", "revenue")
    grid = _grid(t.select("region").distinct(), first, last)
    w = Window.partitionBy("region", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = _left(grid, t, ["region", "month"])
    return out.select(month_key("month").alias("year_month"), "region",
                      F.sum("revenue").over(w).cast(TOTAL).alias("revenue_ytd"))


def revenue_mtd(m: Model, lo: dt.date = dt.date(2023, 1, 1), hi: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per calendar day from ``lo`` to ``hi``: revenue from the first of its month through that day."""
    df = sales_with_revenue(m, lo=lo.replace(day=1), hi=hi + dt.timedelta(days=1))
    days = df.groupBy(F.col("order_date").alias("date")).agg(F.sum("revenue").alias("rev"))
    n = (hi - lo).days + 1
    cal = m.spark.range(n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("date"))
    # Days before ``lo`` in its first month still count toward that month's running sum.
    head = m.spark.range((lo - lo.replace(day=1)).days).select(
        F.date_add(F.lit(lo.replace(day=1)), F.col("id").cast("int")).alias("date"))
    full = cal.unionByName(head).join(days, "date", "left")
    w = Window.partitionBy(F.trunc("date", "month")).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (full.select("date", F.sum("rev").over(w).cast(TOTAL).alias("revenue_mtd"))
                .filter(F.col("date") >= F.lit(lo)))


def revenue_qtd(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Per month: revenue from the first day of its calendar quarter to the month's end."""
    grid = _grid(m.spark.range(1).select(), first, last)
    w = (Window.partitionBy(F.trunc("month", "quarter")).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, 0))
    # Months of the first quarter that precede ``first`` still count toward it.
    lo, hi = month_range(first, last)
    q0 = dt.date(lo.year, 3 * ((lo.month - 1) // 3) + 1, 1)
    pre = _grid(m.spark.range(1).select(), f"{q0:%Y-%m}", f"{lo:%Y-%m}").filter(F.col("month") < F.lit(lo))
    out = grid.unionByName(pre).join(_overall_months(m, q0, hi), "month", "left")
    return (out.select("month", F.sum("revenue").over(w).cast(TOTAL).alias("revenue_qtd"))
               .filter(F.col("month") >= F.lit(lo))
               .select(month_key("month").alias("year_month"), "revenue_qtd"))


def revenue_prior_month(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Per month x category of completed rows: revenue and the calendar month before's revenue."""
    t = _category_months(m)
    grid = _grid(t.select("category").distinct(), first, last)
    out = _left(_left(grid, t, ["category", "month"]),
                _shifted(t, ["category"], 1, "revenue_prior_month"), ["category", "month"])
    return out.select(month_key("month").alias("year_month"), "category", "revenue", "revenue_prior_month")


def mom_growth_ratio(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Per month x sale region: unrounded growth on the calendar month before; -1 for an emptied month."""
    t = _region_months(m).select("month", "region", "revenue")
    grid = _grid(t.select("region").distinct(), first, last)
    out = _left(_left(grid, t, ["region", "month"]), _shifted(t, ["region"], 1, "pm"), ["region", "month"])
    return out.select(month_key("month").alias("year_month"), "region",
                      _growth(F.col("revenue"), F.col("pm")).alias("mom_growth"))


def mom_trend_label(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Per month: '▲ 5.1%', '▼ 60.6%' (absolute percent, one decimal) or '→ Flat'."""
    out = _with_shift(m, first, last, 1, "pm")
    num = zero_if_null("revenue") - F.col("pm")
    sign = F.when(F.col("pm").isNull() | (F.col("pm") == 0), 0).otherwise(_sign(num) * _sign(F.col("pm")))
    v = F.abs(round_ratio(num, F.col("pm"), places=1, times=100, dtype="decimal(38,1)")).cast("string")
    label = (F.when(sign > 0, F.concat(F.lit("▲ "), v, F.lit("%")))
              .when(sign < 0, F.concat(F.lit("▼ "), v, F.lit("%")))
              .otherwise(F.lit("→ Flat")))
    return out.select(month_key("month").alias("year_month"), label.alias("label"))


def salesperson_dense_rank(m: Model, year: int = 2024, top_n: int | None = None) -> DataFrame:
    """Every distinct salesperson name: revenue in ``year`` (0.00 without sales) and its dense rank.

    With ``top_n``, adds ``is_top`` for names ranked within the top ``top_n`` (ties may add more).
    """
    df = sales_with_revenue(m, year=year)
    by_id = df.groupBy("salesperson_id").agg(F.sum("revenue").alias("rev"))
    named = people(m).select("salesperson_id", "salesperson").join(by_id, "salesperson_id", "left")
    g = named.groupBy("salesperson").agg(sum_or_zero("rev").alias("revenue"))
    out = g.withColumn("dense_rank", F.dense_rank().over(Window.orderBy(F.col("revenue").desc())))
    if top_n is not None:
        out = out.withColumn("is_top", F.col("dense_rank") <= top_n)
    return out


def is_top_salesperson(m: Model, year: int = 2024, n: int = 5) -> DataFrame:
    """Salesperson names flagged when their dense revenue rank in ``year`` is within ``n``."""
    return salesperson_dense_rank(m, year=year, top_n=n)


def _region_year(m: Model, year: int) -> DataFrame:
    df = sales_with_revenue(m, year=year).withColumn("region", canonical_region("region"))
    return df.groupBy("region").agg(sum_or_zero("revenue").alias("revenue"))


def _selected(m: Model, regions) -> DataFrame:
    return m.spark.createDataFrame([(r,) for r in regions], "region string")


def region_revenue_share(m: Model, year: int = 2024, regions=("North", "South")) -> DataFrame:
    """Each selected sale region's revenue and its share of all regions' revenue in ``year``.

    The divisor ignores the region selection (every region, unrecognised ones too), so
    visible shares need not add to 1.
    """
    by = _region_year(m, year).withColumn("_all", F.sum("revenue").over(Window.partitionBy()))
    grand = by.select(F.col("region").alias("_r"), "revenue", "_all")
    sel = _selected(m, regions)
    out = sel.join(grand, sel["region"].eqNullSafe(grand["_r"]), "left")
    # A selected region without sales still divides by the grand total of the others.
    all_rev = F.coalesce(F.col("_all"), F.first("_all", ignorenulls=True).over(Window.partitionBy()))
    return out.select("region", zero_if_null("revenue").alias("revenue"),
                      F.coalesce(fraction(zero_if_null("revenue"), all_rev), F.lit(0.0)).alias("share"))


def region_dense_rank(m: Model, year: int = 2024, regions=("North", "South", "Central")) -> DataFrame:
    """Dense rank of the selected sale regions by revenue in ``year``, within the selection."""
    sel = _selected(m, regions).join(_region_year(m, year), "region", "left") \
        .withColumn("revenue", zero_if_null("revenue"))
    return sel.withColumn("dense_rank", F.dense_rank().over(Window.orderBy(F.col("revenue").desc())))


def _dates(lo: dt.date, hi: dt.date, grain: str) -> Column:
    """First days of the periods from ``lo`` up to ``hi``, one row each."""
    return F.explode(F.sequence(F.lit(lo), F.lit(hi - dt.timedelta(days=1)), F.expr(f"INTERVAL {GRAINS[grain][2]}")))


def _sources(m: Model, lo: dt.date, hi: dt.date, grain: str) -> DataFrame:
    """Which days or months each period adds up, as (period, role, unit): its own (``now``), those a
    month earlier (``pm``) and those a year earlier (``py``).  As long as the calendar, not the sales."""
    units = m.spark.range(1).select(_dates(lo, hi, "day" if grain == "day" else "month").alias("u"))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.add_months("u", -back).alias("unit"))
                      for role, back in (("now", 0), ("pm", 1), ("py", 12))])
    return units.select(_period(F.col("u"), grain).alias("period"), F.inline(roles))


def measures_in_context(m: Model, by: str = "region", grain: str = "quarter", where: dict | None = None,
                        first: str = "2024-01", last: str = "2024-12") -> DataFrame:
    """The dashboard's measures side by side, per period from ``first`` to ``last`` and value of ``by``.

    ``where`` slices columns to given values (see ``totals``).  The rows are the values that
    ``by`` is sliced to or, without such a slice, those that occur; every period has each of
    them.  Earlier and to-date figures look past ``first``; the share divides by all values of
    ``by``.  One aggregate over one scan feeds all measures.
    """
    where = dict(where or {})
    chosen = where.pop(by, None)
    start, hi = month_range(first, last)
    lo = dt.date(start.year, 1, 1)  # to-date sums begin in January
    unit = "day" if grain == "day" else "month"
    t = totals(m, [by], unit, where, add_months(lo, -12), hi, period="unit")

    def at(role: str, c: str) -> Column:
        return F.when(F.col("role") == role, F.col(c))

    sums = (t.join(F.broadcast(_sources(m, lo, hi, grain)), "unit").groupBy("period", by).agg(
        total(at("now", "revenue")).alias("total_revenue"), F.sum(at("now", "orders")).alias("total_orders"),
        total(at("py", "revenue")).alias("revenue_prior_year"), total(at("pm", "revenue")).alias("revenue_prior_month")))
    sums = sums.withColumn("_all", F.sum("total_revenue").over(Window.partitionBy("period")))
    values = t.select(by).distinct() if chosen is None else m.spark.createDataFrame([(v,) for v in chosen], f"{by} string")
    grid = values.select(by, _dates(lo, hi, grain).alias("period"))
    to_date = Window.partitionBy(by, F.year("period")).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    out = _left(grid, sums, [by, "period"]).withColumn("revenue_ytd", F.sum("total_revenue").over(to_date).cast(TOTAL))
    revenue = F.col("total_revenue")
    return out.filter(F.col("period") >= _period(F.lit(start), grain)).select(
        _label("period", grain), by, "total_revenue", F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(fraction("total_revenue", "total_orders"), F.lit(0.0)).alias("avg_order_value"),
        "revenue_prior_year", _growth(revenue, F.col("revenue_prior_year")).alias("yoy_growth"),
        "revenue_prior_month", _growth(revenue, F.col("revenue_prior_month")).alias("mom_growth"),
        "revenue_ytd", F.coalesce(fraction("total_revenue", "_all"), F.lit(0.0)).alias(f"{by}_share"))
