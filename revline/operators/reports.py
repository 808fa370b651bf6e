"""Tables behind the dashboard visuals and the workbook sheets.

Each report is one small table: cards, trends, bar and tree-map data, ranked
tables, gauges and the month-end KPI and regional sheets.  All of them reduce
the fact with one aggregate before any window, join or densifying step.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.functions.calendar import add_months, month_key, month_range, month_start, parse_month, year_range
from revline.functions.formatting import dollars, grouped_integer
from revline.functions.labels import canonical_region
from revline.functions.money import average, fraction, round_ratio, sum_or_zero, total, zero_if_null
from revline.operators.base import catalogue, known_both, known_people, people, sales_with_revenue, sized_broadcast
from revline.operators.measures import _grid, _with_shift
from revline.schemas import TOTAL
from revline.session import checkpoint_root
from revline.sources.tables import Model


def executive_cards(m: Model, year: int = 2024) -> DataFrame:
    """One row: revenue of ``year``, the year before, unrounded growth, and orders of ``year``."""
    df = sales_with_revenue(m, lo=dt.date(year - 1, 1, 1), hi=dt.date(year + 1, 1, 1))
    cur = F.year("order_date") == year
    agg = df.agg(F.sum(F.when(cur, F.col("revenue"))).cast(TOTAL).alias("total_revenue"),
                 F.sum(F.when(~cur, F.col("revenue"))).cast(TOTAL).alias("prior_year_revenue"),
                 F.count(F.when(cur, 1)).alias("total_orders"))
    return agg.select("total_revenue", "prior_year_revenue",
                      fraction(zero_if_null("total_revenue") - F.col("prior_year_revenue"),
                               F.col("prior_year_revenue")).alias("yoy_growth"),
                      "total_orders")


def monthly_trend(m: Model, year: int = 2024) -> DataFrame:
    """Each month of ``year``: its revenue and the year-to-date revenue at its end."""
    lo, hi = year_range(year)
    t = sales_with_revenue(m, lo=lo, hi=hi).groupBy(month_start("order_date").alias("month")) \
        .agg(total("revenue").alias("revenue"))
    grid = _grid(m.spark.range(1).select(), f"{year}-01", f"{year}-12").join(t, "month", "left")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(month_key("month").alias("year_month"), "revenue",
                       F.sum("revenue").over(w).cast(TOTAL).alias("revenue_ytd"))


def revenue_by_dimension(m: Model, dim: str = "category") -> DataFrame:
    """Completed revenue over all time by product category, sale region or salesperson name.

    Unknown products (or sellers) and unrecognised labels form one NULL group.
    """
    df = sales_with_revenue(m)
    if dim == "region":
        return df.groupBy(canonical_region("region").alias("region")).agg(total("revenue").alias("revenue"))
    key, dim_df, name = (("product_id", catalogue(m), "category") if dim == "category"
                         else ("salesperson_id", people(m), "salesperson"))
    by_id = df.groupBy(key).agg(F.sum("revenue").alias("rev"))
    named = by_id.join(sized_broadcast(dim_df.select(key, name)), key, "left")
    return named.groupBy(name).agg(total("rev").alias("revenue"))


def top_salespeople_table(m: Model, month: str = "2024-12", n: int = 10) -> DataFrame:
    """Salesperson names within the top ``n`` dense revenue ranks of ``month``, with orders and
    unrounded growth on the month before."""
    cur_lo = parse_month(month)
    prev_lo, nxt = add_months(cur_lo, -1), add_months(cur_lo, 1)
    df = known_people(sales_with_revenue(m, lo=prev_lo, hi=nxt), m)
    is_cur = F.col("order_date") >= F.lit(cur_lo)
    by_id = df.groupBy("salesperson_id").agg(
        F.sum(F.when(is_cur, F.col("revenue"))).alias("cur"),
        F.count(F.when(is_cur, 1)).alias("orders"),
        F.sum(F.when(~is_cur, F.col("revenue"))).alias("prev"))
    named = people(m).select("salesperson_id", "salesperson").join(by_id, "salesperson_id", "left")
    g = named.groupBy("salesperson").agg(sum_or_zero("cur").alias("revenue"),
                                         F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
                                         sum_or_zero("prev").alias("prev"))
    ranked = g.withColumn("dense_rank", F.dense_rank().over(Window.orderBy(F.col("revenue").desc())))
    return ranked.filter(F.col("dense_rank") <= n).select(
        "salesperson", "revenue", "orders", "dense_rank",
        fraction(F.col("revenue") - F.col("prev"), F.col("prev")).alias("mom_growth"))


def mom_waterfall(m: Model, year: int = 2024) -> DataFrame:
    """Each month of ``year``: revenue, the calendar month before and the unrounded growth."""
    out = _with_shift(m, f"{year}-01", f"{year}-12", 1, "prev_revenue")
    return out.select(month_key("month").alias("year_month"), "revenue", "prev_revenue",
                      fraction(zero_if_null("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("mom_growth"))


def _product_totals(m: Model) -> DataFrame:
    """Completed rows reduced per product id, then named; unknown products drop out with the names."""
    by_id = sales_with_revenue(m).groupBy("product_id").agg(
        F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))
    return by_id.join(sized_broadcast(catalogue(m)), "product_id", "inner")


def category_product_tree(m: Model) -> DataFrame:
    """Revenue by (category, product name), category subtotals and a grand total (levels 0, 1, 2)."""
    g = _product_totals(m).rollup("category", "product_name").agg(
        total("rev").alias("revenue"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return g.select(level.cast("int").alias("level"), "category", "product_name", "revenue")


def top_products_table(m: Model) -> DataFrame:
    """Every product name: completed revenue (NULL as 0), units sold and dense revenue rank."""
    g = _product_totals(m).groupBy("product_name").agg(sum_or_zero("rev").alias("revenue"),
                                                        F.sum("units").cast("long").alias("units"))
    return g.withColumn("dense_rank", F.dense_rank().over(Window.orderBy(F.col("revenue").desc())))


def product_revenue_vs_orders(m: Model) -> DataFrame:
    """Every product name: completed revenue and order rows."""
    return _product_totals(m).groupBy("product_name").agg(total("rev").alias("revenue"),
                                                           F.sum("n").cast("long").alias("orders"))


def region_scorecard(m: Model, category: str = "Software") -> DataFrame:
    """Under a product-category slicer: revenue, orders and share of all regions per sale region."""
    cats = catalogue(m).filter(F.col("category") == F.lit(category)).select("product_id")
    df = sales_with_revenue(m).join(sized_broadcast(cats), "product_id", "left_semi")
    g = df.groupBy(canonical_region("region").alias("region")).agg(sum_or_zero("revenue").alias("revenue"),
                                                                  F.count(F.lit(1)).alias("orders"))
    grand = F.sum("revenue").over(Window.partitionBy())
    return g.withColumn("share", F.coalesce(fraction("revenue", grand), F.lit(0.0)))


def regional_trend(m: Model) -> DataFrame:
    """Completed revenue per (year_month, canonical sale region)."""
    df = sales_with_revenue(m)
    return df.groupBy(month_key(month_start("order_date")).alias("year_month"),
                      canonical_region("region").alias("region")).agg(total("revenue").alias("revenue"))


def region_vs_target(m: Model, month: str = "2024-11", target: Decimal = Decimal("1500000.00"),
                     regions=("North", "South", "East", "West", "Central")) -> DataFrame:
    """Each canonical sale region's revenue in ``month`` against a fixed per-region target."""
    lo, hi = month_range(month, month)
    df = sales_with_revenue(m, lo=lo, hi=hi)
    g = df.groupBy(canonical_region("region").alias("region")).agg(sum_or_zero("revenue").alias("revenue"))
    sel = m.spark.createDataFrame([(r,) for r in regions], "region string")
    out = sel.join(g, "region", "left")
    t = F.lit(target).cast(TOTAL)
    return out.select("region", zero_if_null("revenue").alias("revenue"), t.alias("target"),
                      fraction(zero_if_null("revenue"), t).alias("attainment"))


def _leader_by_name(by_id: DataFrame, key: str, dim: DataFrame, name: str, period: str) -> DataFrame:
    """Per period ``_p``, the ``name`` with the largest revenue from per-id totals ``rev``; ids
    missing from ``dim`` drop out, namesakes merge and ties go to the smallest name."""
    named = by_id.join(sized_broadcast(dim.select(key, name)), key, "inner")
    g = named.groupBy("_p", name).agg(F.sum("rev").alias("rev")).filter(F.col("rev").isNotNull())
    w = Window.partitionBy("_p").orderBy(F.col("rev").desc(), F.col(name).asc())
    return g.withColumn("_n", F.row_number().over(w)).filter("_n = 1").select("_p", F.col(name).alias(period))


def kpi_comparison(m: Model, month: str = "2024-12") -> DataFrame:
    """Five KPI rows for a month, the month before and the year to date, as display strings:
    Total Revenue, Total Orders, Avg Order Value, Top Salesperson, Top Product."""
    cur = parse_month(month)
    prev, nxt = add_months(cur, -1), add_months(cur, 1)
    y0 = dt.date(cur.year, 1, 1)
    lo = min(prev, y0)
    df = sales_with_revenue(m, lo=lo, hi=nxt)
    in_cur = F.col("order_date") >= F.lit(cur)
    in_prev = (F.col("order_date") >= F.lit(prev)) & (F.col("order_date") < F.lit(cur))
    in_ytd = F.col("order_date") >= F.lit(y0)
    # Each row is tagged with every period it belongs to (a month can lie in the year too).
    tagged = df.select("*", F.explode(F.array_compact(F.array(
        F.when(in_cur, F.lit("c")), F.when(in_prev, F.lit("p")), F.when(in_ytd, F.lit("y"))))).alias("_p"))
    # One scan and one aggregation give the period totals and the per-person and per-product
    # totals the leaders are picked from.
    sets = tagged.groupingSets([["_p"], ["_p", "salesperson_id"], ["_p", "product_id"]],
                               "_p", "salesperson_id", "product_id").agg(
        sum_or_zero("revenue").alias("rev"), F.count(F.lit(1)).alias("n"),
        F.sum("revenue").alias("s"), F.count("revenue").alias("k"),
        F.grouping_id().alias("_g"))
    # The totals are small and feed three branches: stored once, the fact is read once.
    checkpoint_root(m.spark)
    sets = sets.checkpoint(eager=True)
    stats = sets.filter(F.col("_g") == 3).select("_p", "rev", "n", "s", "k")
    sp = _leader_by_name(sets.filter(F.col("_g") == 1).select("_p", "salesperson_id", F.col("s").alias("rev")),
                         "salesperson_id", people(m), "salesperson", "top")
    pr = _leader_by_name(sets.filter(F.col("_g") == 2).select("_p", "product_id", F.col("s").alias("rev")),
                         "product_id", catalogue(m), "product_name", "top")
    periods = m.spark.createDataFrame([("c",), ("p",), ("y",)], "_p string")
    s = (periods.join(stats, "_p", "left")
         .join(sp.withColumnRenamed("top", "top_sp"), "_p", "left")
         .join(pr.withColumnRenamed("top", "top_pr"), "_p", "left"))
    # One row holding all three periods side by side.
    wide = s.groupBy().pivot("_p", ["c", "p", "y"]).agg(
        F.first("rev").alias("rev"), F.first("n").alias("n"), F.first("s").alias("s"), F.first("k").alias("k"),
        F.first("top_sp").alias("sp"), F.first("top_pr").alias("pr"))

    def pct(cur_v: Column, prev_v: Column) -> Column:
        g = round_ratio(cur_v - prev_v, prev_v, places=2, times=100, dtype="decimal(38,2)")
        return (F.when(prev_v.isNull() | (prev_v == 0), F.lit("N/A"))
                 .when(g > 0, F.concat(F.lit("+"), g.cast("string"), F.lit("%")))
                 .when(g < 0, F.concat(g.cast("string"), F.lit("%")))
                 .otherwise(F.lit("0.00%")))

    def avg(p: str) -> Column:
        return zero_if_null(round_ratio(F.col(f"{p}_s"), F.col(f"{p}_k"), places=2, dtype="decimal(22,2)"))

    # Growth of averages from exact sums and counts: (S1/k1 - S0/k0) / (S0/k0) = (S1 k0 - S0 k1) / (S0 k1).
    avg_num = F.col("c_s") * F.col("p_k") - F.col("p_s") * F.col("c_k")
    avg_den = F.col("p_s") * F.col("c_k")
    avg_change = (F.when(F.col("p_s").isNull() | (F.col("p_s") == 0) | (F.col("c_k") == 0), F.lit("N/A"))
                  .otherwise(pct(avg_num + avg_den, avg_den)))

    def name(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    rows = [
        F.struct(F.lit("Total Revenue").alias("metric"), dollars("c_rev").alias("current_month"),
                 dollars("p_rev").alias("previous_month"), pct(F.col("c_rev"), F.col("p_rev")).alias("mom_change"),
                 dollars("y_rev").alias("ytd_total")),
        F.struct(F.lit("Total Orders").alias("metric"), grouped_integer(F.coalesce("c_n", F.lit(0))).alias("current_month"),
                 grouped_integer(F.coalesce("p_n", F.lit(0))).alias("previous_month"),
                 pct(F.coalesce("c_n", F.lit(0)).cast("decimal(20,0)"),
                     F.coalesce("p_n", F.lit(0)).cast("decimal(20,0)")).alias("mom_change"),
                 grouped_integer(F.coalesce("y_n", F.lit(0))).alias("ytd_total")),
        F.struct(F.lit("Avg Order Value").alias("metric"), dollars(avg("c")).alias("current_month"),
                 dollars(avg("p")).alias("previous_month"), avg_change.alias("mom_change"),
                 dollars(avg("y")).alias("ytd_total")),
        F.struct(F.lit("Top Salesperson").alias("metric"), name("c_sp").alias("current_month"),
                 name("p_sp").alias("previous_month"), F.lit("—").alias("mom_change"),
                 name("y_sp").alias("ytd_total")),
        F.struct(F.lit("Top Product").alias("metric"), name("c_pr").alias("current_month"),
                 name("p_pr").alias("previous_month"), F.lit("—").alias("mom_change"),
                 name("y_pr").alias("ytd_total")),
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def regional_breakdown(m: Model, year: int = 2024) -> DataFrame:
    """Per canonical sale region in ``year``: revenue, orders, average and rank over sales of
    known salespersons and products, and the leading salesperson (ties to the smaller id)."""
    df = sales_with_revenue(m, year=year).withColumn("region", canonical_region("region"))
    both = known_both(df, m)
    g = both.groupBy("region").agg(total("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"),
                                   average("revenue").alias("avg_order_value"))
    by = known_people(df, m).groupBy("region", "salesperson_id").agg(F.sum("revenue").alias("rev"))
    w = Window.partitionBy("region").orderBy(F.col("rev").desc_nulls_last(), F.col("salesperson_id"))
    top = (by.filter(F.col("rev").isNotNull()).withColumn("_n", F.row_number().over(w)).filter("_n = 1")
             .join(sized_broadcast(people(m).select("salesperson_id", "salesperson")), "salesperson_id", "inner")
             .select(F.col("region").alias("_r"), F.col("salesperson").alias("top_salesperson")))
    out = g.join(top, g["region"].eqNullSafe(top["_r"]), "left").drop("_r")
    return out.select("region", "total_revenue", "total_orders", "avg_order_value", "top_salesperson",
                      F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())).alias("region_rank"))


__all__ = [
    "executive_cards", "monthly_trend", "revenue_by_dimension", "top_salespeople_table", "mom_waterfall",
    "category_product_tree", "top_products_table", "product_revenue_vs_orders", "region_scorecard",
    "regional_trend", "region_vs_target", "kpi_comparison", "regional_breakdown",
]
