"""Order-level ledgers: running totals, revenue ranks and percentile flags.

These are the reports whose literal SQL form -- a window over a whole year or
month of orders -- would put that period into a single task.  They are built
on ``running_sum`` instead, which keeps every step spread over balanced range partitions.  The exact percentile is located from the
histogram of distinct revenues with the same running counts, so it needs no
per-group buffer of values either.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions.calendar import month_key, month_range, month_start
from revline.functions.labels import canonical_region
from revline.functions.money import cents, from_cents
from revline.operators.base import sales_with_revenue, with_people, with_products
from revline.operators.prefix import running_sum
from revline.schemas import REVENUE, TOTAL
from revline.sources.tables import Model

_ORDER = ("order_date", "order_id", "id")


def running_revenue(m: Model) -> DataFrame:
    """Per completed order of a known salesperson and product: the year-to-date running revenue
    (ordered by order_date, order_id, id) and the order's month total."""
    df = with_products(with_people(sales_with_revenue(m), m), m).select(
        "id", "order_id", "salesperson", "product_name", "order_date", "revenue",
        F.year("order_date").alias("_year"), month_start("order_date").alias("_month"))
    run = running_sum(df, cents("revenue"), [F.col(c) for c in _ORDER], ["_year"], out="_ytd")
    months = df.groupBy("_month").agg(F.sum("revenue").cast(TOTAL).alias("month_total"))
    out = run.join(F.broadcast(months), "_month", "left")
    return out.select("id", "order_id", "salesperson", "product_name", "order_date", "revenue",
                      from_cents("_ytd").alias("ytd_running_total"), "month_total")


def value_counts(df: DataFrame, value: str, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """How many rows of a group have each distinct ``value`` (``_k``), and the same table with the
    number of rows that have it or a larger one (``_upto``); NULL comes last.

    A value's rank is 1 + ``_upto`` - ``_k``.
    """
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    return hist, running_sum(hist, F.col("_k"), [F.col(value).desc_nulls_last()], by, out="_upto")


def exact_percentile(hist: DataFrame, counted: DataFrame, value: str, p: float, by: list[str]) -> DataFrame:
    """Per group of ``by``: the ``p`` percentile of non-null ``value``, linearly interpolated
    between the order statistics at 0-based positions floor(p(n-1)) and ceil(p(n-1)).

    Takes both tables of ``value_counts``, so it is exact without buffering a group's values
    in one task.
    """
    sizes = hist.filter(F.col(value).isNotNull()).groupBy(*by).agg(F.sum("_k").alias("_n"))
    # The position p(n-1) in exact decimal arithmetic, so floor and ceil are never off by one.
    at = F.lit(Decimal(str(p))).cast("decimal(20,18)") * (F.col("_n") - 1).cast("decimal(20,0)")
    pos = sizes.select(*by, "_n", F.floor(at).cast("long").alias("_lo"), F.ceil(at).cast("long").alias("_hi"),
                       (at - F.floor(at)).cast("decimal(20,18)").alias("_frac"))
    known = counted.filter(F.col(value).isNotNull()).join(F.broadcast(pos), by, "inner")
    start = F.col("_n") - F.col("_upto")

    def covers(c: str):
        # The value at ascending 0-based position c is the one whose range [start, start + k) holds c.
        return (start <= F.col(c)) & (F.col(c) < start + F.col("_k"))

    lo = known.filter(covers("_lo")).select(*by, F.col(value).alias("_vlo"), "_frac")
    hi = known.filter(covers("_hi")).select(*by, F.col(value).alias("_vhi"))
    interp = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    return lo.join(hi, by, "inner").select(*by, interp.alias("percentile"))


def month_order_ledger(m: Model, month: str = "2024-12", p: float = 0.9) -> DataFrame:
    """The month's completed orders of known salespersons and products: running total by
    (order_date, order_id, id), revenue rank with gaps, and a flag for revenue strictly above
    the month's interpolated ``p`` percentile.

    The rank and the percentile share one histogram of distinct revenues and one running
    count over it.
    """
    lo, hi = month_range(month, month)
    df = with_products(with_people(sales_with_revenue(m, lo=lo, hi=hi), m), m).select(
        "id", "order_id", "salesperson", "product_name", "category",
        canonical_region("region").alias("region"), "revenue", "order_date",
        month_start("order_date").alias("_month"))
    run = running_sum(df, cents("revenue"), [F.col(c) for c in _ORDER], ["_month"], out="_run")
    hist, counted = value_counts(df, "revenue", ["_month"])
    ranks = counted.select(F.col("_month").alias("_rm"), F.col("revenue").alias("_rv"),
                           (F.col("_upto") - F.col("_k") + 1).cast("int").alias("order_rank"))
    pct = exact_percentile(hist, counted, "revenue", p, ["_month"])
    ranked = run.join(ranks, (run["_month"] == ranks["_rm"]) & run["revenue"].eqNullSafe(ranks["_rv"]), "inner")
    out = ranked.join(F.broadcast(pct), "_month", "left")
    return out.select("id", "order_id", "salesperson", "product_name", "category", "region", "revenue",
                      "order_date", from_cents("_run").alias("running_total"), "order_rank",
                      F.coalesce(F.col("revenue") > F.col("percentile"), F.lit(False)).alias("is_top_decile"))


def approx_top_decile_flag(m: Model, p: float = 0.9, accuracy: int = 10000) -> DataFrame:
    """Per month: completed orders with revenue, an approximate ``p`` percentile of revenue
    (rank error about n / ``accuracy``) and the exact number of orders strictly above it.

    ``percentile_approx`` keeps a bounded sketch per month and merges sketches across
    partitions, so months of any size fit in memory.
    """
    df = sales_with_revenue(m).filter(F.col("revenue").isNotNull()).withColumn("_month", month_start("order_date"))
    th = df.groupBy("_month").agg(F.percentile_approx("revenue", p, accuracy).cast(REVENUE).alias("threshold"))
    return (df.join(F.broadcast(th), "_month", "inner").groupBy("_month", "threshold")
            .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("revenue") > F.col("threshold"), 1)).alias("flagged"))
            .select(month_key("_month").alias("report_month"), "orders", "threshold", "flagged"))
