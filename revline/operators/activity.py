"""Who and what is selling: runs of rising months, and how many sellers and products were active in a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions.calendar import in_range, month_key, month_range, month_start, months_frame, parse_month
from revline.functions.labels import is_completed
from revline.functions.money import sum_or_zero, zero_if_null
from revline.operators.base import sales_with_revenue
from revline.schemas import TOTAL
from revline.sources.tables import Model


def seller_streaks(m: Model, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """The longest run of months in which each salesperson's revenue rose on the calendar month before.

    Salespersons with a completed sale in the period are shown, those without any rise with a run of 0.  A month
    without sales counts as zero and ends a run, even after a month of refunds; the first month serves as a
    comparison only.  Of runs equally long the latest is shown.  ``current_streak`` is the length of the run that ``last`` belongs to.
    """
    lo, hi = month_range(first, last)
    sold = (sales_with_revenue(m, lo=lo, hi=hi).filter(F.col("salesperson_id").isNotNull())
            .groupBy("salesperson_id", month_start("order_date").alias("month")).agg(sum_or_zero("revenue").alias("revenue")))
    # At most one row a month for each salesperson is left for the windows.
    order = Window.partitionBy("salesperson_id").orderBy("month")
    follows = F.coalesce(F.lag("month").over(order) == F.add_months("month", -1), F.lit(False))
    steps = sold.withColumn("follows", follows).withColumn(
        "gain", F.col("revenue") - F.when(F.col("follows"), F.lag("revenue").over(order)).otherwise(F.lit(0)))
    rose = (F.col("gain") > 0) & (F.col("month") > F.lit(lo))
    steps = steps.withColumn("rose", rose).withColumn(
        "run", F.sum(F.when(F.col("rose") & F.col("follows"), 0).otherwise(1)).over(order))
    runs = steps.groupBy("salesperson_id", "run").agg(
        F.count(F.when(F.col("rose"), 1)).alias("months"), F.max(F.when(F.col("rose"), F.col("month"))).alias("to"),
        F.min(F.when(F.col("rose"), F.col("month"))).alias("since"), zero_if_null(F.sum(F.when(F.col("rose"), F.col("gain")))).alias("gain"))
    latest = F.max(F.when(F.col("to") == F.lit(parse_month(last)), F.col("months")))
    return runs.groupBy("salesperson_id").agg(
        F.max(F.struct("months", "to", "since", "gain")).alias("best"), F.coalesce(latest, F.lit(0)).alias("current_streak")).select(
        "salesperson_id", F.col("best.months").alias("longest_streak"), month_key("best.since").alias("first_month"),
        month_key("best.to").alias("last_month"), F.col("best.gain").cast(TOTAL).alias("revenue_gain"), "current_streak")


def store_activity(m: Model, path: str, first: str = "2023-01", last: str = "2024-12") -> None:
    """Stores which salespersons and products had completed sales in each month, as bitmaps of their ids.

    A bitmap covers 32,768 ids, so its size depends on the dimension and not on the number of sales.  Only the
    given months' partitions are written.
    """
    lo, hi = month_range(first, last)
    sales = m.sales.filter(in_range("order_date", lo, hi) & is_completed("status"))
    ids = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("salesperson", "product")))
    # Distinct ids first: repeats are dropped before the shuffle.
    active = sales.select(month_key("order_date").alias("report_month"), F.inline(ids)).filter(F.col("id").isNotNull()).distinct()
    (active.groupBy("report_month", "kind", F.bitmap_bucket_number("id").alias("bucket"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("report_month").parquet(path))


def active_by_period(m: Model, path: str, first: str = "2023-01", last: str = "2024-12", spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """How many different salespersons and products sold in the 1, 3 and 12 months up to each month.

    Counts of single months can't be added up, as most sellers sell in many of them; their stored bitmaps can be
    united, so no sale is read again and the counts are exact.  Periods that begin before ``first`` are left out.
    """
    stored = m.spark.read.schema("kind string, bucket long, ids binary, report_month string").parquet(path)
    periods = months_frame(m.spark, first, last, "end").withColumn("period_months", F.explode(F.lit(list(spans)))).filter(
        F.add_months("end", 1 - F.col("period_months")) >= F.lit(parse_month(first)))
    parts = periods.withColumn("back", F.explode(F.sequence(F.lit(0), F.col("period_months") - 1)))
    parts = parts.withColumn("report_month", month_key(F.add_months("end", -F.col("back"))))
    united = parts.join(stored, "report_month").groupBy("end", "period_months", "kind", "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    counts = united.groupBy("end", "period_months").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("ids"))).alias(kind) for kind in ("salesperson", "product")))
    return periods.join(counts, ["end", "period_months"], "left").select(
        month_key("end").alias("report_month"), "period_months",
        *(F.coalesce(kind, F.lit(0)).cast("long").alias(f"active_{kind}s") for kind in ("salesperson", "product")))
