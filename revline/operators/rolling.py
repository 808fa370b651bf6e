"""Month-end summaries kept current from each load's own orders, without reading the sales table again.

Every load stores the totals of the orders it added, in a partition of its own.  Totals add up, so the
summary of any month is the sum of a few small rows from each load, leaders included.  A load that is
repeated replaces its own partition and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions.calendar import add_months, months_frame, parse_month
from revline.functions.money import total
from revline.operators.base import sales_with_revenue
from revline.operators.ingest import added_rows
from revline.operators.monthly import report_from_totals, report_totals
from revline.session import checkpoint_root
from revline.sources.tables import Model

KEYS = ["month", "salesperson_id", "product_id", "level"]
COLUMNS = ("month date, salesperson_id long, product_id long, done_revenue decimal(22,2), done_orders long, done_priced long, "
           "revenue decimal(22,2), level int, load string")


def store_load(orders: DataFrame, totals_path: str, load: str) -> None:
    """Stores the totals of ``orders`` (with ``revenue``) under the name ``load``, in place of any stored under it before."""
    (report_totals(orders).withColumn("load", F.lit(load)).write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("load").parquet(totals_path))


def current_report(m: Model, totals_path: str, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """The summary row of every month from ``first`` to ``last``, from the totals of all loads."""
    lo, hi = parse_month(first), parse_month(last)
    loads = m.spark.read.schema(COLUMNS).parquet(totals_path).filter(F.col("month").between(add_months(lo, -1), hi))
    sums = loads.groupBy(*KEYS).agg(total("done_revenue").alias("done_revenue"), F.sum("done_orders").alias("done_orders"),
                                    F.sum("done_priced").alias("done_priced"), total("revenue").alias("revenue"))
    wanted = sorted(r.month for r in months_frame(m.spark, first, last).collect())
    checkpoint_root(m.spark)
    return report_from_totals(m, sums.checkpoint(eager=True), wanted).drop("month")


def report_with_waiting_orders(m: Model, totals_path: str, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """The month-end summaries as they will read once the waiting orders are loaded.

    The sales table's own totals are stored first; the valid new orders then add theirs.  Nothing is loaded.
    """
    store_load(sales_with_revenue(m, completed_only=False), totals_path, "stored sales")
    store_load(added_rows(m, m.order_intake)[0], totals_path, "waiting orders")
    return current_report(m, totals_path, first, last)
