"""Month-end close: summary rows upserted into the stored report cache.

The cache is a Parquet table partitioned by ``report_month``.  An upsert
writes only the partitions of the months it recomputes, with dynamic partition
overwrite, so every other month's files stay untouched.  New rows are computed
and materialised before anything is overwritten, because a month's growth
depends on the month before it and ids depend on the rows already stored.
Plain Parquet has no transactions, so one writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revline.functions.calendar import add_months, month_key, months_frame, utc
from revline.functions.labels import is_completed
from revline.functions.money import total
from revline.operators.ingest import load_order_batch
from revline.operators.monthly import monthly_report_rows
from revline.schemas import REPORT_CACHE, SALES_ORDERS
from revline.sources.tables import Model

CACHE_COLUMNS = [f.name for f in REPORT_CACHE.fields]


def read_report_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored cache, in declared column order."""
    return spark.read.schema(REPORT_CACHE).parquet(path).select(*CACHE_COLUMNS)


def store_report_cache(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes cache rows partitioned by report_month; with ``overwrite`` only their months are replaced."""
    (df.select(*CACHE_COLUMNS).repartition("report_month").write
       .option("partitionOverwriteMode", "dynamic").mode(mode)
       .partitionBy("report_month").parquet(path))


def _with_ids(rows: DataFrame, cache: DataFrame, now: dt.datetime) -> DataFrame:
    """Keeps the stored id of a replaced month; new months get ids above max(id), in month order."""
    ids = cache.select("report_month", F.col("id").alias("_old_id"))
    top = F.coalesce(cache.agg(F.max("id")).scalar(), F.lit(0))
    joined = rows.join(ids, "report_month", "left")
    fresh = F.sum(F.when(F.col("_old_id").isNull(), 1).otherwise(0)).over(
        Window.orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0))
    return (joined.withColumn("id", F.coalesce(F.col("_old_id"), top + fresh))
                  .withColumn("generated_at", F.lit(utc(now)).cast("timestamp"))
                  .select(*CACHE_COLUMNS))


def _upsert(m: Model, cache_path: str, months: DataFrame, now: dt.datetime) -> DataFrame:
    return _upsert_rows(m, cache_path, monthly_report_rows(m, months).drop("month"), now)


def _upsert_rows(m: Model, cache_path: str, rows: DataFrame, now: dt.datetime) -> DataFrame:
    cache = read_report_cache(m.spark, cache_path)
    # Materialise before overwriting: the rows read the cache (ids) and the fact.
    new = _with_ids(rows, cache, now).checkpoint(eager=True)
    store_report_cache(new, cache_path)
    return read_report_cache(m.spark, cache_path)


def close_month_report(m: Model, cache_path: str, as_of: dt.date = dt.date(2024, 12, 1),
                       now: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Builds the summary row of the calendar month before ``as_of``, upserts it into the cache at
    ``cache_path`` and returns the whole new cache.  A rerun gives the same cache but generated_at."""
    month = add_months(as_of, -1)
    months = m.spark.range(1).select(F.lit(month).alias("month"))
    return _upsert(m, cache_path, months, now)


def stale_months(m: Model, cache: DataFrame, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Months from ``first`` to ``last`` with no cache row, or with a sale stored (created_at)
    after the cached row was generated, or with a sale whose created_at is unknown."""
    months = months_frame(m.spark, first, last)
    arrivals = m.sales.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.max("created_at").alias("_last_in"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("_unknown"))
    cached = cache.select(F.to_date(F.concat(F.col("report_month"), F.lit("-01"))).alias("month"), "generated_at")
    j = months.join(arrivals, "month", "left").join(cached, "month", "left")
    stale = (F.col("generated_at").isNull() | (F.col("_unknown") > 0)
             | (F.col("_last_in") > F.col("generated_at")))
    return j.filter(stale).select("month")


def restate_late_months(m: Model, cache_path: str, now: dt.datetime = dt.datetime(2025, 1, 1),
                        first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Re-closes every stale month and the month after each (whose growth depends on it), within
    ``first``..``last``, upserts them into the cache and returns the whole new cache."""
    cache = read_report_cache(m.spark, cache_path)
    stale = stale_months(m, cache, first, last)
    following = stale.select(F.add_months("month", 1).alias("month"))
    span = months_frame(m.spark, first, last)
    affected = stale.unionByName(following).distinct().join(span, "month", "left_semi")
    return _upsert(m, cache_path, affected, now)


def restate_cascade(m: Model, cache_path: str, month: str = "2023-03", last: str = "2024-12",
                    now: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Re-closes ``month`` and then each month after it, up to ``last``, for as long as the month has
    no stored row or its growth differs from the stored one; returns the whole new cache."""
    rows = monthly_report_rows(m, months_frame(m.spark, month, last)).drop("month")
    stored = read_report_cache(m.spark, cache_path).select("report_month", F.col("mom_growth_pct").alias("_stored"))
    settled = (rows.join(stored, "report_month")
               .filter((F.col("report_month") > month) & F.col("mom_growth_pct").eqNullSafe(F.col("_stored"))))
    end = settled.agg(F.min("report_month")).first()[0]
    return _upsert_rows(m, cache_path, rows if end is None else rows.filter(F.col("report_month") < end), now)


def month_end_run(m: Model, intake: DataFrame, sales_path: str, cache_path: str, quarantine_path: str,
                  now: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Loads the waiting orders into the fact at ``sales_path``, then re-closes every month they touch
    and the month after each, if that one is over at ``now``, in the cache at ``cache_path``.

    Returns what changed: for each month with added orders their number and completed revenue, and
    the month's new totals and growth.  A rerun adds no order and returns no row; months left open by a
    run that stopped between the load and the close are found by ``restate_late_months``.
    """
    added = load_order_batch(m, intake, sales_path, quarantine_path, now).added
    changes = (added.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders_added"),
        total(F.when(is_completed("status"), F.col("revenue"))).alias("revenue_added"))).checkpoint(eager=True)
    following = (changes.select(F.add_months("month", 1).alias("month"))
                 .filter(F.col("month") < F.lit(add_months(utc(now).date(), 0))))
    loaded = m.with_tables(sales=m.spark.read.schema(SALES_ORDERS).parquet(sales_path))
    cache = _upsert(loaded, cache_path, changes.select("month").unionByName(following), now)
    return changes.withColumn("report_month", month_key("month")).join(cache, "report_month").select(
        "report_month", "orders_added", "revenue_added", "total_revenue", "total_orders", "mom_growth_pct")


__all__ = ["read_report_cache", "store_report_cache", "close_month_report", "stale_months",
           "restate_late_months", "restate_cascade", "month_end_run"]
