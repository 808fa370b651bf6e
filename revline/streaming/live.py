"""Live month revenue: a streaming aggregate that stays current as sales rows arrive.

Rows are grouped by the month of their order date, not their arrival, so a row
stored months late updates the month it belongs to.  The aggregate keeps one
state row per month (bounded by the calendar), emits only the months a
micro-batch changed (update mode), and upserts them into a sink partitioned by
month with dynamic overwrite.  The state store and the sink writes are both
keyed by month, so replaying a micro-batch after a restart rewrites the same
values instead of counting rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.functions.calendar import month_key, month_start
from revline.functions.labels import is_completed
from revline.functions.money import revenue_of
from revline.schemas import SALES_ORDERS, TOTAL

COLUMNS = ["report_month", "total_revenue", "total_orders", "null_revenue_orders"]


def month_revenue_stream(rows: DataFrame) -> DataFrame:
    """The running per-month aggregate of a (streaming) sales DataFrame."""
    df = rows.filter(is_completed("status")).withColumn("revenue", revenue_of())
    return df.groupBy(month_key(month_start("order_date")).alias("report_month")).agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(F.col("revenue").isNull(), 1)).alias("null_revenue_orders"))


def _upsert(sink: str):
    def run(batch: DataFrame, epoch: int) -> None:
        (batch.select(*COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("report_month").parquet(sink))
    return run


def live_month_revenue(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       files_per_batch: int = 1, timeout: float | None = None) -> DataFrame:
    """Streams the sales files under ``source_dir`` (oldest first) into per-month totals at
    ``sink`` and returns the sink's contents once the files present at start are processed."""
    stream = (spark.readStream.schema(SALES_ORDERS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    q = (month_revenue_stream(stream).writeStream.outputMode("update").foreachBatch(_upsert(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination(timeout)
    if q.isActive:
        q.stop()
    if q.exception():
        raise q.exception()
    schema = "total_revenue decimal(22,2), total_orders bigint, null_revenue_orders bigint, report_month string"
    return spark.read.schema(schema).parquet(sink).select(*COLUMNS)
