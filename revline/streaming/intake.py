"""Streaming order load: intake files become rows of the sales table micro-batch by micro-batch.

Each micro-batch applies the batch load's rules (validation, quarantine, first
arrival per order number, skip stored order numbers).  Its new orders are first
written to a log partitioned by ``load_epoch`` and then appended to the sales
table.  A micro-batch replayed after a crash takes its orders from the log and
appends only those that did not reach the sales table, so a stop at any point
neither loses nor repeats an order.  Ids are the stored maximum at the start of
the run plus the intake ``seq``, which is unique, so batch loads before or after the
stream never meet them.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from revline.functions.calendar import utc
from revline.functions.labels import canonical_region, canonical_status
from revline.functions.money import revenue_of
from revline.operators.ingest import first_arrivals, unseen, validate_intake
from revline.schemas import ORDER_INTAKE, REVENUE, SALES_ORDERS
from revline.sources.tables import Model

OUTPUT_COLUMNS = ["id", "order_id", "salesperson_id", "product_id", "quantity", "unit_price", "discount_pct",
                  "revenue", "order_date", "region", "status"]
LOG = StructType([*SALES_ORDERS.fields, StructField("revenue", REVENUE), StructField("load_epoch", LongType())])


def _logged(spark: SparkSession, path: str) -> DataFrame:
    """Orders added so far; none before the first one."""
    try:
        return spark.read.schema(LOG).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LOG)


def _write_epoch(rows: DataFrame, epoch: int, path: str) -> None:
    (rows.withColumn("load_epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_epoch").parquet(path))


def _load_epoch(m: Model, sales_path: str, log_path: str, quarantine_path: str, base_max: int, now: dt.datetime | None):
    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        sales = spark.read.schema(SALES_ORDERS).parquet(sales_path)
        logged = _logged(spark, log_path).filter(F.col("load_epoch") == epoch)
        if logged.isEmpty():
            checked = validate_intake(m, batch)
            bad = checked.filter(F.size("reasons") > 0).withColumn("reason", F.array_join("reasons", "; "))
            _write_epoch(bad.drop("reasons"), epoch, quarantine_path)
            good = first_arrivals(checked.filter(F.size("reasons") == 0).drop("reasons"))
            fresh = unseen(good, sales, keys_from=batch).withColumns({
                "id": F.lit(base_max) + F.col("seq"), "revenue": revenue_of(), "region": canonical_region("region"),
                "status": canonical_status("status"), "created_at": F.lit(utc(now)).cast("timestamp")})
            _write_epoch(fresh.select(*SALES_ORDERS.fieldNames(), "revenue"), epoch, log_path)
            new = _logged(spark, log_path).filter(F.col("load_epoch") == epoch)
        else:  # replayed: part of these orders, or all, may be stored already
            new = unseen(logged, sales)
            new = new.checkpoint(eager=True)
        new.select(*SALES_ORDERS.fieldNames()).write.mode("append").parquet(sales_path)
    return run


def stream_order_intake(m: Model, source_dir: str, sales_path: str, log_path: str, quarantine_path: str,
                        checkpoint: str, files_per_batch: int = 16, timeout: float | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Loads every intake file under ``source_dir`` into the sales table at ``sales_path`` as a stream
    and returns all orders it has added, from ``log_path``.

    Files are taken oldest first, up to ``files_per_batch`` per micro-batch: each micro-batch
    reads the stored order numbers once, so a stream that catches up takes many files at a time.
    Progress is kept in ``checkpoint``, so a restarted stream continues where it stopped.  Runs
    until the files present at start are processed.
    """
    base_max = m.spark.read.schema(SALES_ORDERS).parquet(sales_path).agg(F.max("id")).first()[0] or 0
    stream = (m.spark.readStream.schema(ORDER_INTAKE).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    q = (stream.writeStream.foreachBatch(_load_epoch(m, sales_path, log_path, quarantine_path, base_max, now))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination(timeout)
    if q.isActive:
        q.stop()
    if q.exception():
        raise q.exception()
    return _logged(m.spark, log_path).select(*OUTPUT_COLUMNS)


__all__ = ["stream_order_intake"]
