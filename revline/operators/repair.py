"""Rebuilding a stored sales fact so that it keeps the rules new orders are held to.

A fact that was filled before its rules were declared may hold repeated orders, unknown
references and free-text labels.  The repair keeps one valid row of each order number and
quarantines every other row with the reason, so no stored row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions.labels import canonical_region, canonical_status
from revline.functions.money import revenue_of
from revline.operators.base import BROADCAST_LIMIT, key_bytes
from revline.operators.ingest import validate_intake
from revline.session import checkpoint_root
from revline.sources.tables import Model

REPEATED = "repeated order_id"


def judged_sales(m: Model) -> DataFrame:
    """The stored sales with ``reason``: the rules a row breaks, or NULL for a row to keep.

    Of the valid rows of one order number, the lowest id is kept.  Only the order numbers that
    repeat are stored and matched back, so the fact is not shuffled while they are few, and an
    order number stored very often is counted before the shuffle.
    """
    checked = validate_intake(m, m.sales)
    valid = F.size("reasons") == 0
    checkpoint_root(m.spark)
    repeated = (checked.filter(valid).groupBy("order_id").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1").select("order_id", "_first").checkpoint(eager=True))
    reason = (F.when(~valid, F.array_join("reasons", "; "))
              .when(F.col("id") > F.col("_first"), F.lit(REPEATED)))
    # Measured, as the estimate for a stored aggregate goes by the size of the whole fact.
    few = key_bytes(repeated, "order_id") <= BROADCAST_LIMIT
    return (checked.join(F.broadcast(repeated) if few else repeated, "order_id", "left")
            .withColumn("reason", reason).drop("reasons", "_first"))


def repair_sales_fact(m: Model, out_path: str, quarantine_path: str) -> DataFrame:
    """Writes the repaired fact to ``out_path`` and every other row, as stored, to
    ``quarantine_path``; returns the repaired fact.  Repairing the result changes nothing."""
    judged = judged_sales(m)
    kept = judged.filter(F.col("reason").isNull()).select(
        "id", "order_id", "salesperson_id", "product_id", "quantity", "unit_price", "discount_pct",
        revenue_of().alias("revenue"), "order_date", canonical_region("region").alias("region"),
        canonical_status("status").alias("status"), "created_at")
    kept.write.mode("overwrite").parquet(out_path)
    (judged.filter(F.col("reason").isNotNull()).select(*m.sales.columns, "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    return m.spark.read.schema(kept.schema).parquet(out_path)
