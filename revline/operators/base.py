"""Building blocks shared by the reports: cleaned dimensions, the revenue-bearing fact and joins.

Dimension joins are equi-joins on the surrogate key.  A dimension is broadcast
only when the optimizer's size estimate of the (projected, filtered) dimension
is below ``BROADCAST_LIMIT``; otherwise Spark plans a shuffle join, and AQE may
still switch to a broadcast at run time once the real size is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.functions.calendar import in_range, year_range
from revline.functions.labels import canonical_category, canonical_region, is_completed
from revline.functions.money import revenue_of
from revline.sources.tables import Model

# Largest estimated size, in bytes, of a side that is broadcast on purpose.
BROADCAST_LIMIT = 64 * 1024 * 1024

# What a broadcast key takes at least beside its text.
ROW_BYTES = 32


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``'s result, from file and column statistics."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    # py4j hands small BigInt values over as Python ints and others as Java objects.
    return size if isinstance(size, int) else int(size.toString())


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is at most ``limit`` bytes."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def key_bytes(df: DataFrame, key: str) -> int:
    """Bytes that the ``key`` values of ``df`` take at least once they are broadcast, measured by reading them.

    Files hold order numbers in a small part of the memory they need, so an estimate from file
    sizes would let many times ``BROADCAST_LIMIT`` through.
    """
    return df.agg(F.sum(F.octet_length(F.col(key).cast("string")) + ROW_BYTES)).first()[0] or 0


def people(m: Model) -> DataFrame:
    """salesperson_id, salesperson (name as stored), salesperson_region (canonical home region)."""
    return m.salespersons.select(
        F.col("id").alias("salesperson_id"),
        F.col("name").alias("salesperson"),
        canonical_region("region").alias("salesperson_region"),
    )


def catalogue(m: Model) -> DataFrame:
    """product_id, product_name (as stored), category (canonical)."""
    return m.products.select(
        F.col("id").alias("product_id"),
        "product_name",
        canonical_category("category").alias("category"),
    )


def sales_with_revenue(m: Model, completed_only: bool = True, year: int | None = None,
                       lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """The fact with its derived revenue, optionally completed rows only and within a date range.

    Date limits are half-open ranges on order_date so they reach the Parquet scan.
    """
    df = m.sales
    if year is not None:
        lo, hi = year_range(year)
    if lo is not None:
        df = df.filter(in_range("order_date", lo, hi))
    if completed_only:
        df = df.filter(is_completed("status"))
    return df.withColumn("revenue", revenue_of())


def with_people(df: DataFrame, m: Model, how: str = "inner") -> DataFrame:
    """Adds salesperson and salesperson_region; ``inner`` drops sales of unknown salespersons."""
    return df.join(sized_broadcast(people(m)), "salesperson_id", how)


def with_products(df: DataFrame, m: Model, how: str = "inner") -> DataFrame:
    """Adds product_name and category; ``inner`` drops sales of unknown products."""
    return df.join(sized_broadcast(catalogue(m)), "product_id", how)


def known_people(df: DataFrame, m: Model) -> DataFrame:
    """Keeps sales whose salesperson exists, adding no columns."""
    return df.join(sized_broadcast(m.salespersons.select(F.col("id").alias("salesperson_id"))),
                   "salesperson_id", "left_semi")


def known_products(df: DataFrame, m: Model) -> DataFrame:
    """Keeps sales whose product exists, adding no columns."""
    return df.join(sized_broadcast(m.products.select(F.col("id").alias("product_id"))),
                   "product_id", "left_semi")


def known_both(df: DataFrame, m: Model) -> DataFrame:
    return known_products(known_people(df, m), m)
