"""Comparing two versions of a table, such as the sales fact and its copy in another system.

Both tables are first reduced to a digest of every bucket of keys, which hardly shuffles anything.  Only
buckets whose digests differ are compared row by row, so two versions that are nearly the same cost
little more than reading them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.functions.labels import stripped
from revline.functions.money import revenue_of
from revline.operators.base import estimated_bytes
from revline.operators.ingest import in_batch
from revline.session import checkpoint_root
from revline.sources.tables import Model

# Fewest and most digests that are held at once; the larger number bounds what is sent to every task.
FEWEST_BUCKETS, MOST_BUCKETS = 1 << 16, 1 << 20

# Stored bytes that share a digest, some dozens of rows.
BUCKET_BYTES = 1024


def _bucket_count(df: DataFrame) -> int:
    """Buckets for a table of this size: in larger ones, few buckets would be left without a difference."""
    return min(max(estimated_bytes(df) // BUCKET_BYTES, FEWEST_BUCKETS), MOST_BUCKETS)


def _bucket(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


def _digests(df: DataFrame, key: list[str], buckets: int, count: int) -> DataFrame:
    """The bucket of each row, ``count`` and two independent 64-bit digests of the row.

    NULLs are marked, since hashing passes over them.
    """
    values = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return df.select(_bucket(key, buckets).alias("bucket"), F.lit(count).alias("n"),
                     *(F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)))


def differences(source: DataFrame, copy: DataFrame, key: str | list[str], buckets: int | None = None) -> DataFrame:
    """One row for each ``key`` whose row is ``missing`` in the copy, ``extra`` there, or ``changed``.

    ``changed_columns`` names the columns that differ, in table order.  NULL equals only NULL.  Both tables have the same
    columns, in any order, and each key once.
    """
    key = [key] if isinstance(key, str) else key
    if sorted(source.columns) != sorted(copy.columns):
        raise ValueError(f"the tables' columns differ: {source.columns}, {copy.columns}")
    copy = copy.select(*source.columns)
    checkpoint_root(source.sparkSession)
    buckets = buckets or _bucket_count(source)
    both = _digests(source, key, buckets, 1).union(_digests(copy, key, buckets, -1))
    # Rows that are the same on both sides cancel out, whatever their order.
    odd = (both.groupBy("bucket").agg(F.sum("n").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
           .filter("n <> 0 OR h1 <> 0 OR h2 <> 0").select("bucket").checkpoint(eager=True))

    def suspects(df: DataFrame, side: str) -> DataFrame:
        held = df.withColumn("bucket", _bucket(key, buckets)).join(F.broadcast(odd), "bucket", "left_semi")
        return held.select(*(F.col(c).alias(f"_key{i}") for i, c in enumerate(key)), F.struct(*source.columns).alias(side))

    a, b = suspects(source, "source").alias("a"), suspects(copy, "copy").alias("b")
    same_key = [F.col(f"a._key{i}").eqNullSafe(F.col(f"b._key{i}")) for i in range(len(key))]
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"copy.{c}")), F.lit(c)) for c in source.columns)))
    kind = F.when(F.col("copy").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("changed")
    found = a.join(b, same_key, "full").withColumns({"difference": kind, "changed": changed})
    found = found.filter((F.col("difference") != "changed") | (F.size("changed") > 0))
    return found.select(*(F.coalesce(f"source.{c}", f"copy.{c}").alias(c) for c in key), "difference",
                        F.when(F.col("difference") == "changed", F.array_join("changed", ",")).alias("changed_columns"))


# What a resent order may correct, in table order.
CORRECTABLE = ["salesperson_id", "product_id", "quantity", "unit_price", "discount_pct", "order_date", "region", "status"]


def order_corrections(m: Model) -> DataFrame:
    """Orders sent again with other values, which a load that ignores known order numbers drops.

    The copy that a load keeps (the stored order, else the first to arrive) is held against the last to arrive, rows
    that a load would reject included.  Labels are compared trimmed and regardless of case.
    """
    row = F.struct(*CORRECTABLE)
    sent = m.order_intake.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min_by(row, "seq").alias("first"), F.max_by(row, "seq").alias("last"), F.max("seq").alias("last_seq"))
    stored = in_batch(m.sales, m.order_intake).groupBy("order_id").agg(F.min_by(row, "id").alias("stored"))

    def value(copy: str, c: str) -> Column:
        return F.lower(stripped(f"{copy}.{c}")) if c in ("region", "status") else F.col(f"{copy}.{c}")

    both = sent.join(stored, "order_id", "left").withColumn("kept", F.coalesce("stored", "first"))
    changed = F.array_compact(F.array(*(F.when(~value("kept", c).eqNullSafe(value("last", c)), F.lit(c)) for c in CORRECTABLE)))
    revenues = {f"{copy}_revenue": revenue_of(*(f"{copy}.{c}" for c in ("quantity", "unit_price", "discount_pct"))) for copy in ("kept", "last")}
    return both.withColumns({"changed": changed, **revenues}).filter(F.size("changed") > 0).select(
        "order_id", F.col("stored").isNotNull().alias("already_stored"), "last_seq", F.array_join("changed", ",").alias("changed_columns"),
        "kept_revenue", "last_revenue", (F.col("last_revenue") - F.col("kept_revenue")).cast("decimal(13,2)").alias("revenue_change"))
