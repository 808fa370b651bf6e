"""Loading new orders: table defaults, surrogate ids and the validated insert-ignore load.

``load_order_batch`` validates an intake batch, sends invalid rows and orphans
to a quarantine table with a reason, keeps the first arrival of each order
number, skips order numbers already stored, assigns ids above the stored
maximum in order-number order, derives revenue and appends the rows to the
sales table.  Because stored order numbers are skipped, a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revline.functions.calendar import utc
from revline.functions.labels import canonical_region, canonical_status
from revline.functions.money import revenue_of
from revline.operators.base import BROADCAST_LIMIT, key_bytes, sized_broadcast
from revline.operators.prefix import running_sum
from revline.schemas import SALES_ORDERS
from revline.sources.tables import Model

# Column defaults applied when an insert omits the column.
DEFAULTS = {
    "sales_orders": {"quantity": (1, "int"), "discount_pct": (Decimal("0.00"), "decimal(5,2)"),
                     "status": ("Completed", "string"), "created_at": (None, "timestamp")},
    "salespersons": {"is_active": (True, "boolean"), "created_at": (None, "timestamp")},
    "products": {"is_active": (True, "boolean"), "created_at": (None, "timestamp")},
}

MAX_ORDER_ID = 20

# Bits that the keys of a large batch are hashed to; they bound what is sent to every task.
FILTER_BITS = 1 << 26


def apply_defaults(df: DataFrame, table: str = "sales_orders", now: dt.datetime | None = None) -> DataFrame:
    """Adds each omitted column of ``table`` with its default; columns ``df`` has are never filled,
    even where NULL.  Timestamp defaults take ``now``."""
    now = utc(now)
    out = {}
    for col, (value, dtype) in DEFAULTS[table].items():
        if col not in df.columns:
            out[col] = F.lit(now if dtype == "timestamp" else value).cast(dtype)
    return df.withColumns(out) if out else df


def in_batch(stored: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows of ``stored`` whose ``key`` occurs in the load batch ``batch``.

    The batch's distinct keys are broadcast while they are few, so the stored rows are scanned but
    never shuffled.  More keys would fill the memory of every task.  They then set one bit each in a
    table of ``FILTER_BITS`` bits, which is broadcast instead and drops most stored rows without a
    match; a shuffle join decides on the others.
    """
    sent = batch.select(key).filter(F.col(key).isNotNull())
    if key_bytes(sent, key) <= BROADCAST_LIMIT:
        return stored.join(sized_broadcast(sent.distinct()), key, "left_semi")
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6).alias("_word"), (bit % 64).cast("int")
    words = sent.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits"))
    likely = stored.select("*", word).join(F.broadcast(words), "_word").filter(F.getbit("_bits", place) == 1)
    # An inner join, as Spark would move a semi join below the filter.
    return likely.select(*stored.columns).join(sent.distinct().hint("shuffle_hash"), key)


def unseen(rows: DataFrame, known: DataFrame, key: str = "order_id", keys_from: DataFrame | None = None) -> DataFrame:
    """Rows of ``rows`` whose ``key`` does not occur in ``known``.

    ``known`` is the stored fact's key column and grows with the table; ``rows`` comes from one
    load batch.  The keys the two share are found first; the anti join then runs against that
    small match set.  ``keys_from`` (default ``rows``) is a plan holding every key of ``rows``,
    such as the raw batch, whose simpler plan is cheaper to measure.
    """
    return rows.join(in_batch(known.select(key), rows if keys_from is None else keys_from, key), key, "left_anti")


def next_ids(keys: DataFrame, key: str, existing: DataFrame, id_col: str = "id") -> DataFrame:
    """``key`` and ``id`` = max(existing id) + its 1-based position in ascending ``key`` order.

    ``keys`` must hold each key once.  Positions come from a distributed running count, so
    no task sorts all keys.
    """
    top = F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0))
    ranked = running_sum(keys.select(key), F.lit(1), [F.col(key)], [], out="_k")
    return ranked.select(key, (top + F.col("_k")).alias(id_col))


def assign_ids(batch: DataFrame, existing: DataFrame, key: str = "order_id") -> DataFrame:
    """Ids for the distinct non-null ``key`` values of ``batch`` not yet in ``existing``,
    above the current maximum id, in ascending code-point order of ``key``."""
    new = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    return next_ids(unseen(new, existing, key, keys_from=batch), key, existing)


def _reasons(m: Model) -> list[tuple[str, Column]]:
    return [
        ("missing order_id", F.col("order_id").isNull()),
        ("order_id too long", F.length("order_id") > MAX_ORDER_ID),
        ("missing quantity", F.col("quantity").isNull()),
        ("missing unit_price", F.col("unit_price").isNull()),
        ("missing order_date", F.col("order_date").isNull()),
        ("invalid region", canonical_region("region").isNull()),
        ("invalid status", F.col("status").isNotNull() & canonical_status("status").isNull()),
        ("unknown salesperson", F.col("_sp").isNull()),
        ("unknown product", F.col("_pr").isNull()),
    ]


def validate_intake(m: Model, intake: DataFrame) -> DataFrame:
    """Intake rows with ``reasons``: every rule the row breaks (empty when valid)."""
    sp = sized_broadcast(m.salespersons.select(F.col("id").alias("salesperson_id"), F.lit(1).alias("_sp")))
    pr = sized_broadcast(m.products.select(F.col("id").alias("product_id"), F.lit(1).alias("_pr")))
    df = intake.join(sp, "salesperson_id", "left").join(pr, "product_id", "left")
    # Joined arrays are compiled, while array_compact would run every rule of every row uncompiled.
    none = F.array().cast("array<string>")
    reasons = F.concat(*[F.when(cond, F.array(F.lit(r))).otherwise(none) for r, cond in _reasons(m)])
    return df.withColumn("reasons", reasons).drop("_sp", "_pr")


def first_arrivals(valid: DataFrame) -> DataFrame:
    """The valid row with the lowest seq for each order_id.

    An aggregate (min_by) rather than a window, so a heavily repeated order number is
    reduced map-side instead of landing in one task.
    """
    cols = [c for c in valid.columns if c != "order_id"]
    first = valid.groupBy("order_id").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_r"))
    return first.select("order_id", "_r.*")


def added_rows(m: Model, intake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to add, quarantined rows with a reason) for an intake batch against the stored fact."""
    checked = validate_intake(m, intake)
    quarantine = checked.filter(F.size("reasons") > 0).withColumn("reason", F.array_join("reasons", "; ")) \
        .drop("reasons")
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    fresh = unseen(first_arrivals(valid), m.sales, keys_from=intake)
    ids = next_ids(fresh.select("order_id"), "order_id", m.sales)
    rows = fresh.join(ids, "order_id", "inner").select(
        "id", "order_id", "salesperson_id", "product_id", "quantity", "unit_price", "discount_pct",
        revenue_of().alias("revenue"), "order_date",
        canonical_region("region").alias("region"), canonical_status("status").alias("status"))
    return rows, quarantine


@dataclass
class LoadResult:
    added: DataFrame
    added_count: int
    skipped_count: int
    quarantined_count: int


def load_order_batch(m: Model, intake: DataFrame, sales_path: str, quarantine_path: str,
                     now: dt.datetime | None = None) -> LoadResult:
    """Insert-ignore load of ``intake`` into the sales table stored at ``sales_path``.

    Quarantined rows are appended to ``quarantine_path`` with their reasons, unless an earlier
    run already put the same arrival there, so a rerun changes neither table.  The added
    rows are materialised before the append, since they are computed from the table
    being appended to.  Returns the added rows and the counts of added, skipped
    (stored or repeated order numbers) and quarantined rows.
    """
    now = utc(now)
    rows, quarantine = added_rows(m, intake)
    rows = rows.checkpoint(eager=True)
    q = quarantine.withColumn("quarantined_at", F.lit(now).cast("timestamp")).checkpoint(eager=True)
    stored = rows.select(*[c for c in SALES_ORDERS.fieldNames() if c != "created_at"]) \
        .withColumn("created_at", F.lit(now).cast("timestamp"))
    stored.write.mode("append").parquet(sales_path)
    try:
        earlier = m.spark.read.parquet(quarantine_path).select("seq")
    except AnalysisException:  # the first load makes the table
        earlier = q.select("seq").limit(0)
    q.join(earlier, "seq", "left_anti").select(*q.columns).checkpoint(eager=True).write.mode("append").parquet(quarantine_path)
    total = intake.count()
    added = rows.count()
    quarantined = q.count()
    return LoadResult(rows, added, total - added - quarantined, quarantined)
