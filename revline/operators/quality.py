"""Data-quality audit: every broken key, value rule and reference, one row per violation.

Per-row rules (not null, length, list membership) are evaluated in one scan
per table: each row yields the array of rules it breaks, which is exploded.
Uniqueness and references need the whole table, so they are joins against an
aggregate of duplicated keys and anti-joins against the dimensions.  Building the
audit stores the duplicated keys under the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.functions.labels import canonical_category, canonical_region, canonical_status, stripped
from revline.operators.base import BROADCAST_LIMIT, key_bytes, sized_broadcast
from revline.session import checkpoint_root
from revline.sources.tables import Model

COLUMNS = ["table_name", "row_id", "column_name", "rule"]


def check_columns(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (row, column, rule) where the rule's condition holds (the value is broken)."""
    broken = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, cond in rules]))
    return (df.select(F.col("id").alias("row_id"), F.explode(broken).alias("v"))
              .select(F.lit(table).alias("table_name"), "row_id", "v.column_name", "v.rule"))


def check_unique(df: DataFrame, table: str, column: str, key: Column | None = None) -> DataFrame:
    """Every row whose ``key`` (by default the column itself) occurs more than once.

    Counting per key combines map-side, so a heavily repeated key never lands whole in one
    task.  The duplicated keys are then stored (reliable checkpoint) and measured: when they
    are small, which is the usual case, they are broadcast and the table is matched against
    them in one scan without a second shuffle; otherwise a shuffle join matches them.
    """
    k = key if key is not None else F.col(column)
    keyed = df.select("id", k.alias("_k")).filter(F.col("_k").isNotNull())
    checkpoint_root(df.sparkSession)
    dups = keyed.groupBy("_k").count().filter("count > 1").select("_k").checkpoint(eager=True)
    if key_bytes(dups, "_k") <= BROADCAST_LIMIT:
        dups = F.broadcast(dups)
    return keyed.join(dups, "_k", "left_semi").select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
        F.lit(column).alias("column_name"), F.lit("unique").alias("rule"))


def _not_null(*cols):
    return [(c, "not_null", F.col(c).isNull()) for c in cols]


def data_quality_audit(m: Model) -> DataFrame:
    """All violations in sales_orders, salespersons and products.

    The fact is scanned three times: once for the per-row rules, with both references checked
    through broadcast key lookups in the same pass, and twice for duplicated order ids, which are
    counted first and then matched back to their rows.
    """
    p, d = m.salespersons, m.products
    sp = sized_broadcast(p.select(F.col("id").alias("salesperson_id"), F.lit(True).alias("_sp")))
    pr = sized_broadcast(d.select(F.col("id").alias("product_id"), F.lit(True).alias("_pr")))
    s = m.sales.join(sp, "salesperson_id", "left").join(pr, "product_id", "left")
    sales_rules = _not_null("salesperson_id", "product_id", "quantity", "unit_price", "order_date", "region") + [
        ("order_id", "length", F.length("order_id") > 20),
        ("region", "enum", canonical_region("region").isNull()),
        ("status", "enum", F.col("status").isNotNull() & canonical_status("status").isNull()),
        ("salesperson_id", "foreign_key", F.col("salesperson_id").isNotNull() & F.col("_sp").isNull()),
        ("product_id", "foreign_key", F.col("product_id").isNotNull() & F.col("_pr").isNull()),
    ]
    people_rules = _not_null("email", "region", "hire_date") + [
        ("name", "length", F.length("name") > 100),
        ("email", "length", F.length("email") > 150),
        ("region", "enum", F.col("region").isNotNull() & canonical_region("region").isNull()),
    ]
    product_rules = _not_null("category", "unit_price") + [
        ("product_name", "length", F.length("product_name") > 150),
        ("category", "enum", F.col("category").isNotNull() & canonical_category("category").isNull()),
    ]
    parts = [
        check_columns(s, "sales_orders", sales_rules),
        check_unique(m.sales, "sales_orders", "order_id"),
        check_columns(p, "salespersons", people_rules),
        check_unique(p, "salespersons", "email", F.lower(stripped("email"))),
        check_columns(d, "products", product_rules),
    ]
    return reduce(DataFrame.unionByName, parts).select(*COLUMNS)
