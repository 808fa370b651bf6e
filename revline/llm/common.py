"""Helpers shared by the corpus operators: stored intermediate tables, free column names, ASCII text rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.session import work_dir

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and the
    files tell the optimizer the table's real size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def keep_rows(docs: DataFrame, kept: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """One row of ``docs`` for each row of ``kept``, matched on its columns named in ``keys`` (nulls match)."""
    names = {c: free_name(docs, f"kept_{c}") for c in keys}
    own = {free_name(docs, f"own_{c}"): value for c, value in keys.items()}
    turn = free_name(docs, "turn")
    matched = [F.col(o).eqNullSafe(F.col(n)) for o, n in zip(own, names.values())]
    found = docs.withColumns(own).join(kept.select(*(F.col(c).alias(n) for c, n in names.items())), matched, "left_semi")
    first = F.row_number().over(Window.partitionBy(*own).orderBy(*own))
    return found.withColumn(turn, first).filter(F.col(turn) == 1).select(*docs.columns)
