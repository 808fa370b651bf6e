"""Document fingerprints from closed syncmers.

A text is read as pieces: every word from its start in runs of up to three characters.  Among
all runs of ``K`` pieces, those are chosen whose smallest inner pair of pieces, by hash, is the
first or the last one.  The choice depends on the run alone, so the same passage gives the same
anchors wherever it stands, whatever comes before or after it, and their positions line two
texts up.

The fingerprint holds all distinct anchors of the text, each with its first position, so it grows with
the text and a small change in a long one still shows.  Two texts share an anchor if both have it and
it lies as far from the shared anchor before or after it in one text as in the other.

Equal texts have equal fingerprints, and an empty table gives an empty result.  Null counts as the empty text, whose fingerprint is empty; two empty fingerprints are alike.  A
text without a chosen run, as very short ones may be, has a single anchor, made of all its pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.llm.common import free_name, let

PIECE = r"[^\x20\x09-\x0D]{1,3}"
K = 5
LOW = 0xFFFFFFFF


def _pairs(values: Column, gap: int, combine) -> Column:
    """``combine`` of every element and the one ``gap`` places after it."""
    return let(values, lambda v: F.zip_with(F.slice(v, F.lit(1), F.size(v) - gap),
                                            F.slice(v, F.lit(1 + gap), F.size(v) - gap), combine))


def _anchors(pieces: Column) -> Column:
    """``pos, hash`` of the chosen runs of at least K hashed pieces."""

    def lower(a: Column, b: Column) -> Column:
        return F.least(a, b)

    def chosen(inner: Column) -> Column:
        least = _pairs(_pairs(inner, 1, lower), 2, lower)  # over the K - 1 pairs of each run
        at_edge = F.transform(least, lambda low, i: F.when(
            (low == F.get(inner, i)) | (low == F.get(inner, i + K - 2)), i))
        return F.transform(F.filter(at_edge, lambda i: i.isNotNull()),
                           lambda i: F.struct((i + 1).alias("pos"), F.xxhash64(F.slice(pieces, i + 1, F.lit(K))).alias("hash")))

    return let(_pairs(pieces, 1, lambda a, b: F.xxhash64(a, b)), chosen)


def anchors(text: Column | str) -> Column:
    """Every anchor of a text as ``pos`` (its first piece, from 1) and ``hash``, in order."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    hashed = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    none = F.array().cast("array<struct<pos:int,hash:bigint>>")

    def found(p: Column) -> Column:
        whole = F.array(F.struct(F.lit(1).alias("pos"), F.xxhash64(p).alias("hash")))
        return let(F.when(F.size(p) >= K, _anchors(p)).otherwise(none),
                   lambda runs: F.when((F.size(runs) > 0) | (F.size(p) == 0), runs).otherwise(whole))

    return let(hashed, found)


def _high(value: Column) -> Column:
    return F.shiftright(value, 32)


def fingerprint(text: Column | str) -> Column:
    """The text's distinct anchors in order of their hashes: 32 bits of hash, then 32 of the first position."""
    packed = F.transform(anchors(text), lambda a: a["hash"].bitwiseAND(F.lit(~LOW)).bitwiseOR(a["pos"].cast("long")))
    return let(F.sort_array(packed), lambda s: F.filter(s, lambda v, i: (i == 0) | (_high(v) != _high(F.get(s, i - 1)))))


def _shared(a: Column, b: Column) -> Column:
    """How many anchors two fingerprints share in line with another one, or a single one that they share."""
    # The last bit tells the texts apart, so equal hashes stand side by side.
    sides = F.concat(*(F.transform(p, lambda v: v + v.bitwiseAND(F.lit(LOW)) + n) for n, p in enumerate((a, b))))

    def place(v: Column) -> Column:
        return F.shiftright(v.bitwiseAND(F.lit(LOW)), 1)

    def met(s: Column) -> Column:
        def pair(v: Column, i: Column) -> Column:
            before = F.get(s, i - 1)
            in_a, in_b = (F.when(v.bitwiseAND(F.lit(1)) == n, place(v)).otherwise(place(before)) for n in (0, 1))
            return F.when((i > 0) & (_high(v) == _high(before)), F.shiftleft(in_a, 32) + in_b - in_a + 2**31)

        return F.filter(F.transform(s, pair), lambda v: v.isNotNull())

    def in_line(s: Column) -> Column:
        def offset(i: Column) -> Column:
            return F.get(s, i).bitwiseAND(F.lit(LOW))

        lined = F.filter(s, lambda v, i: F.coalesce(offset(i) == offset(i - 1), F.lit(False)) | F.coalesce(offset(i) == offset(i + 1), F.lit(False)))
        return F.when(F.size(s) == 1, 1).otherwise(F.size(lined))

    return let(F.sort_array(let(F.sort_array(sides), met)), in_line)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of anchors that two fingerprinted texts have in common, from 0 to 1."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))

    def share(both: Column) -> Column:
        total = F.size(both["a"]) + F.size(both["b"])
        counts = F.struct(_shared(both["a"], both["b"]).alias("shared"), total.alias("total"))
        return F.when(total == 0, 1.0).otherwise(let(counts, lambda n: n["shared"] / (n["total"] - n["shared"])))

    return let(F.struct(a.alias("a"), b.alias("b")), share)


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits, sixteen for each anchor."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, columns: dict[str, str], made: dict[str, Column] | None = None) -> DataFrame:
    """Adds columns of the document that follows by descending ``doc_id``; the first follows the last.

    ``columns`` maps existing names to new ones.  ``made`` adds columns that are computed once for each document, when it
    lies beside the one that follows, and that one's as ``next_`` and the name.  Rows with the same id follow each other by text.
    The ids are cut into ranges of about equal size, one for each shuffle partition, and each
    range also receives the document that follows its last one, so no task sees more than a range.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, home, guest = (free_name(docs, c) for c in ("order_key", "home", "guest"))
    keyed = docs.withColumn(key, F.coalesce("doc_id", F.lit(-2**63)))
    ends = keyed.agg(F.percentile_approx(key, [(i + 1) / n for i in range(n)], 20 * n)).first()[0] or []
    ends = sorted(set(ends)) or [0]
    bounds = F.lit(ends).cast("array<bigint>")
    spread = keyed.withColumn(home, F.size(F.filter(bounds, lambda b: b < F.col(key))))
    last = F.get(bounds, F.col(home)) == F.col(key)
    at = F.struct(F.col(home).alias(home), F.lit(False).alias(guest))
    after = F.struct(((F.col(home) + 1) % len(ends)).alias(home), F.lit(True).alias(guest))
    homes = F.when(last, F.array(at, after)).otherwise(F.array(at))
    spread = spread.select(*docs.columns, key, F.inline(homes))
    order = Window.partitionBy(home).orderBy(guest, F.col(key).desc(), "text")
    beside = spread.withColumns({new: F.lead(old).over(order) for old, new in columns.items()})
    if made:
        # After the first window, so that what is made isn't shuffled.
        beside = beside.withColumns(made).withColumns({f"next_{name}": F.lead(name).over(order) for name in made})
    return beside.filter(~F.col(guest)).drop(key, home, guest)
