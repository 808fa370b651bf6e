"""Removing repeated lines, also those that differ by a few characters.

Two lines within ``edits`` insertions, deletions or replacements of each other are found by a
segment-partition join.  A line is cut into ``edits + 1`` segments; since an edit touches only one
of them, any line that near holds at least one segment unchanged, shifted by no more than the
edits before it.  Each distinct line is entered in an index by length, segment number and segment,
and probes the index with its own substrings at the places and lengths where such a segment can
lie.  Pairs whose words differ too much for the edits are left out within the join, which matters
where many lines share a segment.  What the join finds is verified by a banded bit-parallel edit distance: one bit set for each
number of edits holds the diagonals that can be reached with it, and every character updates them.

How many edits are allowed may grow with the shorter line's length.  Lines are then compared in bands of
length, each with segments for its own number of edits; bands overlap by that number, so no pair is missed.

Near lines form classes.  Of each class the first line stays, by document id and position, and the
others are removed.  Lines without a letter or digit always stay; lines shorter than
``min_chars`` are compared exactly, since a few edits make another word of them.

Null texts stay null.  Repeated rows keep the same lines.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.common import free_name, let, stored
from revline.llm.components import component_roots
from revline.operators.base import sized_broadcast


def edits_within(a: Column, b: Column, most: int) -> Column:
    """Whether at most ``most`` edits turn ``a`` into ``b``."""
    width = 2 * most + 1
    band = (1 << width) - 1
    start = F.array(*(F.lit(((1 << (e + 1)) - 1) << most).bitwiseAND(F.lit(band)) for e in range(most + 1)))

    def compare(letters: Column, other: Column) -> Column:
        def step(reached: Column, at: Column) -> Column:
            same = F.lit(0)
            for d in range(-most, most + 1):
                hit = F.coalesce(F.get(letters, at) == F.get(other, at + d), F.lit(False))
                same = same.bitwiseOR(F.when(hit & (at + d >= 0), 1 << (d + most)).otherwise(0))

            def grow(done: Column, e: Column) -> Column:
                straight = F.get(reached, e).bitwiseAND(F.element_at(done, 1))
                before, now = F.get(reached, e - 1), F.element_at(done, -1)
                edited = before.bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(now, 1)).bitwiseAND(F.lit(band))
                return F.concat(done, F.array(F.when(e == 0, straight).otherwise(straight.bitwiseOR(edited))))

            # The first element carries the matches along; the rest are the new bit sets.
            grown = F.aggregate(F.lit(list(range(most + 1))), F.array(same), grow)
            # Most lines that share a segment part soon; from there on nothing is left to update.
            return F.when(F.array_max(reached) == 0, reached).otherwise(F.slice(grown, 2, most + 1))

        last = F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), start, step)
        end = F.size(other) - F.size(letters) + most
        return F.element_at(last, -1).bitwiseAND(F.get(F.lit([1 << i for i in range(width)]), end)) != 0

    near = let(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b")), lambda s: compare(s["a"], s["b"]))
    return F.when(F.abs(F.length(a) - F.length(b)) > most, False).when(
        (F.length(a) == 0) | (F.length(b) == 0), True).otherwise(near)


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment of a line of ``length`` characters."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    return start + 1, F.floor(length * (number + 1) / (edits + 1)).cast("int") - start


def in_band(length: Column, most: int, edits: int, chars_per_edit: int) -> Column:
    """Whether a line may be compared under ``most`` edits, given its length; see ``near_lines``."""
    from_here = length >= (most * chars_per_edit if most > 1 else 0)
    return from_here & (F.lit(most == edits) | (length < (most + 1) * chars_per_edit + most))


def segment_keys(line: Column | str, length: Column | str, edits: int) -> tuple[Column, Column]:
    """The index keys of a line of ``length`` characters, and the keys with which it probes for lines as long or shorter."""
    line, n = (F.col(c) if isinstance(c, str) else c for c in (line, length))
    index, probes = [], []
    for i in range(edits + 1):
        start, size = _segment(n, i, edits)
        index.append(F.xxhash64(n, F.lit(edits), F.lit(i), F.substring(line, start, size)))
        for shorter in range(edits + 1):
            start, size = _segment(n - shorter, i, edits)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                probes.append(F.xxhash64(n - shorter, F.lit(edits), F.lit(i), F.substring(line, start + shift, size)))
    return F.array(*index), F.array(*probes)


def word_bits(line: Column | str) -> Column:
    """64 bits, each the parity of the words that hash to it.

    An edit takes away, adds or replaces at most three words together, and so flips at most three bits.
    """
    one = F.lit(1).cast("long")
    return F.aggregate(F.split(line, " "), F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", one, F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))))


def near_lines(lines: DataFrame, edits: int, min_chars: int, chars_per_edit: int = 0) -> DataFrame:
    """``a, b``: ids of distinct lines within the allowed edits; ``lines`` has ``line_id, line``, repeats allowed.

    Allowed is one edit for every ``chars_per_edit`` characters of the shorter line, at least one and at most ``edits``.
    """
    texts = lines.filter(F.length("line") >= min_chars).select("line_id", "line").distinct()
    texts = stored(texts.withColumns({"n": F.length("line"), "bits": word_bits("line")}), "line-texts")
    bands = [(most, in_band(F.col("n"), most, edits, chars_per_edit)) for most in range(1 if chars_per_edit else edits, edits + 1)]

    def keyed(side: str, which: int) -> DataFrame:
        # Each band has a plan of its own: all their keys together are too much code to be compiled.
        parts = [texts.filter(band).select(F.col("line_id").alias(side), F.col("bits").alias(f"bits_{side}"), F.lit(most).alias("most"),
                                           F.explode(F.array_distinct(segment_keys("line", "n", most)[which])).alias("key"))
                 for most, band in bands]
        return reduce(DataFrame.union, parts)

    alike = (F.col("a") != F.col("b")) & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= 3 * F.col("most"))
    both = keyed("a", 0).join(keyed("b", 1).drop("most"), "key").filter(alike)
    pairs = stored(both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "line-ids")
    texts = stored(texts.join(sized_broadcast(wanted), "line_id", "left_semi"), "paired-texts")
    both = (pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b")), "b"))
    shorter = F.least(F.length("line_a"), F.length("line_b"))
    near = edits_within(F.col("line_a"), F.col("line_b"), edits)
    for most in reversed(range(1, edits if chars_per_edit else 1)):
        near = F.when(shorter < (most + 1) * chars_per_edit, edits_within(F.col("line_a"), F.col("line_b"), most)).otherwise(near)
    return both.filter(near).select("a", "b")


def drop_repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 24, chars_per_edit: int = 0) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_dropped``, how many those were.

    Lines within ``edits`` edits are repeats; with ``chars_per_edit``, short lines are allowed fewer (see ``near_lines``).
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.filter(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("line_id", F.xxhash64("line"))
    roots = component_roots(near_lines(lines.select("line_id", "line"), edits, min_chars, chars_per_edit))

    places = stored(lines.select("doc_id", "text_hash", "pos", "line_id"), "line-places")
    first = places.groupBy("line_id").agg(F.min(F.struct("doc_id", "pos")).alias("first"))
    named = first.join(roots, F.col("line_id") == F.col("node"), "left").select(
        "line_id", "first", F.coalesce("root", "line_id").alias("root"))
    stays = named.groupBy("root").agg(F.min("first").alias("stays"), F.count("*").alias("n"))
    stays = stored(named.join(stays, "root").select("line_id", "stays"), "line-classes")
    dropped = places.join(stays, "line_id").filter(~F.struct("doc_id", "pos").eqNullSafe(F.col("stays")))

    of_doc, of_text, gone, n = (free_name(docs, c) for c in ("of_doc", "of_text", "dropped", "n_dropped"))
    by_text = dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias(gone)).select(
        F.col("doc_id").alias(of_doc), F.col("text_hash").alias(of_text), gone)
    same = F.col("doc_id").eqNullSafe(F.col(of_doc)) & (F.xxhash64("text") == F.col(of_text))
    joined = docs.join(stored(by_text, "dropped-lines"), same, "left")
    kept = let(F.map_from_arrays(gone, gone), lambda m: F.array_join(
        F.filter(F.split("text", "\n"), lambda _, i: ~F.map_contains_key(m, i)), "\n"))
    own = [F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*own, F.coalesce(F.size(gone), F.lit(0)).alias(n))
