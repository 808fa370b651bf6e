"""Near duplicates by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint has a bit set where more than half of its word shingles have it set
in their 64-bit hash.  Documents whose fingerprints differ in at most ``radius`` bits are
linked, and links form groups.

Equal fingerprints are collapsed first.  Two fingerprints within the radius agree on all but
``radius`` of the ``radius + 2`` parts that 64 bits are cut into, so they share at least one
pair of parts; fingerprints are gathered by every pair of parts, which misses no link.  Inside
a gathered block the bits lie vertically: one bit plane holds the same bit of 64 fingerprints
per machine word, carry-save counters add up the differences of a whole block at once, and a
block is abandoned as soon as every distance in it exceeds the radius.

A block larger than ``BLOCK`` fingerprints is dealt into chunks, and every two chunks meet in a
block of their own, so a pair of parts that many fingerprints share is compared in full by many
tasks.  Only a spanning set of links leaves a block.

Null and wordless texts have fingerprint zero and are linked like any other.  Repeated rows
belong to the same group.  An empty table gives an empty result.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.common import keep_rows, stored
from revline.llm.components import component_roots

BITS = 64
BLOCK = 2048
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: str | None, width: int, seed: int = 42) -> int:
    """The fingerprint of one text, from all of its shingles of ``width`` words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < width else map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, width: int = 3) -> Column:
    """The 64-bit fingerprint of a text column, as a signed long."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((text_fingerprint(t.as_py(), width) for t in texts), pa.int64(), size=len(texts))

    return of(text)


def _beyond(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the number held in the counters (lowest bit first) is greater than ``radius``."""
    more, same = np.zeros_like(counters[0]), np.full_like(counters[0], ALL)
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            same &= counters[i]
        else:
            more |= same & counters[i]
            same &= ~counters[i]
    return more


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i > j of all fingerprints within ``radius`` bits of each other."""
    n = len(prints)
    lanes = -(-n // 64)
    bits = (prints[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    padded = np.zeros((BITS, lanes * 64), np.uint8)
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    rows, cols = [], []
    for start in range(0, n, 256):
        own = bits[:, start:start + 256] * ALL
        counters = [np.zeros((own.shape[1], lanes), np.uint64) for _ in range(radius.bit_length())]
        # Each fingerprint is compared with those before it only; the others count as too far from the start.
        rest = np.arange(lanes * 64) >= np.arange(start, start + own.shape[1])[:, None]
        over = np.packbits(rest, axis=1, bitorder="little").view(np.uint64)
        for b in range(BITS):
            carry = planes[b][None, :] ^ own[b][:, None]
            for i, c in enumerate(counters):
                counters[i], carry = c ^ carry, c & carry
            over |= carry
            if b % 8 == 7 and ((over | _beyond(counters, radius) if counters else over) == ALL).all():
                break
        else:
            far = over | _beyond(counters, radius) if counters else over
            i, j = np.nonzero(np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little")[:, :n])
            i += start
            rows.append(i[i > j])
            cols.append(j[i > j])
    none = np.zeros(0, np.int64)
    return np.concatenate(rows or [none]), np.concatenate(cols or [none])


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all near pairs of ``prints``, at most one per fingerprint."""
    i, j = near_pairs(prints, radius)
    label = np.arange(len(prints))
    while len(i):
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that join all fingerprints within ``radius`` bits; ``prints`` has distinct ``fingerprint``."""
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]
    keys = F.array(*(F.struct(F.lit(n).alias("parts"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                     for n, m in enumerate(signed)))
    rows = prints.select("fingerprint", F.inline(keys))
    shared = rows.groupBy("parts", "value").agg(F.count("*").alias("n")).filter("n > 1")
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    blocks = (rows.join(shared, ["parts", "value"])
              .withColumn("chunks", F.ceil(F.col("n") / BLOCK).cast("int")).withColumn("chunk", chunk)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .groupBy("parts", "value", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
              .agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small blocks are compared together: a link found between two of them is a link as well.
        waiting: list[np.ndarray] = []

        def links() -> pa.RecordBatch:
            a, b = spanning_links(np.unique(np.concatenate(waiting)).view(np.uint64), radius)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            for members in batch.column(0):
                waiting.append(members.values.to_numpy())
                if sum(map(len, waiting)) >= BLOCK // 4:
                    yield links()
        if waiting:
            yield links()

    return blocks.mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, width: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id, text_hash, fingerprint``, and each fingerprint's ``stays``: the row that stands for its group.

    That row has the smallest id, nulls last, and of equal ids the smallest text hash.
    """
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text", width).alias("fingerprint")),
                    "simhash-prints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "simhash-nodes")
    roots = component_roots(near_links(nodes.select("fingerprint"), radius))
    rooted = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("stays"))
    return prints, stored(rooted.join(groups, "root").select("fingerprint", "stays"), "simhash-groups")


def near_groups(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row; the component is named by its smallest id."""
    prints, groups = _grouped(docs, width, radius)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("stays.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: that with the smallest id.

    The row is matched by id and text, so groups whose ids are null or the same keep a row each.
    """
    kept = _grouped(docs, width, radius)[1].select("stays.doc_id", "stays.text_hash").distinct()
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")})
