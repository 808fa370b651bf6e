"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors become integers, are cut into equal parts, and every part position learns its own codebook
in rounds: parts are assigned to their nearest entry, then each entry moves to the mean of its parts.

Equal parts are counted once for the whole table and stored in lexicographic order, so that they form
a trie whose levels are the dimensions.  A task walks it depth first, in runs of neighbouring leaves:
a node holds the distances from its prefix to all entries, summed up so far, and every branch below
goes on from there, so a prefix that many parts share is measured once.  Leaves take the least
distance, and add their values to that entry's sum as often as the part occurs.  All of this is done
in whole numbers, so results don't depend on how the work is spread.

Left out are vectors that are null, hold a null or an infinite or undefined value, or differ in length
from most others of a length that can be cut.  Values beyond 16,384 count as that.  Ties go to the
lower entry.  Equal rows get equal codes, an empty table an empty result.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.common import free_name, stored

SCALE = 1024
LIMIT = 2**24
# Leaves that are walked together: their distances should fit a processor's cache.
LEAVES = 256


def whole_numbers(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """``vectors`` that can be coded, with ``column`` in whole numbers: floor(SCALE * value)."""
    sound = vectors.filter(F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(column) % parts == 0))
    lengths = sound.filter(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    values = F.transform(column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return sound.filter(F.size(column) == (usual.length if usual else -1)).withColumn(column, values)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ``parts`` are in lexicographic order."""
    reach = int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max())
    kind = np.int32 if reach * reach * parts.shape[1] < 2**31 else np.int64
    parts, columns = parts.astype(kind), entries.T.astype(kind)
    splits = np.argmax(parts[1:] != parts[:-1], axis=1)  # the level at which a part leaves the one before it
    splits = np.append(0, np.where((parts[1:] == parts[:-1]).all(axis=1), parts.shape[1], splits))
    found, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for start in range(0, len(parts), LEAVES):
        leaves, opens = parts[start:start + LEAVES], splits[start:start + LEAVES].copy()
        opens[0] = 0
        node, sums = np.zeros(len(leaves), np.int64), np.zeros((1, len(entries)), kind)
        for level, column in enumerate(columns):
            heads = np.flatnonzero(opens <= level)
            step = leaves[heads, level, None] - column
            step *= step
            step += sums if len(sums) == len(heads) else sums[node[heads]]
            node, sums = np.cumsum(opens <= level) - 1, step
        best = sums.argmin(axis=1)
        found[start:start + LEAVES], error[start:start + LEAVES] = best[node], sums[np.arange(len(sums)), best][node]
    return found, error


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy().reshape(-1, width)


def _moved(trie: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the mean of the parts nearest to it."""
    width = books.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            position, values, n = batch["position"].to_numpy(), _matrix(batch["values"], width), batch["n"].to_numpy()
            for p in np.unique(position):
                own = position == p
                entry = nearest(values[own], books[p])[0]
                by = np.argsort(entry)
                used, first = np.unique(entry[by], return_index=True)
                sums[p, used] += np.add.reduceat((values[own] * n[own, None])[by], first)
                sizes[p, used] += np.add.reduceat(n[own][by], first)
        p, e = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array(sizes[p, e]), pa.array(list(sums[p, e]), pa.list_(pa.int64()))],
                                         ["position", "entry", "n", "sums"])

    found = trie.mapInArrow(add_up, "position long, entry long, n long, sums array<long>")
    total = found.groupBy("position", "entry").agg(F.sum("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))))
    moved = books.copy()
    for p, e, n, sums in total.collect():  # one row for each entry of the codebooks
        moved[p, e] = np.array(sums) // n
    return moved


def learn_codebooks(vectors: DataFrame, key: str, column: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """Codebooks as an array (position, entry, value), from all rows of whole-number ``vectors``.

    They start as the parts of the ``entries`` vectors with the smallest ``key``; entries that no part is
    nearest to stay.  Without any vector there are none.
    """
    first = [r[0] for r in vectors.orderBy(key, column).limit(entries).select(column).collect()]
    if not first:
        return None
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]
    cut = F.array(*(F.slice(column, p * width + 1, width) for p in range(parts)))
    trie = vectors.select(F.posexplode(cut).alias("position", "values")).groupBy("position", "values").agg(F.count("*").alias("n"))
    trie = stored(trie.sortWithinPartitions("position", "values"), "vector-parts")
    for _ in range(rounds):
        books = _moved(trie, books)
    return books


def encode(column: Column | str, books: np.ndarray | None) -> Column:
    """``code`` and ``error`` of a column of whole-number vectors: an entry for each part, two hex digits or more, and the squared distance."""

    @F.arrow_udf("code string, error long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            codes, error = np.full(len(vectors), "", object), np.zeros(len(vectors), np.int64)
            if len(vectors):
                values = _matrix(vectors, books.shape[0] * books.shape[2]).reshape(len(vectors), *books.shape[::2])
                names = np.array([f"{e:02x}" for e in range(books.shape[1])], object)
                for p, entries in enumerate(books):
                    order = np.lexsort(values[:, p].T[::-1])
                    found, distance = nearest(values[order, p], entries)
                    codes[order] += names[found]
                    error[order] += distance
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(error)], names=["code", "error"])

    return of(column)


def digest(books: np.ndarray | None) -> str:
    """SHA-256 of all values of the codebooks in order, written in decimal with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist() if books is not None else ())).encode()).hexdigest()


def compress(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray | None]:
    """The rows of ``vectors`` that can be coded, with a struct ``coded`` (code, error) in place of ``column``; and the codebooks."""
    whole = whole_numbers(vectors, column, parts)
    books = learn_codebooks(whole.select(key, column), key, column, parts, entries, rounds)
    coded = free_name(vectors, "coded")
    return whole.withColumn(coded, encode(column, books)).drop(column), books
