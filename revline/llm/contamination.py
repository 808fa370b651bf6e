"""Benchmark passages in training text, found through suffix arrays of the training text.

Every task cuts its documents into shards of a few megabytes and sorts all suffixes of a shard, word
by word.  Every suffix of every benchmark item is then looked up by binary search: where it would
stand, its neighbours show its longest verbatim match.  Where that match is as long as a window, the
suffixes that share the window lie side by side, and their positions are its locations.

Words are runs of ASCII letters and digits and of all other characters above ASCII; A-Z is
lower-cased.  A window is ``width`` words in a row of an item; an item with fewer is one window.

The benchmark is sent to the tasks in blocks of bounded size, each a pass over the documents; usually
one block holds it all.  Null texts and texts without a word match nothing, nor do items without a
word.  Items with the same id count as one, repeated rows are judged alike, and an empty benchmark
or an empty table leaves every document clean.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.common import free_name
from revline.llm.suffixes import suffix_order

WIDTH = 10
# Bytes of text whose suffixes are sorted together, and of benchmark text that a task holds.
SHARD = 4 << 20
BLOCK = 16 << 20

# Letters and digits stay, A-Z is lower-cased, every other ASCII character becomes a space.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_FOUND = ("struct<n_words: bigint, spans: array<struct<start: int, n: int>>, items: array<string>, "
          "longest: struct<item: string, start: int, n: int>>")


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text."""
    return (text or b"").translate(_TO_WORDS).split()


def _joined(texts: list[list[bytes]], number, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers with ``gap`` after each text, and where each text starts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    tokens = np.full(int(sizes.sum()) + len(texts), gap, np.int64)
    tokens[np.delete(np.arange(len(tokens)), ends)] = np.fromiter(map(number, chain.from_iterable(texts)), np.int64)
    return tokens, ends - sizes


def _common(text: np.ndarray, at: np.ndarray, items: np.ndarray, start: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words in a row are the same from each pair of positions on, counted up to ``most``."""
    same, live = np.zeros(len(at), np.int64), np.flatnonzero(most > 0)
    while len(live):
        live = live[text[at[live] + same[live]] == items[start[live] + same[live]]]
        same[live] += 1
        live = live[same[live] < most[live]]
    return same


def _place(text: np.ndarray, order: np.ndarray, items: np.ndarray, start: np.ndarray, most: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: how many suffixes lie before each item suffix, or (``after``) before or level with it, by ``most`` words."""
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(order))
    while (live := np.flatnonzero(low < high)).size:
        mid = (low[live] + high[live]) // 2
        at, own = order[mid], start[live]
        same = _common(text, at, items, own, most[live])
        level = same == most[live]
        same -= level  # the word at which the two differ, or the last one compared
        before = np.where(level, after, text[at + same] < items[own + same])
        low[live], high[live] = np.where(before, mid + 1, low[live]), np.where(before, high[live], mid)
    return low


class _Benchmark:
    """One block of the benchmark: its words, its windows and their items."""

    def __init__(self, rows: list[tuple[str, str]], width: int):
        texts = [words(t.encode()) for _, t in rows]
        self.names = [i for i, _ in rows]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(chain.from_iterable(texts)), 1)}
        self.tokens, starts = _joined(texts, self.vocabulary.__getitem__, -1)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        windows = np.where(sizes > width, sizes - width + 1, np.minimum(sizes, 1))
        self.item = np.repeat(np.arange(len(texts)), windows)
        inner = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.start = starts[self.item] + inner
        self.width = np.minimum(sizes, width)[self.item]
        self.rest = sizes[self.item] - inner
        self.depth = int(sizes.max(initial=0))

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window numbers, their positions in ``text`` and how long each match goes on."""
        order = suffix_order(text, self.depth)
        place = _place(text, order, self.tokens, self.start, self.rest, False)
        longest = np.maximum(*(_common(text, order[np.clip(p, 0, len(order) - 1)], self.tokens, self.start, self.rest)
                               for p in (place - 1, place)))
        found = np.flatnonzero(longest >= self.width)
        first, last = (_place(text, order, self.tokens, self.start[found], self.width[found], after) for after in (False, True))
        many = np.cumsum(last - first)
        for k in range(int(many[-1]) // len(text) + 1 if len(found) else 0):  # no more pairs at once than words
            now = slice(*np.searchsorted(many, [k * len(text), (k + 1) * len(text)]))
            n = (last - first)[now]
            window = np.repeat(found[now], n)
            at = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[now], n)]
            yield window, at, _common(text, at, self.tokens, self.start[window], self.rest[window])

    def search(self, texts: list[bytes | None], before: list[dict | None]) -> list[dict]:
        """What is found in each text of a shard, together with what was found ``before``."""
        number = defaultdict(count(len(self.vocabulary) + 1).__next__, self.vocabulary)
        split = [words(t) for t in texts]
        text, starts = _joined(split, number.__getitem__, 0)
        hits = np.zeros(len(text) + 1, np.int64)
        items: list[set[str]] = [set(b["items"]) if b else set() for b in before]
        longest = [b["longest"] if b else None for b in before]
        for doc, b in enumerate(before):
            for span in b["spans"] if b else ():
                hits[starts[doc] + span["start"]] += 1
                hits[starts[doc] + span["start"] + span["n"]] -= 1
        for window, at, n in self.occurrences(text):
            np.add.at(hits, at, 1)
            np.add.at(hits, at + self.width[window], -1)
            doc = np.searchsorted(starts, at, "right") - 1
            for d, i in np.unique(np.stack([doc, self.item[window]]), axis=1).T.tolist():
                items[d].add(self.names[i])
            best = np.lexsort((at, -n, doc))
            for k in best[np.unique(doc[best], return_index=True)[1]].tolist():
                if not longest[doc[k]] or n[k] > longest[doc[k]]["n"]:
                    longest[doc[k]] = {"item": self.names[self.item[window[k]]], "start": int(at[k] - starts[doc[k]]), "n": int(n[k])}
        edges = np.diff((np.cumsum(hits) > 0).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        spans: list[list[dict]] = [[] for _ in texts]
        for doc, b, e in zip((np.searchsorted(starts, begin, "right") - 1).tolist(), begin.tolist(), end.tolist()):
            spans[doc].append({"start": b - int(starts[doc]), "n": e - b})
        return [{"n_words": len(s), "spans": p, "items": sorted(i), "longest": n} for s, p, i, n in zip(split, spans, items, longest)]


def _shards(texts: pa.Array, most: int) -> Iterator[slice]:
    """Rows whose texts together have about ``most`` bytes."""
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(size // most)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def _search(text: Column, before: Column, rows: list[tuple[str, str]], width: int, shard: int) -> Column:
    @F.arrow_udf(_FOUND)
    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        benchmark = _Benchmark(rows, width)
        for texts, found in batches:
            texts = texts.cast(pa.binary())
            parts = [pa.array(benchmark.search(texts[s].to_pylist(), found[s].to_pylist()), found.type) for s in _shards(texts, shard)]
            yield pa.concat_arrays([pa.array([], found.type), *parts])

    return of(text, before)


def find_passages(docs: DataFrame, benchmark: DataFrame, column: str = "passages", width: int = WIDTH,
                  shard: int = SHARD) -> DataFrame:
    """``docs`` with a struct ``column``: which passages of ``benchmark`` (``item_id, text``) each text holds.

    ``n_words`` counts the text's words, ``spans`` are the runs of words inside any window, ``items`` the ids of
    the items they come from, sorted as text, and ``longest`` is the longest verbatim match.
    """
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK + 1
    found = docs.withColumn(column, F.lit(None).cast(_FOUND))
    for block in range(blocks):
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        found = found.withColumn(column, _search(F.col("text"), F.col(column), rows, width, shard))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents without any passage of the benchmark."""
    passages = free_name(docs, "passages")
    return find_passages(docs, benchmark, passages, width).filter(F.size(f"{passages}.spans") == 0).select(*docs.columns)
