"""Toxicity scoring by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Words are cut at white space; only their letters count, in lower case.  A text's features are its
distinct words, word beginnings (which inflected forms share), word pairs and pairs with one word
between them, hashed into ``2 ** BITS`` slots.  Every slot has its own
learning rate, and the L1 penalty leaves most weights at exactly zero, so the fitted model is a
short list of slots that every task can hold.

The model is fitted on a bounded sample of labelled texts (``max_rows``), divided among
``SHARDS`` tasks whose weights are averaged.  Null and wordless texts get the score of the
bias alone.  With no labelled text every score is 0.5.  Repeated rows get the same score and an empty table an
empty result; a document labelled more than once is learned from as often.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 22
SHARDS = 4
BEGINNING = 4
NOT_LETTERS = re.compile(r"[\W\d_]+")


class Features:
    """Turns texts into feature slots; remembers the hashes of the words it has met."""

    def __init__(self, most: int = 300_000):
        self.whole: dict[str, int] = {}
        self.start: dict[str, int] = {}
        self.most = most

    def _learn(self, words: set[str]) -> None:
        for word in words:
            letters = NOT_LETTERS.sub("", word)
            self.whole[word] = xxhash.xxh64_intdigest(letters)
            self.start[word] = xxhash.xxh64_intdigest(letters[:BEGINNING], seed=1)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        if new := set(words).difference(self.whole):
            if len(self.whole) > self.most:
                self.whole.clear()
                self.start.clear()
                new = set(words)
            self._learn(new)
        one, start = (np.fromiter(map(table.__getitem__, words), np.uint64, len(words))
                      for table in (self.whole, self.start))
        near, skip = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd multipliers
        slots = np.concatenate([one, start, one[:-1] * near + one[1:], one[:-2] * skip + one[2:]])
        return ((slots * near) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_ftrl(rows: list[tuple[np.ndarray, int]], epochs: int, alpha: float, beta: float, l1: float,
             l2: float) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes over ``rows`` of (slots, label)."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias = bias_n = 0.0

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for slots, label in rows:
            w = weights(slots)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            rate = (np.sqrt(n[slots] + gradient * gradient) - np.sqrt(n[slots])) / alpha
            z[slots] += gradient - rate * w
            n[slots] += gradient * gradient
            bias_n += gradient * gradient
            bias -= alpha * gradient / (beta + bias_n ** 0.5)
    return weights(slice(None)), bias


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, epochs: int = 4, alpha: float = 1.0,
        beta: float = 1.0, l1: float = 4.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots, weights and bias learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, label).

    At most ``max_rows`` labelled documents are used, the first by a hash of their id; only those
    are broadcast to find the texts.
    """
    order = F.xxhash64("doc_id", F.lit(5))
    chosen = labels.filter(F.col("label").isNotNull()).orderBy(order, "doc_id").limit(max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        features = Features()
        rows = rows.sort_values("turn")
        found, bias = fit_ftrl([(np.unique(features(t)), y) for t, y in zip(rows.text, rows.label)], epochs, alpha, beta, l1, l2)
        slots = np.flatnonzero(found)
        return pd.DataFrame({"slot": np.append(slots, -1), "weight": np.append(found[slots], bias)})

    shards = sample.select(F.pmod(order, F.lit(SHARDS)).alias("shard"), F.xxhash64("doc_id").alias("turn"), "text",
                           "label").groupBy("shard").applyInPandas(shard, "slot long, weight double")
    parts = shards.toPandas()
    total = parts.groupby("slot").weight.sum() / max(int((parts.slot == -1).sum()), 1)
    bias = float(total.get(-1, 0.0))
    total = total.drop(-1, errors="ignore")
    return total.index.to_numpy(np.int64), total.to_numpy(float), bias


def score(text: Column | str, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """The probability that a text is toxic."""
    slots, weights, bias = model

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weighty = np.zeros(1 << BITS, bool)
        weighty[slots] = True
        weight = dict(zip(slots.tolist(), weights.tolist()))
        features = Features()

        def total(text: str | None) -> float:
            found = features(text)
            return bias + sum(weight[i] for i in sorted(set(found[weighty[found]].tolist())))

        for texts in batches:
            sums = np.array([total(t.as_py()) for t in texts], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))), pa.float64())

    return of(text)
