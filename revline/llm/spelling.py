"""Spelling variants: words one character apart are led back to the most frequent of them.

Of two words one edit apart, one begins with the first half of the other or ends with its second
half.  Every word is therefore entered in an index under the halves by which words of its length, one
more or one less can look for it, and each word searches among those that share one of its own halves.

A group of such words is searched through an FM-index of its delimited vocabulary: the suffixes that
begin with a pattern are an interval of ranks, and one character more narrows it by counting that
character before both ends.  A search first matches its half exactly and then goes on across the other
half, where it may once insert, leave out or replace a character.  The index of reversed words goes
from the first half to the right, that of the words themselves from the second half to the left.

Groups hold words of many halves and about ``GROUP`` words.  A half that more words than that share is
dealt into chunks, each of which is searched by every other, so no task holds more.

Null words don't count.  Repeated words are counted together.  An empty table gives an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.common import ascii_lower, stored
from revline.llm.suffixes import suffix_order

GROUP = 50_000


def letter_runs(text: Column | str) -> Column:
    """The runs of Latin letters in a text, with A-Z in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(ascii_lower(text), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


class _Index:
    """An FM-index over distinct words, searched from their first character on."""

    def __init__(self, words: list[str]):
        reversed_text = "\0" + "\0".join(w[::-1] for w in words) + "\0"
        codes = np.frombuffer(reversed_text.encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(codes, return_inverse=True)
        self.n = len(text)
        self.order = suffix_order(text)
        before = text[self.order - 1].astype(np.int64)
        # Ranks by the character before them: an entry's place is the rank of the suffix one longer.
        self.steps = np.sort(before * self.n + np.arange(self.n))
        self.starts = np.flatnonzero(text == 0)

    def longer(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of the suffixes that have ``letter`` before those of each interval."""
        return np.searchsorted(self.steps, letter * self.n + low), np.searchsorted(self.steps, letter * self.n + high)

    def word_at(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that each interval spells in full, by number, or -1."""
        place, end = self.longer(np.zeros(len(low), np.int64), low, high)
        rank = self.steps[np.minimum(place, self.n - 1)] % self.n
        return np.where(place < end, np.searchsorted(self.starts, self.order[rank]) - 1, -1)


def _spelled(words: list[str], letters: np.ndarray) -> np.ndarray:
    """Words as rows of letter numbers; beyond a word's end and for letters that are not in the index, -1."""
    width = max(map(len, words)) + 1
    codes = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(-1, width)
    place = np.minimum(np.searchsorted(letters, codes), len(letters) - 1)
    return np.where((letters[place] == codes) & (codes != 0), place, -1)


def one_edit_apart(index: _Index, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``word, found``: pairs of numbers of searching words and indexed ones that are one edit apart after the first ``exact`` characters."""
    spelled = _spelled(words, index.letters)
    size = np.fromiter(map(len, words), np.int64, len(words))
    word, at = np.arange(len(words)), np.zeros(len(words), np.int64)
    low, high = np.zeros(len(words), np.int64), np.full(len(words), len(index.starts))  # the suffixes that begin with a delimiter
    alphabet = np.arange(1, len(index.letters))
    edited: list[tuple[np.ndarray, ...]] = []
    while len(word):
        free = np.flatnonzero(at >= exact[word])
        w, p, lo, hi = word[free], at[free], low[free], high[free]
        own = spelled[w, p]
        inside = p < size[w]
        # Of several equal characters in a row the last is left out, and a new one goes behind them: each word is found once.
        left_out = inside & (spelled[w, np.minimum(p + 1, size[w])] != own)
        edited.append((w[left_out], p[left_out] + 1, lo[left_out], hi[left_out]))
        i, letter = np.nonzero(own[:, None] != alphabet)
        letter += 1
        new_lo, new_hi = index.longer(letter, lo[i], hi[i])
        some = new_lo < new_hi
        i, new_lo, new_hi = i[some], new_lo[some], new_hi[some]
        edited.append((w[i], p[i], new_lo, new_hi))
        replaced = inside[i]
        edited.append((w[i][replaced], p[i][replaced] + 1, new_lo[replaced], new_hi[replaced]))

        word, at, low, high = _onward(index, spelled, size, word, at, low, high)
    word, at, low, high = (np.concatenate(c) for c in zip(*edited))
    words_found, found = [], []
    while len(word):
        done = at == size[word]
        match = index.word_at(low[done], high[done])
        words_found.append(word[done][match >= 0])
        found.append(match[match >= 0])
        word, at, low, high = _onward(index, spelled, size, word, at, low, high)
    return np.concatenate(words_found), np.concatenate(found)


def _onward(index: _Index, spelled: np.ndarray, size: np.ndarray, word: np.ndarray, at: np.ndarray, low: np.ndarray,
            high: np.ndarray) -> tuple[np.ndarray, ...]:
    """The searches that match their word's next character, one character on."""
    letter = spelled[word, at]
    going = (at < size[word]) & (letter > 0)
    word, at, letter = word[going], at[going], letter[going]
    low, high = index.longer(letter, low[going], high[going])
    some = low < high
    return word[some], at[some] + 1, low[some], high[some]


def _near_in_group(words: pa.Table, backward: bool) -> pa.Table:
    """For each searching word of a group: how many others are near by one half, and the first of them by count and spelling."""
    word, n, exact = (words[c].to_pylist() for c in ("word", "n", "exact"))
    known = dict(zip(word, n))
    names, asking = list(known), {w: e for w, e in zip(word, exact) if e is not None}
    held, asked = ([w[::-1] for w in ws] if backward else list(ws) for ws in (names, asking))
    pairs = one_edit_apart(_Index(held), asked, np.fromiter(asking.values(), np.int64, len(asking))) if asking else ()
    asking_words = list(asking)
    near: dict[str, list] = {}
    for q, f in zip(*(side.tolist() for side in pairs)):
        w, other = asking_words[q], names[f]
        if backward and other.startswith(w[:len(w) // 2]):
            continue  # found from the first half as well
        rank = (-known[other], other)
        if old := near.get(w):
            old[0] += 1
            old[1] = min(old[1], rank)
        else:
            near[w] = [1, rank]
    best = [r for _, r in near.values()]
    return pa.table({"word": pa.array(near, pa.string()), "n_near": pa.array([k for k, _ in near.values()], pa.int64()),
                     "form_n": pa.array([-r[0] for r in best], pa.int64()), "form": pa.array([r[1] for r in best], pa.string())})


def _near_by_half(words: DataFrame, groups: int, backward: bool, group: int) -> DataFrame:
    """``word, n_near, form_n, form``: what each word finds among the words that share its first half, or (``backward``) its second."""
    size = F.length("word")

    def half(length: Column) -> Column:
        return (F.ceil(length / 2) if backward else F.floor(length / 2)).cast("int")

    own = half(size)
    places = F.explode(F.array_distinct(F.array(half(size - 1), own, half(size + 1)))).alias("half")
    shared = F.expr("right(word, half)") if backward else F.expr("left(word, half)")
    entries = words.select("word", "n", places).select(
        "word", "n", F.when(F.col("half") == own, F.col("half")).alias("exact"), F.xxhash64("half", shared).alias("key"))
    crowded = stored(entries.groupBy("key").agg(F.ceil(F.count("*") / group).cast("int").alias("chunks")).filter("chunks > 1"), "crowded-halves")
    dealt = entries.join(F.broadcast(crowded), "key", "left")  # at most one key for every ``group`` entries
    chunk = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    held = F.transform(every, lambda c: F.struct(F.lit(None).cast("int").alias("exact"), c.alias("asking"), chunk.alias("held")))
    asks = F.transform(every, lambda c: F.struct(F.col("exact"), chunk.alias("asking"), c.alias("held")))
    alone = F.array(F.struct("exact", F.lit(0).alias("asking"), F.lit(0).alias("held")))
    cells = F.when(F.col("chunks").isNull(), alone).when(F.col("exact").isNull(), held).otherwise(F.concat(held, asks))
    of_group = F.when(F.col("chunks").isNull(), F.pmod("key", F.lit(groups))).otherwise(F.col("key")).alias("of_group")
    dealt = dealt.select("word", "n", of_group, F.col("chunks").isNotNull().alias("crowded"), F.inline(cells))

    def search(rows: pa.Table) -> pa.Table:
        return _near_in_group(rows, backward)

    return dealt.groupBy("of_group", "crowded", "asking", "held").applyInArrow(search, "word string, n_near long, form_n long, form string")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``word, form``: where the chain of forms ends.  Each round doubles the steps taken."""
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(now.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        now = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return now


def group_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2, group: int = GROUP) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of at least ``min_chars`` characters that occurs ``min_count`` times.

    ``words`` has a row with ``word`` for each occurrence.  ``n_near`` counts the words one edit apart.  The most
    frequent of them is the word's form, if it occurs ``ratio`` times as often (the first by code points, if several do); the
    root is where following the forms ends, or the word itself.
    """
    counted = stored(words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= min_count), "spelling-words")
    groups = max(1, 2 * counted.count() // group)
    found = _near_by_half(counted, groups, False, group).union(_near_by_half(counted, groups, True, group))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    joined = counted.join(near, "word", "left")
    enough = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
                                  F.when(enough, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = _roots(judged.filter(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
