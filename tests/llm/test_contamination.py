"""Benchmark passages against a plain search, word by word."""
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revline.llm import contamination
from revline.llm.suffixes import suffix_order


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items, width):
    """Hit positions, items with a window in the text, and the length of the longest match that has one."""
    own, hit, found, longest = words(text), set(), set(), 0
    for name, item in items:
        other = words(item)
        for i in range(max(len(other) - width + 1, min(len(other), 1))):
            window = other[i:i + width]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
                    n = len(window)
                    while own[at + n:at + n + 1] == other[i + n:i + n + 1] != []:
                        n += 1
                    longest = max(longest, n)
    return len(own), hit, sorted(found), longest


@pytest.mark.parametrize("depth", [None, 5])
def test_suffix_order(depth):
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 400):
        tokens = rng.integers(0, 3, n)
        order = suffix_order(tokens, depth).tolist()
        assert sorted(order) == list(range(n))
        keys = [tokens[i:i + (depth or n)].tolist() for i in order]
        assert keys == sorted(keys)


# Made-up items: long, short, of one word, repeating themselves, without words, null and with the same id.
ITEMS = [(1, "a b a b a b a b"), (2, "c d"), (3, "E"), (10, "b c a b c a, b c a b"), (4, " .,! "), (5, None),
         (None, "a a"), (6, "ä b Ä b c d"), (6, "d d d d d d"), (7, "zz yy xx")]


def made_texts():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a b c d ä Ä B".split(), k=rng.randrange(60))) for _ in range(300)]
    return [*texts, None, "", " ., ", "e", "E!", "c. D", "a b " * 3000, "zz", "zz yy-xx", "zz yy-xx"]


@pytest.mark.parametrize("shard,block", [(4 << 20, 16 << 20), (500, 30)])
def test_passages_equal_a_plain_search(spark, monkeypatch, shard, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").coalesce(2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = contamination.find_passages(docs, items, width=4, shard=shard).collect()
    known = [(i, t) for i, t in ITEMS if i is not None and t]
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found, longest = plain(r.text, known, 4)
        got = {p for s in r.passages.spans for p in range(s.start, s.start + s.n)}
        assert (r.passages.n_words, got, r.passages["items"]) == (n, hit, found), r.text
        assert (r.passages.longest.n if r.passages.longest else 0) == longest


def test_clean_documents_stay_as_they_are(docs, spark):
    items = spark.createDataFrame([(1, "amber birch cedar")], "item_id int, text string")
    kept = contamination.drop_contaminated(docs.withColumn("passages", F.lit(1)), items)
    assert kept.columns == [*docs.columns, "passages"]
    wanted = [r.doc_id for r in docs.collect() if "amber birch cedar" not in " ".join(words(r.text))]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(wanted)
    assert contamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
