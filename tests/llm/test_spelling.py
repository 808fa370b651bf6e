"""Spelling variants against a plain comparison of all words."""
import random

import pytest
from pyspark.sql import functions as F

from revline.llm import spelling


def edits(word, letters):
    """All strings exactly one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain(counts, min_chars, min_count):
    known = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    letters = set("".join(known))
    rows, forms = {}, {}
    for w, n in known.items():
        near = sorted((-known[o], o) for o in edits(w, letters) if o in known)
        if near and -near[0][0] >= 2 * n:
            forms[w] = near[0][1]
        rows[w] = (n, len(near))
    out = set()
    for w, (n, n_near) in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, n, n_near, forms.get(w), known.get(forms.get(w)), root))
    return out


@pytest.mark.parametrize("group", [50_000, 40])
def test_variants_equal_a_plain_comparison(spark, group):
    rng = random.Random(7)
    counts = {"".join(rng.choices("abé", k=rng.randrange(3, 9))): rng.choice([1, 2, 3, 5, 9, 30, 80]) for _ in range(900)}
    counts |= {"a" * 20: 3, "a" * 21: 9, "a" * 19: 30, "common" + "xyz" * 200: 4, "common" + "xyz" * 199 + "xy": 2, "common" + "xyz" * 199 + "xz": 9}
    df = spark.createDataFrame(list(counts.items()), "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")))
    df = df.unionByName(spark.createDataFrame([(None, 1), ("", 1)], "word string, col int"))
    got = spelling.group_variants(df, min_chars=4, min_count=2, group=group).collect()
    want = plain(counts, 4, 2)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    df = spark.createDataFrame([("Größe ÀB-c d1e",), (None,), ("",)], "text string")
    assert [r[0] for r in df.select(spelling.letter_runs("text")).collect()] == [["größe", "Àb", "c", "d", "e"], None, []]
