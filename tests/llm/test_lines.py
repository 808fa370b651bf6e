"""Repeated lines against plain edit distances over all pairs of lines."""
import itertools
import random

import pytest
from pyspark.sql import functions as F

from revline.llm import lines, queries


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, n):
    for _ in range(n):
        i = rng.randrange(len(line) + 1)
        line = rng.choice([line[:i] + rng.choice("abé") + line[i:], line[:i] + line[i + 1:], line[:i] + "b" + line[i + 1:]])
    return line


def brute(rows, edits, min_chars):
    """doc_id to text and number of dropped lines, for rows of distinct ids."""
    places = [(i, p, line) for i, t in rows if t is not None for p, line in enumerate(t.split("\n")) if any(map(str.isalnum, line))]
    texts = sorted({line for *_, line in places})
    group = {t: t for t in texts}
    near = [(a, b) for a, b in itertools.combinations(texts, 2)
            if min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits]
    for _ in texts:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    first = {}
    for i, p, line in places:
        first[group[line]] = min(first.get(group[line], (i, p)), (i, p))
    gone = {(i, p) for i, p, line in places if first[group[line]] != (i, p)}
    return {i: (None if t is None else "\n".join(x for p, x in enumerate(t.split("\n")) if (i, p) not in gone),
                sum(d == i for d, _ in gone)) for i, t in rows}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_against_all_pairs(spark, edits):
    rng = random.Random(edits)
    lines_ = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(4, 40))) for _ in range(25)]
    lines_ += [edited(rng, rng.choice(lines_), rng.randrange(1, edits + 2)) for _ in range(60)] + ["", "--", "x"] * 3
    rng.shuffle(lines_)
    rows = [(i, "\n".join(lines_[i * 5:i * 5 + 5])) for i in range(19)] + [(98, None), (99, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("dropped", F.lit(1))
    got = lines.drop_repeated_lines(df, edits, min_chars=8)
    assert got.columns == ["doc_id", "text", "dropped", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_dropped) for r in got.collect()} == brute(rows, edits, 8)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_edit_distance(spark, most):
    rng = random.Random(most)
    base = ["".join(rng.choice("ab") for _ in range(rng.randrange(0, 12))) for _ in range(300)]
    pairs = [(a, edited(rng, a, rng.randrange(0, 5))) for a in base]
    df = spark.createDataFrame(pairs, "a string, b string")
    for r in df.withColumn("near", lines.edits_within(F.col("a"), F.col("b"), most)).collect():
        assert r.near == (distance(r.a, r.b) <= most), r


def test_odd_documents(made):
    rows = lines.drop_repeated_lines(made).collect()
    assert len(rows) == made.count()
    twice = [r for r in rows if r.doc_id == 15]
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].n_dropped == 0  # repeated rows are one document
    assert lines.drop_repeated_lines(made.limit(0)).count() == 0


def test_longer_lines_may_differ_in_more_characters(spark):
    rng = random.Random(7)
    base = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (9, 15, 16, 17, 23, 24, 25, 31, 33, 40, 48, 60) for _ in range(3)]
    every = {line: rng.getrandbits(60) for line in base + [edited(rng, rng.choice(base), rng.randrange(1, 7)) for _ in range(250)]}
    df = spark.createDataFrame([(i, line) for line, i in every.items()], "line_id long, line string")
    got = {(r.a, r.b) for r in lines.near_lines(df, 5, 8, chars_per_edit=8).collect()}
    want = {tuple(sorted((every[a], every[b]))) for a, b in itertools.combinations(every, 2) if min(len(a), len(b)) >= 8
            and abs(len(a) - len(b)) <= 5 and distance(a, b) <= min(5, min(len(a), len(b)) // 8)}
    assert got == want and len(want) > 50
