"""Vector codes against a plain version of the same rounds."""
import math
import random

import numpy as np
import pytest

from revline.llm import queries, vector_codes


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by plain loops; ``rows`` are (id, vector)."""
    whole = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(whole[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in whole]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for c in cut:
                groups.setdefault(closest(c[p], book)[1], []).append(c[p])
            for n, members in groups.items():
                book[n] = [sum(m) // len(members) for m in zip(*members)]
    found = [[closest(c[p], books[p]) for p in range(parts)] for c in cut]
    return sorted((i, "".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for (i, _), f in zip(whole, found)), books


@pytest.mark.parametrize("scale", [0.01, 1.0, 2000.0])
def test_codes_equal_plain_rounds(spark, scale):
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0, scale), 3) for _ in range(8)]) for i in range(150)]
    rows += [(i, rows[i % 7][1]) for i in range(150, 260)] + [(300, [0.0] * 8)] * 2
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] + [0.0] * 7), (404, []), (405, [1.0] * 4), (406, [1.0] * 3)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, coded string").repartition(5)
    coded, books = vector_codes.compress(df, parts=2, entries=20, rounds=3)
    want, want_books = plain(rows, 2, 20, 3)
    assert books.tolist() == want_books
    assert sorted((r.vec_id, r.coded_.code, r.coded_.error) for r in coded.collect()) == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(df)
    assert coded.count() == 0 and books is None


def test_huge_values_are_held_at_the_limit(spark):
    df = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0])], "vec_id long, embedding array<float>")
    _, books = vector_codes.compress(df, parts=2)
    assert books[0].tolist() == [[2**24], [-2**24]]


def test_errors_of_a_label_add_up(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(2).tolist(), [None, 1, 2][i % 3]) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_codes(spark, str(tmp_path)).collect()
    totals = {}
    for r in got:
        totals[r.vec_id % 3] = totals.get(r.vec_id % 3, 0) + r.error
    assert len(got) == 300 and all(r.label_error == totals[r.vec_id % 3] for r in got)
    assert len({r.codebooks_sha256 for r in got}) == 1 and max(r.label_error for r in got) > 0
