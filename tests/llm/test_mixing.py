"""Source targets against a plain water-filling loop, and the words taken against the targets."""
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revline.llm import mixing


def brute_targets(sizes, cap=3.0):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, target, free = sum(sizes.values()), {}, set(order)
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > cap * sizes[s]}
        target |= {s: cap * sizes[s] for s in full} if full else {s: weight[s] * level for s in free}
        free = free - full if full else set()
    return target


def test_plan(docs):
    plan = mixing.plan_mix(docs.drop("size", "copies")).collect()
    assert len(plan) == docs.count()
    sizes = defaultdict(int)
    for r in plan:
        assert r.size == len((r.text or "").encode().split())
        sizes[r.source] += r.size
    target, taken, most = brute_targets(sizes), defaultdict(int), defaultdict(int)
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        most[r.source] = max(most[r.source], r.size)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= most[s] + sizes[s] / 100


def test_mix_repeats_whole_rows(docs):
    planned = mixing.plan_mix(docs.drop("size", "copies"))
    want = sorted(r.doc_id for r in planned.collect() for _ in range(r.copies))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and sorted(r.doc_id for r in mixed.collect()) == want


def test_seed_decides_and_reruns_agree(made):
    take = lambda seed: {(r.doc_id, r.copies) for r in mixing.plan_mix(made.drop("copies"), seed=seed).collect()}
    assert take(1) == take(1)


def test_sources_within_reach_get_their_share(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                    F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    taken = {r.source: r.n for r in mixing.mix(rows).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert all(abs(taken[s] - 500 * w) < 15 for s, w in zip("abc", (1, 2, 3)))
