"""Exact and near duplicates against brute force over all pairs."""
import hashlib
import string
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from revline.llm import exact, simhash
from revline.llm.components import component_roots

ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_copies(docs):
    rows = [(r.doc_id, (r.text or "").translate(ASCII)) for r in docs.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t].append(i)
    want = sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for i, t in rows)
    assert sorted(map(tuple, exact.find_copies(docs, capacity=20).collect())) == want
    kept = exact.drop_copies(docs, capacity=20)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_directory_splits_only_overfull_buckets(spark):
    entries = spark.range(4096).select(F.shiftleft(F.col("id"), 48).alias("hash"))  # all in the lowest sixteenth
    slots = exact.directory(entries, capacity=1024, max_depth=12).collect()
    assert {r.depth for r in slots} == {6} and len({r.bucket for r in slots}) == 4


def brute_fingerprint(text, width):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_groups(docs):
    prints = [(r.doc_id, brute_fingerprint(r.text, 3)) for r in docs.collect()]
    group = brute_groups(prints, 2)
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_groups(docs).collect()]
    assert sorted(got) == sorted((i, p, group[i]) for i, p in prints)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_groups_with_null_or_equal_ids_keep_a_row_each(spark):
    texts = ["amber birch cedar delta", "ember fjord grove heath", "islet jetty knoll larch"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[1]), (7, texts[2]), (7, texts[0].upper()), (None, texts[2]), (7, texts[2])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_copies(df).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == [(7, t) for t in texts]
    unnamed = simhash.drop_near_copies(df.filter("doc_id is null")).collect()
    assert sorted(r.text for r in unnamed) == texts


def test_near_pairs_of_any_radius():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 40, dtype=np.uint64)
    for _ in range(3):  # near copies of some, one to several bits away
        prints = np.append(prints, prints[:60] ^ (np.uint64(1) << rng.integers(0, 64, len(prints[:60]), dtype=np.uint64)))
    for radius in (0, 1, 2, 3, 4):
        want = {(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= radius}
        i, j = simhash.near_pairs(prints, radius)
        assert set(zip(i.tolist(), j.tolist())) == want


def test_many_fingerprints_that_share_their_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that blocks are dealt into chunks
    prints = spark.range(300).select((F.col("id") * 7).alias("fingerprint"))
    values = [(7 * i, 7 * i) for i in range(300)]
    group = brute_groups(values, 1)
    roots = {r.node: r.root for r in component_roots(simhash.near_links(prints, 1)).collect()}
    assert {i: roots.get(i, i) for i, _ in values} == group


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 500).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in component_roots(links).collect()} == {(i, 0) for i in range(1, 500)}


def test_blocks_without_near_pairs_are_abandoned(monkeypatch):
    looks = []
    beyond = simhash._beyond
    monkeypatch.setattr(simhash, "_beyond", lambda *a: looks.append(1) or beyond(*a))
    prints = np.random.default_rng(3).integers(0, 2**63, 1000, np.uint64)
    assert len(simhash.near_pairs(prints, 2)[0]) == 0
    early = len(looks)
    prints[999] = prints[5] ^ np.uint64(6)
    assert [a.tolist() for a in simhash.near_pairs(prints, 2)] == [[999], [5]]
    assert early <= 4 * 4 < len(looks) - early  # four slices, each left within half of the planes; then one is read in full
