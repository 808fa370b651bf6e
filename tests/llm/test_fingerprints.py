"""Syncmer anchors against a plain search, and the likeness of edited texts."""
import re

from pyspark.sql import functions as F

from revline.llm import fingerprints as fp


def test_anchors_are_context_free(spark):
    passage = " ".join(f"word{i * 37 % 101} and{i}" for i in range(60))
    df = spark.createDataFrame([(passage,), ("Something else before it. " + passage,)], "text string")
    alone, later = (r[0] for r in df.select(fp.anchors("text")).collect())
    shift = len(re.findall(r"\S{1,3}", "Something else before it."))
    assert {(a.pos + shift, a.hash) for a in alone} <= {(a.pos, a.hash) for a in later}
    assert 0.3 < len(alone) / len(re.findall(r"\S{1,3}", passage)) < 0.7


def test_chosen_runs_have_their_least_pair_at_an_edge(spark):
    text = " ".join(f"{i * i % 977:03d}" for i in range(200))
    pieces = spark.createDataFrame([(i, p) for i, p in enumerate(text.split())], "i long, p string").select(
        "i", F.xxhash64("p").alias("h"))
    after = pieces.select((F.col("i") - 1).alias("i"), F.col("h").alias("h2"))
    inner = [r[0] for r in pieces.join(after, "i").orderBy("i").select(F.xxhash64("h", "h2")).collect()]
    want = [i + 1 for i in range(len(inner) - 3) if min(inner[i:i + 4]) in (inner[i], inner[i + 3])]
    got = spark.createDataFrame([(text,)], "text string").select(fp.anchors("text")).first()[0]
    assert [a.pos for a in got] == want


def test_likeness(docs):
    prints = docs.select("doc_id", "text", fp.fingerprint("text").alias("print"))
    rows = prints.select("text", fp.as_text("print").alias("hex"), fp.likeness("print", "print").alias("same"),
                         fp.likeness("print", fp.fingerprint(F.concat("text", F.lit(" tail of words")))).alias("near")).collect()
    assert len(rows) == docs.count()
    by_text = {}
    for r in rows:
        assert r.same == 1.0 and by_text.setdefault(r.text, r.hex) == r.hex
        assert r.text is None or len(r.text) < 300 or r.near > 0.8


def test_next_document(docs):
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (-r.doc_id, r.text or ""))
    want = [(r.doc_id, n.text) for r, n in zip(rows, rows[1:] + rows[:1])]
    got = fp.with_next(docs, {"text": "next_text"}).select("doc_id", "next_text").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_short_texts_have_an_anchor(spark):
    texts = [(" ".join(f"{i * j % 89:02d}" for j in range(1, n + 1)),) for i in range(1, 30) for n in range(1, 8)]
    prints = spark.createDataFrame(texts, "text string").select("text", fp.fingerprint("text").alias("print"))
    assert prints.filter(F.size("print") == 0).count() == 0
    assert spark.createDataFrame([("",), (None,), (" ",)], "text string").filter(F.size(fp.fingerprint("text")) > 0).count() == 0


def test_small_changes_and_moves_in_a_long_text_show(spark):
    words = [f"{i * i % 9973:04d}" for i in range(4000)]
    changed = words[:2000] + ["other"] + words[2001:]
    shuffled = [w for i in range(0, 4000, 4) for w in words[(i * 7) % 4000:(i * 7) % 4000 + 4]]
    rows = [(" ".join(words), " ".join(changed), " ".join(words[2000:] + words[:2000]), " ".join(shuffled))]
    df = spark.createDataFrame(rows, "a string, changed string, turned string, shuffled string")
    own = fp.fingerprint("a")
    r = df.select(*(fp.likeness(own, fp.fingerprint(c)).alias(c) for c in df.columns)).first()
    assert r.a == 1.0 and 0.99 < r.changed < 1.0 and r.turned > 0.9 and r.shuffled < 0.5


def test_shared_anchors_out_of_line_do_not_count(spark):
    a, moved = ([(h << 32) + p for h, p in enumerate(places, 1)] for places in ([1, 5, 9, 14], [1, 5, 30, 20]))
    r = spark.createDataFrame([(a, moved)], "a array<long>, b array<long>").select(fp.likeness("a", "b"), fp.likeness("b", "a")).first()
    assert tuple(r) == (2 / 6, 2 / 6)


def plain_likeness(a, b):
    """The same from two dicts of hash to position: anchors in line with a shared neighbour, over all of them."""
    if not a and not b:
        return 1.0
    both = sorted((a[h], b[h]) for h in a.keys() & b.keys())
    shift = [q - p for p, q in both]
    lined = sum(1 for i in range(len(shift)) if shift[i] in (shift[i - 1] if i else None, shift[i + 1] if i + 1 < len(shift) else None))
    shared = 1 if len(both) == 1 else lined
    return shared / (len(a) + len(b) - shared)


def test_likeness_equals_a_plain_version(stored_docs):
    near = fp.with_next(stored_docs.select("doc_id", "text"), {"text": "next_text"}, {"print": fp.fingerprint("text")})
    mixed = F.concat(F.substring("text", 1, 400), F.col("next_text"))
    rows = near.withColumn("mixed", fp.fingerprint(mixed)).select(
        "print", "next_print", "mixed", fp.likeness("print", "next_print").alias("to_next"), fp.likeness("print", "mixed").alias("to_mixed"),
        (F.col("next_print") == fp.fingerprint("next_text")).alias("same")).collect()
    high, low = (lambda v: v >> 32), (lambda v: v & 0xFFFFFFFF)
    for r in rows:
        own, after, mix = ({high(v): low(v) for v in p} for p in (r.print, r.next_print, r.mixed))
        assert r.same and abs(r.to_next - plain_likeness(own, after)) < 1e-12 and abs(r.to_mixed - plain_likeness(own, mix)) < 1e-12
    assert len(rows) == 200 and any(0 < r.to_mixed < 1 for r in rows)
