"""Language identification and toxicity: accuracy on rows held out from learning."""
import os

from pyspark.sql import functions as F

from revline.llm import language, toxicity
from revline.llm.common import id_remainder


def larger(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_languages_of_held_out_documents(spark):
    docs = larger(spark, "documents").withColumn("out", id_remainder("doc_id", 3) == 1)
    learned = language.learn_dictionaries(docs.filter("not out"))
    rows = docs.filter("out").select("lang", language.identify("text", learned).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in rows) > 0.96 * len(rows)
    assert sum(r.found.accepted for r in rows) > 0.98 * len(rows)


def test_languages_of_odd_texts(made):
    learned = language.learn_dictionaries(made)
    assert set(learned) == {"de", "en"}
    rows = made.withColumn("found", language.identify("text", learned)).collect()
    for r in rows:
        none = r.doc_id in (1, 2, 3, 13)
        assert (r.found.lang == "und") == none and 0 <= r.found.score <= 1 and not (none and r.found.accepted)
    unlearned = made.select(language.identify("text", language.learn_dictionaries(made.limit(0))).alias("f"))
    assert {r.f.lang for r in unlearned.collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark):
    docs = larger(spark, "documents").select("doc_id", "text")
    rude = "grumbo"  # a made-up insult, in inflected forms
    marked = docs.withColumn("toxic", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).withColumn(
        "text", F.when(F.col("toxic"), F.concat("text", F.lit(f" you {rude}"), F.expr("char(97 + doc_id % 26)"))).otherwise(F.col("text")))
    out = id_remainder("doc_id", 4) == 2
    model = toxicity.fit(marked, marked.filter(~out).select("doc_id", F.col("toxic").cast("int").alias("label")))
    rows = marked.filter(out).select("toxic", toxicity.score("text", model).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in rows)
    assert sum((r.p >= 0.3) == r.toxic for r in rows) > 0.95 * len(rows)


def test_toxicity_of_odd_texts(made):
    labels = made.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    rows = made.select("doc_id", toxicity.score("text", toxicity.fit(made, labels)).alias("p")).collect()
    assert len(rows) == made.count() and all(0 <= r.p <= 1 for r in rows)
    named_alike = toxicity.fit(made.withColumns({"label": F.lit("x"), "turn": F.lit(1), "shard": F.lit(1)}), labels)
    assert named_alike[2] == toxicity.fit(made, labels)[2]
    unlearned = toxicity.fit(made, labels.limit(0))
    assert {r.p for r in made.select(toxicity.score("text", unlearned).alias("p")).collect()} == {0.5}


def test_number_signs_are_no_letters(made, spark):
    df = spark.createDataFrame([("½ ²",), ("Ⅷ",), ("①½ 12",), ("½ liter",)], "text string")
    got = [r[0] for r in df.select(language.identify("text", language.learn_dictionaries(made))["lang"]).collect()]
    assert got[:3] == ["und"] * 3 and got[3] != "und"


def test_languages_are_learned_from_whole_texts(spark):
    long_text = "amber " * 3000 + "zwölf"
    df = spark.createDataFrame([(1, long_text, "de")], "doc_id long, text string, lang string")
    assert language.learn_dictionaries(df)["de"].decode().endswith("zwölf")
