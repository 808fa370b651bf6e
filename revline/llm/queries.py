"""Ready-made corpus jobs: each takes (spark, tables_dir) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm import bpe, contamination, exact, language, lines, mixing, simhash, surrogates, toxicity, url_rules
from revline.llm import vector_codes as codes
from revline.llm.common import id_remainder, stored
from revline.operators.base import sized_broadcast


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _hex16(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


# host, path, verdict
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), r))) for r in URL_RULES))
    rules = spark.range(1).select(F.inline(rows))
    return url_rules.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    vocabulary = bpe.load_vocabulary()
    docs = table(spark, tables_dir, "documents").select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    labels = table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs.select("doc_id", "text"), labels)
    score = toxicity.score("text", model)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash.near_groups(table(spark, tables_dir, "documents").select("doc_id", "text"), width=3, radius=2)
    return groups.withColumn("fingerprint", _hex16(F.col("fingerprint")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    mixed = mixing.plan_mix(table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", F.col("target").cast("double"),
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the documents outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    learned = language.learn_dictionaries(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify("text", learned).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact.find_copies(table(spark, tables_dir, "documents").select("doc_id", "text"))


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates.

    The key is fixed here, so that reruns agree; pass a secret one to
    ``surrogates.replace_personal_data`` where surrogates must not be guessed.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key="documents")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has, but for one character."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, edits=1)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark as well, and in which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, tables_dir, "benchmark"), "found")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["n"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        "found.spans", "found.longest")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and its error, beside the error of all embeddings with the same label."""
    coded, books = codes.compress(table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded.select("vec_id", "label", "coded.code", "coded.error"), "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sized_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.digest(books)).alias("codebooks_sha256"))
