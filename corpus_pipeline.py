"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last one returns their tokens.  ``run`` writes every stage's
result to the cluster's shared folder and hands the next stage what it reads back, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm import bpe, exact, language, mixing, simhash
from revline.llm.common import free_name, stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language compression can't tell."""
    found = free_name(docs, "found")
    learned = language.learn_dictionaries(docs.select("doc_id", "text", "lang"))
    return (docs.withColumn(found, language.identify("text", learned))
            .filter(F.col(f"{found}.accepted")).select(*docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_copies(docs, width=3, radius=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and samples documents so that sources reach their target weights."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: packed token ids of every document in the mix."""
    encoded = docs.select("doc_id", bpe.encode("text", bpe.load_vocabulary()).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("exact dedup", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("source mixing", mixed_sources),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
