"""Exact duplicates through an extendible-hash index on shared files.

Texts are compared after lower-casing A-Z.  The index holds one entry per distinct text:
its 64-bit hash, its digest, how many documents share it and which of them stays.  Entries
are formed by grouping on the hash *and* the text itself, so two texts whose hashes collide
stay apart as links of one chain; copies already collapse on the map side, which keeps a
text that a third of all documents share from filling one task.

The directory is addressed by the leading bits of the hash.  It starts with one bucket and
doubles where a bucket holds more than ``capacity`` entries, so each bucket is a contiguous
range of hashes of bounded size (past 2 ** MAX_DEPTH times ``capacity`` entries, buckets grow
with the table).  One task owns a bucket and writes its file; a lookup joins
on bucket, hash and digest.

Null counts as the empty text.  Of rows with equal texts the largest id stays; repeated rows
with that id are all marked as kept, and ``drop_copies`` returns only one of them.  Null ids
lose to any other.  An empty table gives an empty index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.common import ascii_lower, keep_rows, stored
from revline.session import work_dir

# Most leading hash bits that the directory can use.
MAX_DEPTH = 12


def _slot(depth: int) -> Column:
    """The leading ``depth`` bits of ``hash`` as a number."""
    return F.shiftrightunsigned("hash", 64 - depth).cast("int")


def directory(entries: DataFrame, capacity: int, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``slot, depth, bucket`` for every slot of ``max_depth`` bits that holds entries.

    A slot belongs to the shallowest bucket around it that is not overfull.  The table has at
    most 2 ** max_depth rows whatever the number of entries.
    """
    slots = entries.groupBy(_slot(max_depth).alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {max_depth} - depth)"))
    held = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("held"), F.collect_list("slot").alias("slots"))
    fits = held.filter((F.col("held") <= capacity) | (F.col("depth") == max_depth))
    return (fits.withColumn("slot", F.explode("slots")).groupBy("slot").agg(F.min("depth").alias("depth"))
            .withColumn("bucket", F.concat_ws("-", "depth", F.expr(f"shiftright(slot, {max_depth} - depth)"))))


def build_index(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """The stored index: ``hash, text_sha256, keep_id, group_size, bucket``, one file per bucket."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    chains = docs.select("doc_id", text.alias("bytes")).groupBy(F.xxhash64("bytes").alias("hash"), "bytes").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored(chains.select("hash", F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size"),
                     "text-entries")
    slots = directory(entries, capacity).withColumnRenamed("slot", "at")
    path = work_dir(docs.sparkSession, "text-index")
    (entries.join(F.broadcast(slots.select("at", "bucket")), _slot(MAX_DEPTH) == F.col("at")).drop("at")
     .repartition("bucket").sortWithinPartitions("bucket", "hash").write.partitionBy("bucket").parquet(path))
    return docs.sparkSession.read.schema("hash long, text_sha256 string, keep_id long, group_size long, bucket string") \
        .parquet(path)


def find_copies(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``."""
    index = build_index(docs, capacity).drop("bucket")
    text = ascii_lower(F.coalesce("text", F.lit("")))
    probes = docs.select("doc_id", text.alias("bytes")).select(
        "doc_id", F.xxhash64("bytes").alias("hash"), F.sha2("bytes", 256).alias("text_sha256"))
    return probes.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """``docs`` with one row for each distinct text."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    kept = build_index(docs, capacity).select(F.col("keep_id").alias("doc_id"), "hash")
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id"), "hash": F.xxhash64(text)})
