"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("m")).withColumn("m", F.least("high", "m"))
    return (both.filter("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("m").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    return (links.join(least, "high")
            .select(F.explode(F.array(F.struct("high", F.col("m").alias("low")),
                                      F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("link"))
            .select("link.*").filter("high <> low").distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns) that is not its component's smallest.

    Each step is written to the shared folder; the driver sees only a count and a checksum.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .filter("high <> low").distinct(), "links")
    seen = None
    while (state := tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())) != seen:
        if not state[0]:
            break
        seen = state
        now = stored(_small_star(_large_star(now)), "links")
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
