"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the corpus in proportion to its weight, but no source is
repeated more than ``max_epochs`` times: a source above that level is clamped to it and
the excess is shared out again by weight among the rest, until no target is above its cap.
A source's target then becomes whole repetitions of all its documents plus one more
repetition of a seeded part of them.

The seeded part is cut exactly rather than drawn: each document falls into one of
``SLICES`` slices by a hash of its id, and the slices are taken in order up to the running
total nearest to the amount wanted.  So even a source of a few long documents comes as
near its target as whole documents allow, and only (source, slice) totals are ever shuffled.

Null texts have size 0.  A null source is a source of its own.  A source whose documents
hold no words gets target 0.  Repeated rows count as often as they appear, and rows with
the same id are taken together.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.llm.common import WORD, free_name, stored
from revline.operators.base import sized_broadcast

SLICES = 4096


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source, weight``: the weights in turn over the sources in code-point order, null last.

    ``sources`` has one row per source, so the ordering window sees sources, not documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    return sources.select("source", weight.alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``; targets add up to the total size.

    Each pass clamps the sources that stand above their cap and computes the level of the
    others anew.  The driver holds only the totals of a pass.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    clamped = -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        n, held, weight = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == clamped or not weight:
            break
        clamped, level = n, (total - (held or 0.0)) / weight
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def plan_mix(docs: DataFrame, weigh=rotating_weights, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Adds ``size, source_size, target, copies`` to the documents.

    ``copies`` is how often the mix takes the document.  ``weigh`` maps a table of sources to
    ``source, weight``.  New names that ``docs`` already uses get a trailing underscore.
    """
    size, piece, key = (free_name(docs, n) for n in ("size", "slice", "mix_source"))
    sized = docs.withColumns({
        size: F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        piece: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES)).cast("int"),
    })
    slices = stored(sized.groupBy("source", F.col(piece).alias("slice")).agg(F.sum(size).alias("words")),
                    "mix-slices")
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighed = sources.join(weigh(sources).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    targets = fill_targets(stored(weighed.drop("of"), "mix-sources"), max_epochs)

    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs)).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    cuts = (slices.withColumn("running", running).withColumnRenamed("source", "of")
            .join(sized_broadcast(targets.select("source", "rest")), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", "rest")
            .agg(F.min(F.struct(F.abs(F.col("running") - F.col("rest")).alias("off"), F.col("slice"))).alias("cut"))
            .select(F.col("source").alias("of"),
                    F.when(F.col("cut.off") < F.col("rest"), F.col("cut.slice")).otherwise(-1).alias("last_slice")))
    plan = stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")))
                  .select(F.col("source").alias(key), "source_size", "target", "whole", "last_slice"), "mix-plan")
    # Names of the plan are made free of the documents' own before the two meet.
    names = {c: free_name(sized, c) for c in ("source_size", "target", "whole", "last_slice")}
    plan = plan.withColumnsRenamed(names)
    copies = F.col(names["whole"]) + (F.col(piece) <= F.col(names["last_slice"])).cast("long")
    return (sized.join(sized_broadcast(plan), F.col("source").eqNullSafe(F.col(key)))
            .withColumn(free_name(docs, "copies"), copies.cast("long"))
            .drop(piece, key, names["whole"], names["last_slice"]))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as many times as the plan takes it, with its own columns."""
    planned = plan_mix(docs, **options)
    copies = free_name(docs, "copies")
    turn = free_name(planned, "turn")
    return (planned.filter(F.col(copies) > 0)
            .withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).select(*docs.columns))
