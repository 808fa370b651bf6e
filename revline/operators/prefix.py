"""Ordered running sums that stay parallel at any size.

A SQL window such as ``SUM(x) OVER (PARTITION BY year ORDER BY ...)`` sends a
whole year of rows to one task.  ``running_sum`` computes the same values in
three distributed steps:

1. range-partition the rows on (group, order) keys into ``n`` balanced,
   ordered partitions and tag each row with its partition number;
2. total each (partition, group) pair -- at most ``n`` + groups rows -- and take
   the exclusive prefix of those totals per group, a tiny window;
3. join the prefixes back (broadcast when the groups are few), sort each
   partition and add the running sum inside it with a vectorised Arrow pass.

The range-partitioning shuffle uses an explicit partition count, so adaptive
execution never re-cuts it.  The per-partition totals are read from the same
Arrow pass as the rows, so both consumers share one reused exchange and one set
of range bounds; where a session disables exchange reuse, the tagged rows are
checkpointed instead.  A lost executor only re-runs map tasks into the same
fixed bounds, so partition numbers stay consistent.  Inside a task the pass resets at every change of
(partition, group), so the result does not depend on how rows are laid out.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_V, _PID, _OS, _OC = "_rs_value", "_rs_part", "_rs_off_sum", "_rs_off_count"
_LS, _LC, _LI = "_rs_sum", "_rs_count", "_rs_index"

# The Arrow pass runs in Python workers; ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _partitions(df: DataFrame, n: int | None) -> int:
    return n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _changes(cols: list[pa.Array], n: int) -> np.ndarray:
    """True where a row starts a new run of equal keys (NULL equals NULL)."""
    ch = np.zeros(n, dtype=bool)
    ch[0] = True
    if n < 2:
        return ch
    for a in cols:
        cur, prev = a.slice(1), a.slice(0, n - 1)
        diff = pc.fill_null(pc.not_equal(cur, prev), False)
        one_null = pc.xor(pc.is_null(cur), pc.is_null(prev))
        ch[1:] |= pc.or_(diff, one_null).to_numpy(zero_copy_only=False)
    return ch


def _run_sums(vals: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Inclusive cumulative sums of ``vals`` restarting at each True in ``starts``."""
    cs = np.cumsum(vals)
    base = cs - vals
    run = np.cumsum(starts) - 1
    return cs - base[np.flatnonzero(starts)][run]


def _local_running(key_names: list[str]):
    """Arrow pass: running sum and count of non-null values within runs of equal keys."""
    def fn(batches):
        carry_key, carry_s, carry_c, carry_i = None, 0, 0, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(k) for k in key_names]
            starts = _changes(keys, n)
            v = batch.column(_V)
            vals = pc.fill_null(v, 0).to_numpy(zero_copy_only=False).astype(np.int64)
            has = pc.is_valid(v).to_numpy(zero_copy_only=False).astype(np.int64)
            s = _run_sums(vals, starts)
            c = _run_sums(has, starts)
            i = _run_sums(np.ones(n, dtype=np.int64), starts)
            if carry_key is not None and tuple(k[0].as_py() for k in keys) == carry_key:
                head = np.flatnonzero(starts)
                end = head[1] if len(head) > 1 else n
                s[:end] += carry_s
                c[:end] += carry_c
                i[:end] += carry_i
            carry_key = tuple(k[n - 1].as_py() for k in keys)
            carry_s, carry_c, carry_i = int(s[-1]), int(c[-1]), int(i[-1])
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(s, type=pa.int64()), pa.array(c, type=pa.int64()),
                                 pa.array(i, type=pa.int64())],
                names=batch.schema.names + [_LS, _LC, _LI])
    return fn


def running_sum(df: DataFrame, value: Column, order_by: list[Column], partition_by: list[str] = (),
                out: str = "running", count_out: str | None = None, num_partitions: int | None = None,
                few_groups: bool = True) -> DataFrame:
    """Adds ``out``: the sum of non-null ``value`` over the rows of the same ``partition_by`` group
    that come at or before this row in ``order_by`` order (a ROWS frame from the start).

    ``value`` must be integral (pass money as cents); ``order_by`` must order the rows of a
    group totally (end it with a unique key).  ``out`` is NULL while no non-null value has
    been seen.  ``count_out``, when given, keeps the running count of non-null values.
    ``few_groups`` says the number of groups is small enough to broadcast per-partition offsets.
    """
    partition_by = list(partition_by)
    n = _partitions(df, num_partitions)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    ranged = (df.withColumn(_V, value.cast("long"))
                .repartitionByRange(n, *keys)
                .withColumn(_PID, F.spark_partition_id()))
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        # Without exchange reuse the two readers below could cut different ranges;
        # fix the partition numbers in storage instead.
        ranged = ranged.checkpoint(eager=True)
    ranged = ranged.sortWithinPartitions(F.col(_PID), *keys)
    schema = StructType(ranged.schema.fields + [StructField(c, LongType(), False) for c in (_LS, _LC, _LI)])
    local = ranged.mapInArrow(_local_running([_PID, *partition_by]), schema)
    # Totals of each (partition, group) run are its last row's running values.  They are read
    # from the same pass as the rows, so both share one range exchange and one set of bounds.
    totals = local.groupBy(_PID, *partition_by).agg(
        F.max_by(_LS, _LI).alias("_ts"), F.max_by(_LC, _LI).alias("_tc"))
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(_PID).alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in partition_by],
        F.coalesce(F.sum("_ts").over(before), F.lit(0)).cast("long").alias(_OS),
        F.coalesce(F.sum("_tc").over(before), F.lit(0)).cast("long").alias(_OC),
    )
    if few_groups:
        offsets = F.broadcast(offsets)
    cond = [local[_PID] == offsets["_o_part"]] + [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in partition_by]
    joined = local.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    count = F.col(_OC) + F.col(_LC)
    result = joined.withColumn(out, F.when(count > 0, F.col(_OS) + F.col(_LS)))
    if count_out:
        result = result.withColumn(count_out, count)
    return result.drop(_V, _PID, _OS, _OC, _LS, _LC, _LI, "_o_part", *[f"_o_{c}" for c in partition_by])
