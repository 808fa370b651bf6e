"""The distributed running sum and rank equal plain windows, whatever the partitioning."""

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import model
from revline.operators.ledger import exact_percentile, month_order_ledger, value_counts
from revline.operators.prefix import running_sum


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(0, 3), rnd.randint(0, 50), None if rnd.random() < 0.1 else rnd.randint(-5, 20))
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, g int, k int, v long")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_running_sum_equals_window(spark, parts):
    df = _data(spark).repartition(5)
    got = running_sum(df, F.col("v"), [F.col("k"), F.col("id")], ["g"], out="run", count_out="cnt",
                      num_partitions=parts)
    w = Window.partitionBy("g").orderBy("k", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("run2"), F.count("v").over(w).alias("cnt2"))
    j = got.join(want, "id")
    assert j.count() == 3000
    assert j.filter(~F.col("run").eqNullSafe(F.col("run2")) | (F.col("cnt") != F.col("cnt2"))).count() == 0


def test_rank_from_value_counts_equals_window(spark):
    df = _data(spark).withColumn("v", F.col("v").cast("decimal(12,2)"))
    _, counted = value_counts(df, "v", ["g"])
    got = counted.withColumn("rk", F.col("_upto") - F.col("_k") + 1)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select(F.col("g").alias("g2"), F.col("v").alias("v2"), F.rank().over(w).alias("rk2"))
    j = got.join(want, F.col("g").eqNullSafe(F.col("g2")) & F.col("v").eqNullSafe(F.col("v2")))
    assert j.count() == 3000
    assert j.filter(F.col("rk") != F.col("rk2")).count() == 0


def test_exact_percentile_interpolates_like_numpy(spark):
    import numpy as np
    rnd = random.Random(3)
    vals = [D(rnd.randint(0, 100000)) / 100 for _ in range(997)] + [D("5.00")] * 50
    df = spark.createDataFrame([(1, v) for v in vals] + [(1, None)], "g int, v decimal(12,2)")
    got = exact_percentile(*value_counts(df, "v", ["g"]), "v", 0.9, ["g"]).first().percentile
    want = np.percentile(np.array([float(v) for v in vals]), 90, method="linear")
    assert abs(float(got) - want) < 1e-9


def test_month_ledger_same_for_any_partitioning(spark):
    import datetime as dt
    rows = [(i, 1 + i % 3, 1, 1 + i % 4, f"{10 + i % 7}.00", "0", dt.date(2024, 12, 1 + i % 5), "North", "Completed")
            for i in range(1, 200)]
    m = model(spark, rows)
    a = {r.id: (r.running_total, r.order_rank, r.is_top_decile) for r in month_order_ledger(m, "2024-12").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.id: (r.running_total, r.order_rank, r.is_top_decile) for r in month_order_ledger(m, "2024-12").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(a) == 199
    last = max(a, key=lambda i: (dt.date(2024, 12, 1 + i % 5), f"ORD-{i:04d}", i))
    assert a[last][0] == sum(D(f"{10 + i % 7}.00") * (1 + i % 4) for i in range(1, 200))


def test_both_readers_of_a_running_sum_share_one_range_cut(spark):
    # Cut twice, the ranges could differ and offsets would belong to other rows.
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), "id", (F.col("id") * 7 % 11).alias("v"))
    out = running_sum(df, F.col("v"), [F.col("id")], ["g"], num_partitions=4)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    cuts = [line for line in plan.splitlines() if "rangepartitioning" in line and "ReusedExchange" not in line]
    assert len(cuts) == 1 and "ReusedExchange" in plan
