"""Differences between two versions of a table."""

import pytest

from revline.operators import reconcile
from revline.operators.reconcile import differences

COLUMNS = "id long, name string, size int"
ROWS = [(1, "a", 1), (2, None, 2), (3, "c ", 3), (4, "d", None), (5, None, None)]


@pytest.fixture(params=[1, 3, 1 << 16])
def buckets(request):
    return request.param


def test_every_kind_of_difference(spark, buckets):
    a = spark.createDataFrame([*ROWS, (6, "x", 6), (None, "n", 1)], COLUMNS)
    b = spark.createDataFrame([(1, "A", 1), (2, None, 2), (3, "c", 4), (4, "d", 0), (5, None, None), (7, None, 7), (None, "n", 2)], COLUMNS)
    found = {tuple(r) for r in differences(a, b.select("size", "name", "id"), "id", buckets).collect()}
    assert found == {(1, "changed", "name"), (3, "changed", "name,size"), (4, "changed", "size"), (6, "missing", None),
                     (7, "extra", None), (None, "changed", "size")}
    turned = {tuple(r) for r in differences(b, a, "id", buckets).collect()}
    swap = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert turned == {(i, swap[d], c) for i, d, c in found}


def test_null_moving_between_columns_is_seen(spark):
    a, b = (spark.createDataFrame([(1, *v)], "id int, x string, y string") for v in (("a", None), (None, "a")))
    assert [tuple(r) for r in differences(a, b, "id").collect()] == [(1, "changed", "x,y")]


def test_equal_tables_and_empty_ones(spark, buckets):
    a = spark.createDataFrame(ROWS, COLUMNS)
    assert differences(a, a.orderBy("name").repartition(3), "id", buckets).count() == 0
    assert differences(a.limit(0), a.limit(0), "id", buckets).count() == 0
    assert {r.difference for r in differences(a, a.limit(0), ["id", "name"], buckets).collect()} == {"missing"}


def test_rows_stored_twice_do_not_cancel_each_other_out(spark, buckets):
    a = spark.createDataFrame(ROWS, COLUMNS)
    found = [tuple(r) for r in differences(a.union(a), a.limit(0), "id", buckets).collect()]
    assert sorted(found) == sorted(2 * [(i, "missing", None) for i, *_ in ROWS])


def test_larger_tables_are_compared_in_more_buckets(spark):
    # A fixed number of buckets would leave a difference in nearly every one, and then all rows are compared.
    small, large, huge = (reconcile._bucket_count(spark.range(10**n)) for n in (3, 8, 12))
    assert reconcile.FEWEST_BUCKETS == small < large < huge == reconcile.MOST_BUCKETS


def test_other_columns_are_refused(spark):
    a = spark.createDataFrame(ROWS, COLUMNS)
    with pytest.raises(ValueError):
        differences(a, a.drop("size"), "id")
