"""Sampling, splits and class balancing: exact sizes, no row used twice where the
draw is without replacement, the same rows for the same seed whatever the
partitioning."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabloom.core import read_table
from tabloom.operators import sampling


@pytest.fixture(scope="module")
def passengers(spark, sf001):
    return read_table(spark, sf001, "passengers")


def _ids(df):
    rows = df.select("passenger_id", F.when(F.isnan("fare"), None).otherwise(F.col("fare")).alias("fare")).collect()
    return sorted((r[0], -1.0 if r[1] is None else r[1]) for r in rows)


def test_sample_rows_exact_and_repeatable(passengers):
    a = sampling.sample_rows(passengers, 100, "passenger_id", 42)
    b = sampling.sample_rows(passengers.repartition(7), 100, "passenger_id", 42)
    assert a.count() == 100
    assert _ids(a) == _ids(b)
    c = sampling.sample_rows(passengers, 100, "passenger_id", 43)
    assert _ids(a) != _ids(c)


def test_sample_fraction_half_even(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    # 0.05 * 50 = 2.5 rounds to 2; 0.07 * 50 = 3.5 rounds to 4.
    assert sampling.sample_fraction(df, 0.05, "k", 1).count() == 2
    assert sampling.sample_fraction(df, 0.07, "k", 1).count() == 4


def test_train_test_split_sizes(passengers):
    n = passengers.count()
    tagged = sampling.train_test_split(passengers, 0.25, "passenger_id", 42)
    counts = {r["split"]: r["count"] for r in tagged.groupBy("split").count().collect()}
    assert counts["test"] == math.ceil(0.25 * n) and counts["train"] == n - math.ceil(0.25 * n)
    again = sampling.train_test_split(passengers.repartition(5), 0.25, "passenger_id", 42)
    assert _ids(tagged.where("split = 'test'")) == _ids(again.where("split = 'test'"))


def test_undersample_equal_classes(passengers):
    out = sampling.undersample(passengers, "survived", "passenger_id", 42)
    sizes = [r["count"] for r in out.groupBy("survived").count().collect()]
    assert len(set(sizes)) == 1
    assert out.exceptAll(passengers).count() == 0


def test_oversample_sizes(passengers):
    out = sampling.oversample(passengers, "survived", "passenger_id", 42)
    sizes = {r["survived"]: r["count"] for r in out.groupBy("survived").count().collect()}
    biggest = max(r["count"] for r in passengers.groupBy("survived").count().collect())
    assert set(sizes.values()) == {biggest}
    # Every drawn row is a row of its class.
    assert out.select(*passengers.columns).subtract(passengers).count() == 0


def test_rows_are_the_lowest_in_hash_order(spark):
    # A key that a third of all rows share, repeated rows, and rows without a class or value.
    rows = [(7 if i % 3 == 0 else i, i % 5 or None, "ab"[i % 2] if i % 11 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v int, c string")

    def lowest(rows, n):
        def order(r):
            digest = hashlib.md5(f"42:{r[0]}".encode()).hexdigest()
            return int(digest[:13], 16), *((x is None, x or 0) for x in (r[0], r[1])), r[2] is None, r[2] or ""

        return Counter(sorted(rows, key=order)[:n])

    for share in (0, 0.001, 0.4, 1):
        got = Counter(map(tuple, sampling.sample_fraction(df, share, "id").collect()))
        assert got == lowest(rows, round(share * 3000))
    tagged = sampling.train_test_split(df, 0.25, "id")
    assert Counter(tuple(r)[:3] for r in tagged.where("split = 'test'").collect()) == lowest(rows, 750) and tagged.count() == 3000
    classes = [[r for r in rows if r[2] == c] for c in "ab"]
    smallest = min(map(len, classes))
    assert Counter(map(tuple, sampling.undersample(df, "c", "id").collect())) == sum((lowest(c, smallest) for c in classes), Counter())
    assert sampling.sample_fraction(df.limit(0), 0.5, "id").count() == 0
