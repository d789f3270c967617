"""Exact, repeatable sampling, train/test splits and class balancing.

Spark's ``sample`` and ``randomSplit`` give sizes that vary and rows that depend on
the partitioning. Here every row gets a seeded hash of its key
(:func:`tabloom.core.seeded_hash`); rows are taken in hash order, ties broken by the
row's own values, and a size is an exact cut in that order. The same seed and data
give the same rows on any cluster."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import qcol, require_columns, seeded_hash, with_position

HASH = "_draw"
TOP_K_LIMIT = 100_000
#: Rows are counted in two to the power of this many buckets, by the first bits of their hash.
BUCKET_BITS = 12


def _drawn(df: DataFrame, n: int, key: str | Sequence[str], seed: int, by: str | None = None) -> DataFrame:
    """``df`` with ``_in``: whether a row is among the ``n`` lowest in hash order, of all or
    of its ``by`` group (rows without a group go).

    Rows are counted by the first bits of their hash. That tells in which bucket the n-th row
    is, so only that bucket is sorted; no other row moves."""
    keys = [key] if isinstance(key, str) else list(key)
    require_columns(df, keys)
    hashed = df.withColumns({HASH: seeded_hash(seed, *keys), "_of": qcol(by) if by else F.lit(0)})
    hashed = hashed.withColumn("_bucket", F.shiftright(HASH, 52 - BUCKET_BITS)).where("_of is not null")
    counts = hashed.groupBy("_of", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_of").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nth = max(n, 1)
    cuts = counts.withColumn("_before", before).where((F.col("_before") < nth) & (F.col("_before") + F.col("_n") >= nth))
    cuts = cuts.select("_of", F.col("_bucket").alias("_cut"), (F.lit(n) - F.col("_before")).alias("_left"))
    # One row for each group at most; a group of fewer rows has none and is taken whole.
    placed = hashed.join(F.broadcast(cuts), "_of", "left")
    sure = placed.where("_cut is null or _bucket <> _cut").withColumn("_in", F.coalesce(F.col("_bucket") < F.col("_cut"), F.lit(True)))
    edge = with_position(placed.where("_bucket = _cut"), [HASH, *df.columns], name="_rank", by=["_of"])
    edge = edge.withColumn("_in", F.col("_rank") <= F.col("_left"))
    return sure.select(*[qcol(c) for c in df.columns], "_in").unionByName(edge.select(*[qcol(c) for c in df.columns], "_in"))


def sample_rows(df: DataFrame, n: int, key: str | Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` rows without replacement, each row equally likely."""
    keys = [key] if isinstance(key, str) else list(key)
    if n <= TOP_K_LIMIT:
        hashed = df.withColumn(HASH, seeded_hash(seed, *keys))
        order = [F.col(HASH)] + [qcol(c).asc_nulls_last() for c in df.columns]
        return hashed.orderBy(*order).limit(n).drop(HASH)
    return _drawn(df, n, keys, seed).where("_in").drop("_in")


def half_even(x: float) -> int:
    return int(round(x))


def sample_fraction(df: DataFrame, fraction: float, key: str | Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``round(fraction * N)`` rows (half to even) without replacement."""
    n = df.count()
    k = half_even(fraction * n)
    return _drawn(df, k, key, seed).where("_in").drop("_in")


def train_test_split(
    df: DataFrame, test_size: float, key: str | Sequence[str], seed: int = 42, name: str = "split"
) -> DataFrame:
    """Tag each row ``test`` or ``train``: exactly ``ceil(test_size * N)`` test rows,
    unstratified, fixed by the seed."""
    n = df.count()
    t = math.ceil(test_size * n) if test_size < 1 else int(test_size)
    return _drawn(df, t, key, seed).withColumn(name, F.when(F.col("_in"), F.lit("test")).otherwise(F.lit("train"))).drop("_in")


def class_sizes(df: DataFrame, target: str) -> dict:
    rows = df.where(qcol(target).isNotNull()).groupBy(qcol(target).alias("t")).count().collect()
    return {r["t"]: r["count"] for r in rows}


def undersample(df: DataFrame, target: str, key: str | Sequence[str], seed: int = 42) -> DataFrame:
    """Every class cut to the size of the smallest one, without replacement; rows with
    a NULL target are not a class and are dropped."""
    require_columns(df, [target])
    sizes = class_sizes(df, target)
    if not sizes:
        return df.limit(0)
    m = min(sizes.values())
    return _drawn(df, m, key, seed, by=target).where("_in").drop("_in")


def oversample(df: DataFrame, target: str, key: str | Sequence[str], seed: int = 42) -> DataFrame:
    """The largest class unchanged (ties: the smaller label) and every other class
    replaced by a bootstrap sample of the same size: draws with replacement, each
    draw a seeded hash of (class, draw number) modulo the class size, joined to the
    class's rows by position."""
    require_columns(df, [target])
    sizes = class_sizes(df, target)
    if not sizes:
        return df.limit(0)
    big = max(sizes.values())
    major = min(c for c, s in sizes.items() if s == big)
    keys = [key] if isinstance(key, str) else list(key)
    spark = df.sparkSession
    keep = df.where(qcol(target) == F.lit(major))
    minors = df.where(qcol(target).isNotNull() & (qcol(target) != F.lit(major)))
    if not [c for c in sizes if c != major]:
        return keep
    positioned = with_position(minors, keys + [c for c in df.columns if c not in keys], name="_slot", by=[target])
    others = sorted(c for c in sizes if c != major)
    tdt = df.schema[target].dataType
    labels = F.array(*[F.lit(c).cast(tdt) for c in others])
    counts = F.array(*[F.lit(sizes[c]).cast("long") for c in others])
    # Draw ids 0 .. big * classes - 1: the class is id // big, the draw number id % big.
    draws = spark.range(big * len(others))
    cls_index = (F.col("id") / big).cast("int") + 1
    picks = draws.select(
        F.element_at(labels, cls_index).alias("_cls"),
        (F.col("id") % big).alias("_draw_no"),
        F.element_at(counts, cls_index).alias("_size"),
    ).select(
        "_cls",
        (F.pmod(seeded_hash(seed, F.col("_cls"), F.col("_draw_no")), F.col("_size")) + 1).alias("_slot"),
    )
    drawn = picks.join(positioned, (F.col("_cls") == qcol(target)) & (picks["_slot"] == positioned["_slot"]))
    return keep.unionByName(drawn.select(*[qcol(c) for c in df.columns]))

