"""Running totals and next rows within groups, where one group may hold most of the table.

A window over a group runs on one task. Here Spark deals the rows into ranges of the group
and order keys together, so a big group lies in several ranges. Each range is worked out by
itself, and what the earlier or later ones add is looked up. Only groups that cross the
border of a range need that: one for each border at most."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage

RANGE = "_range"


def in_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows with the number of their range in the order of ``keys`` (NULL first). Rows
    that agree in all keys share a range."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys).withColumn(RANGE, F.spark_partition_id())
    return cut_lineage(ranged, df.sparkSession, "ranges")


def _look_up(df: DataFrame, borders: DataFrame, by: Sequence[str], found: Sequence[str]) -> DataFrame:
    """Add the columns ``found`` of the groups that cross a border. There are fewer such rows
    than ranges, so every task gets them all."""
    few = borders.select(*[F.col(c).alias(f"_of_{c}") for c in by], F.col(RANGE).alias("_of_range"), *found)
    same = F.col(RANGE) == F.col("_of_range")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return df.join(F.broadcast(few), same, "left").drop("_of_range", *[f"_of_{c}" for c in by])


def running(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], sums: Mapping[str, Column], peaks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add running sums and running maxima of each group, in the order ``order_by`` (NULL
    first). Rows that agree in the order keys count together."""
    makers = {n: (F.sum, c) for n, c in sums.items()} | {n: (F.max, c) for n, c in (peaks or {}).items()}
    held = in_ranges(df, [*by, *order_by])
    inside = Window.partitionBy(*by, RANGE).orderBy(*order_by)
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = held.groupBy(*by, RANGE).agg(*[make(c).alias(n) for n, (make, c) in makers.items()])
    before = totals.select(
        *by, RANGE, F.count(F.lit(1)).over(earlier).alias("_ranges"), *[make(n).over(earlier).alias(f"_before_{n}") for n, (make, _) in makers.items()]
    ).where("_ranges > 0")
    out = held.select("*", *[make(c).over(inside).alias(n) for n, (make, c) in makers.items()])
    out = _look_up(out, before, by, [f"_before_{n}" for n in makers])
    both = {n: F.coalesce(n, F.lit(0)) + F.coalesce(f"_before_{n}", F.lit(0)) for n in sums}
    both |= {n: F.greatest(n, f"_before_{n}") for n in peaks or {}}
    return out.select(*df.columns, *[c.alias(n) for n, c in both.items()])


def with_next(df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str = "next") -> DataFrame:
    """Add the order keys of the row that follows in its group, as a struct; NULL for the
    last row."""
    held = in_ranges(df, [*by, *order_by])
    row = F.struct(*order_by)
    firsts = held.groupBy(*by, RANGE).agg(F.min(row).alias("_first"))
    after = firsts.select(*by, RANGE, F.lead("_first").over(Window.partitionBy(*by).orderBy(RANGE)).alias("_later")).where("_later is not null")
    out = held.withColumn(name, F.lead(row).over(Window.partitionBy(*by, RANGE).orderBy(*order_by)))
    return _look_up(out, after, by, ["_later"]).select(*df.columns, F.coalesce(name, "_later").alias(name))
