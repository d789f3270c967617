"""Exact, linearly interpolated quantiles and average ranks, computed without holding
a whole column in one task.

Spark's ``percentile`` keeps a map of every distinct value of a group in one
aggregation buffer. Here approximate quantiles cut the values into ranges, with a
narrow one around each wanted quantile, and the rows of each range are counted. That
tells which ranges hold the wanted ranks; only their values are gathered and sorted.
The result equals NumPy's default ``linear`` method: position ``p * (n - 1)``
between the two neighbouring order statistics.

Average ranks need every value: each column becomes a value-frequency table (a
map-side combined ``groupBy``, so a value held by a third of the rows is one row), with
a running count per range.

Inputs are *long* tables: group columns (for example ``column_name`` and a class
label) and one double ``value`` with missing values already removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, present, qcol

RANGES = 64
MAX_RANGES = 4096
DISTINCT_PER_RANGE = 1_000_000
# Most distinct values per group for which one aggregation buffer may hold them all.
DISTINCT_LIMIT = 200_000


def melt_numeric(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., column_name, value)`` of the non-missing cells of ``cols``,
    values as doubles. NaN counts as missing."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), present(df, c).cast("double").alias("value")) for c in cols]
    )
    return (
        df.select(*[qcol(k) for k in keep], F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def _frequencies(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return long_df.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_cnt"))


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, NULL being a group like any other."""
    right = right.withColumnsRenamed({k: f"{k}_of" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= left[k].eqNullSafe(right[f"{k}_of"])
    return left.join(right, same).drop(*[f"{k}_of" for k in keys])


def _bounds(long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """One row per group: its size ``_n`` and approximate quantiles. Written first, so that Spark knows
    how small it is and sends it to the values instead of moving all values of a group to one task."""
    bounds = long_df.groupBy(*keys).agg(
        F.percentile_approx("value", list(probs), accuracy).alias("_bounds"), F.count(F.lit(1)).alias("_n")
    )
    return cut_lineage(bounds, long_df.sparkSession, "value-bounds")


def _tagged(values: DataFrame, bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``values`` with the number of their value range."""
    in_range = F.size(F.filter("_bounds", lambda b: b < F.col("value")))
    return _match(values, bounds, keys).withColumn("_range", in_range).drop("_bounds", "_n")


def _rows_before(tagged: DataFrame, keys: Sequence[str], rows: Column) -> DataFrame:
    """Per value range its rows (``_rcnt``) and those of earlier ranges (``_before``)."""
    per_range = tagged.groupBy(*keys, "_range").agg(rows.alias("_rcnt"))
    w = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.withColumn("_before", F.coalesce(F.sum("_rcnt").over(w), F.lit(0)))


def _cumulate(tagged: DataFrame, per_range: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per distinct value: rows strictly before it (``_start``) and up to it (``_end``)."""
    w = Window.partitionBy(*keys, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _match(tagged, per_range.select(*keys, "_range", "_before"), [*keys, "_range"])
        .withColumn("_end", F.col("_before") + F.sum("_cnt").over(w))
        .withColumn("_start", F.col("_end") - F.col("_cnt"))
    )


def exact_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    ranges: int = RANGES,
    distinct_limit: int = DISTINCT_LIMIT,
    widest: int | None = None,
) -> DataFrame:
    """``(keys..., p, q, n)``: the linearly interpolated ``p`` quantile per group.

    ``long_df`` holds ``keys`` and a non-null double ``value``. A first, cheap pass
    estimates the distinct values per group. When every group has few of them, the
    built-in ``percentile`` (a value-count map per group) answers in one aggregate;
    otherwise the value ranges described above keep every task bounded. A caller
    that already knows the most distinct values of any group passes ``widest``."""
    keys = list(keys)
    if widest is None:
        widest = (
            long_df.groupBy(*keys).agg(F.approx_count_distinct("value", 0.05).alias("_d")).agg(F.max("_d")).first()[0]
        )
    if widest is not None and widest <= distinct_limit:
        qs = long_df.groupBy(*keys).agg(
            F.percentile("value", [float(p) for p in probs]).alias("_qs"), F.count(F.lit(1)).alias("n")
        )
        return qs.select(
            *keys,
            F.inline(
                F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_qs").alias("q"))
            ),
            "n",
        ).select(*keys, "p", "q", "n")
    return _ranged_quantiles(long_df, keys, probs, _range_count(ranges, widest))


def _range_count(ranges: int, distinct: int | None) -> int:
    """Enough value ranges that each holds about a million distinct values."""
    return max(ranges, min(MAX_RANGES, -(-(distinct or 0) // DISTINCT_PER_RANGE)))


def _ranged_quantiles(long_df: DataFrame, keys: list[str], probs: Sequence[float], ranges: int) -> DataFrame:
    # However far off the approximate quantiles are, counting the ranges keeps the result exact.
    accuracy = 100 * ranges + 1000
    around = sorted({min(1.0, max(0.0, p + side / accuracy)) for p in probs for side in (-2, 2)})
    bounds = _bounds(long_df, keys, around, accuracy)
    tagged = _tagged(long_df, bounds, keys)
    at = F.col("p") * (F.col("_n") - 1)
    wanted = bounds.select(*keys, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    wanted = wanted.withColumn("_lo", F.floor(at)).withColumn("_hi", F.ceil(at)).withColumn("_frac", at - F.col("_lo"))
    hit = _match(_rows_before(tagged, keys, F.count(F.lit(1))), wanted, keys)
    hit = hit.where((F.col("_before") <= F.col("_hi")) & (F.col("_lo") < F.col("_before") + F.col("_rcnt")))
    # A few ranges per group; written for the same reason as the bounds.
    needed = cut_lineage(hit.select(*keys, "_range", "_before").distinct(), long_df.sparkSession, "value-ranges")
    freq = _frequencies(_match(tagged, needed.drop("_before"), [*keys, "_range"]), [*keys, "_range"])
    found = _match(_cumulate(freq, needed, keys), wanted, keys)
    found = found.where((F.col("_start") <= F.col("_hi")) & (F.col("_lo") < F.col("_end")))
    # One value, or the two neighbours between which the quantile lies.
    low, high = F.min("value"), F.max("value")
    return found.groupBy(*keys, "p", F.col("_n").alias("n"), "_frac").agg((low + (high - low) * F.col("_frac")).alias("q")).select(*keys, "p", "q", "n")


def quantile_table(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (), widest: int | None = None
) -> DataFrame:
    """Wide ``(by..., column_name, n, q_<p>...)`` quantiles of the non-missing values."""
    long_df = melt_numeric(df, cols, keep=by)
    keys = list(by) + ["column_name"]
    q = exact_quantiles(long_df, keys, probs, widest=widest)
    pivoted = q.groupBy(*keys, "n").pivot("p", [float(p) for p in probs]).agg(F.first("q"))
    for p in probs:
        pivoted = pivoted.withColumnRenamed(str(float(p)), qname(p))
    return pivoted


def qname(p: float) -> str:
    return "q_" + format(p, "g").replace(".", "_")


def average_ranks(
    long_df: DataFrame, keys: Sequence[str], ranges: int = RANGES, distinct_limit: int = DISTINCT_LIMIT
) -> DataFrame:
    """``(keys..., value, rank)``: 1-based ascending rank per distinct value, ties
    sharing the mean of the ranks they span.

    When every group has few distinct values, one running count per group over its
    value-frequency table suffices; otherwise the counts run per value range."""
    keys = list(keys)
    freq = _frequencies(long_df, keys)
    widest = freq.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0]
    if widest is None or widest <= distinct_limit:
        w = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        cum = freq.withColumn("_end", F.sum("_cnt").over(w)).withColumn("_start", F.col("_end") - F.col("_cnt"))
        return cum.select(*keys, "value", ((F.col("_start") + 1 + F.col("_end")) / 2.0).alias("rank"))
    ranges = _range_count(ranges, widest)
    bounds = _bounds(long_df, keys, [i / ranges for i in range(1, ranges)], 20 * ranges + 1000)
    tagged = _tagged(freq, bounds, keys)
    cum = _cumulate(tagged, _rows_before(tagged, keys, F.sum("_cnt")), keys)
    return cum.select(*keys, "value", ((F.col("_start") + 1 + F.col("_end")) / 2.0).alias("rank"))
