"""Chart data: the bounded tables that histograms, box plots, density curves,
scatter grids and line charts need, computed where the data lives.

Each operator fits a few numbers (minimum, maximum, deviation) and then aggregates
into a fixed number of bins, so its output size depends on the bin count, not on the
data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import field_type, present, qcol, require_columns, wall_micros
from tabloom.operators.quantiles import exact_quantiles


def _bin(v, lo: float, hi: float, bins: int):
    """1-based equal-width bin of ``v`` in [lo, hi]; the maximum falls in the last bin
    and a zero width puts everything in bin 1."""
    if hi is None or lo is None:
        return F.lit(None).cast("int")
    width = (hi - lo) / bins
    if width == 0:
        return F.lit(1)
    return F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))


def _range(df: DataFrame, exprs: dict) -> dict:
    aggs = []
    for k, v in exprs.items():
        aggs += [F.min(v).alias(f"lo_{k}"), F.max(v).alias(f"hi_{k}")]
    row = df.agg(*aggs).first()
    return {k: (row[f"lo_{k}"], row[f"hi_{k}"]) for k in exprs}


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts of the non-missing values in ``bins`` equal-width bins between the
    minimum and the maximum; every bin is listed, empty ones with 0."""
    require_columns(df, [col])
    v = present(df, col).cast("double")
    lo, hi = _range(df, {"v": v})["v"]
    width = 0.0 if lo is None else (hi - lo) / bins
    counts = df.where(v.isNotNull()).groupBy(_bin(v, lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    start = F.lit(lo).cast("double")
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (start + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            (start + F.col("bin") * F.lit(width)).alias("hi"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )


def density_histogram(df: DataFrame, x: str, y: str, by: str | None = None, bins: int = 30) -> DataFrame:
    """Sum of ``y`` per bin of ``x`` divided by the bin width, per class of ``by``;
    rows missing x or y are skipped, bins span x over the kept rows."""
    require_columns(df, [x, y] + ([by] if by else []))
    xv, yv = present(df, x).cast("double"), present(df, y).cast("double")
    kept = df.where(xv.isNotNull() & yv.isNotNull())
    lo, hi = _range(kept, {"x": xv})["x"]
    width = 0.0 if lo is None else (hi - lo) / bins
    keys = ([qcol(by)] if by else []) + [_bin(xv, lo, hi, bins).alias("bin")]
    out = kept.groupBy(*keys).agg(F.sum(yv).alias("_sum"))
    start = F.lit(lo).cast("double")
    return out.select(
        *([qcol(by)] if by else []),
        "bin",
        (start + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (start + F.col("bin") * F.lit(width)).alias("hi"),
        F.try_divide(F.col("_sum"), F.lit(width)).alias("value"),
    )


def box_stats(df: DataFrame, y: str, by: str | None = None) -> DataFrame:
    """Per group: quartiles (linear interpolation), whiskers (the furthest values
    within 1.5 IQR of the box) and the number of values beyond them."""
    require_columns(df, [y] + ([by] if by else []))
    v = present(df, y).cast("double")
    keys = [by] if by else []
    long_df = df.select(*[qcol(k) for k in keys], v.alias("value")).where(F.col("value").isNotNull())
    q = exact_quantiles(long_df, keys, [0.25, 0.5, 0.75])
    wide = q.groupBy(*keys).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.select(
        *keys, F.col("`0.25`").alias("q1"), F.col("`0.5`").alias("median"), F.col("`0.75`").alias("q3")
    ).withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    if keys:
        # One row per group, joined back to the values to find the whiskers.
        joined = long_df.join(wide, keys, "inner")
    else:
        fences = wide.first()
        joined = long_df.select(
            "value", *[F.lit(fences[c] if fences else None).cast("double").alias(c) for c in ("q1", "median", "q3", "_lf", "_uf")]
        )
    val = F.col("value")
    stats = joined.groupBy(*keys).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(val >= F.col("_lf"), val)).alias("lower_whisker"),
        F.max(F.when(val <= F.col("_uf"), val)).alias("upper_whisker"),
        F.count_if((val < F.col("_lf")) | (val > F.col("_uf"))).alias("outliers"),
    )
    return stats


def kde(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` from the minimum to the
    maximum, with Scott's bandwidth ``s * n^(-1/5)``. Equal values are counted once
    with their multiplicity before the kernel sum."""
    require_columns(df, [col])
    v = present(df, col).cast("double")
    row = df.agg(F.count(v).alias("n"), F.min(v).alias("a"), F.max(v).alias("b"), F.stddev_samp(v).alias("s")).first()
    n, a, b, s = row["n"], row["a"], row["b"], row["s"]
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    step = 0.0 if points < 2 or a is None else (b - a) / (points - 1)
    xs = grid.select("point", (F.lit(a).cast("double") + F.col("point") * F.lit(step)).alias("x"))
    if not n or not s:
        return xs.withColumn("density", F.lit(None).cast("double"))
    h = s * n ** (-0.2)
    freq = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    grid_arr = F.array(*[F.lit(a + j * step) for j in range(points)])
    kern = F.transform(
        grid_arr, lambda g: F.exp(-F.pow((g - F.col("v")) / F.lit(h), 2) / 2) * F.col("c")
    )
    contrib = freq.select(F.posexplode(kern).alias("point", "k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    dens = contrib.groupBy("point").agg((F.sum("k") * F.lit(norm)).alias("density"))
    return xs.join(dens, "point", "left").select("point", "x", F.coalesce("density", F.lit(0.0)).alias("density"))


def scatter_grid(df: DataFrame, cols: Sequence[str], by: str | None = None, bins: int = 50) -> DataFrame:
    """Counts per 2-D cell of equal-width bins for a column pair (or every unordered
    pair when more columns are given, named in ``col_x`` and ``col_y``), per class."""
    cols = list(cols)
    require_columns(df, cols + ([by] if by else []))
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    outs = []
    for cx, cy in pairs:
        xv, yv = present(df, cx).cast("double"), present(df, cy).cast("double")
        kept = df.where(xv.isNotNull() & yv.isNotNull())
        r = _range(kept, {"x": xv, "y": yv})
        keys = ([qcol(by)] if by else []) + [
            _bin(xv, *r["x"], bins).alias("x_bin"),
            _bin(yv, *r["y"], bins).alias("y_bin"),
        ]
        cnt = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
        if len(pairs) > 1:
            cnt = cnt.select(F.lit(cx).alias("col_x"), F.lit(cy).alias("col_y"), "*")
        outs.append(cnt)
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def line_series(df: DataFrame, x: str, y: str, buckets: int = 500) -> DataFrame:
    """Per non-empty bucket of equal spans of x: the y of the first and last rows (by
    x; on equal x the smaller y first and the larger last), and the minimum and
    maximum y."""
    require_columns(df, [x, y])
    dtype = field_type(df, x)
    if isinstance(dtype, T.TimestampNTZType):
        xn = wall_micros(qcol(x))
    elif isinstance(dtype, T.TimestampType):
        xn = F.unix_micros(qcol(x))
    else:
        xn = present(df, x).cast("double")
    yv = present(df, y).cast("double")
    kept = df.where(xn.isNotNull() & yv.isNotNull()).select(xn.alias("_x"), yv.alias("_y"))
    lo, hi = _range(kept, {"x": F.col("_x")})["x"]
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], "bucket int, first_y double, last_y double, min_y double, max_y double"
        )
    span = hi - lo
    if span == 0:
        bucket = F.lit(1)
    elif isinstance(lo, int):
        # Exact integer arithmetic on microseconds: no rounding at bucket edges.
        bucket = F.least(F.expr(f"((_x - {lo}) * {buckets}) div {span}").cast("int") + 1, F.lit(buckets))
    else:
        bucket = F.least(F.floor((F.col("_x") - F.lit(lo)) * F.lit(buckets) / F.lit(span)).cast("int") + 1, F.lit(buckets))
    order = F.struct(F.col("_x"), F.col("_y"))
    return kept.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.min_by("_y", order).alias("first_y"),
        F.max_by("_y", order).alias("last_y"),
        F.min("_y").alias("min_y"),
        F.max("_y").alias("max_y"),
    )
