"""Outlier reports, outlier values and outlier removal.

Each operator first *fits* a few numbers per column (means, deviations, quartiles),
which are collected as parameters, and then makes one pass over the table with
those numbers as literals. The fitted tables hold one row per column, so nothing
large ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import numeric_columns, present, qcol, require_columns
from tabloom.operators.quantiles import quantile_table, qname


def fit_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """``{column: {p: quantile}}`` over the non-missing values of each column."""
    rows = quantile_table(df, cols, probs).collect()
    out = {c: {p: None for p in probs} for c in cols}
    for r in rows:
        out[r["column_name"]] = {p: r[qname(p)] for p in probs}
    return out


def fit_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None, int]]:
    """``{column: (mean, population std, non-missing count)}`` in one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}"), F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"], row[f"n{i}"]) for i, c in enumerate(cols)}


def iqr_fences(q1: float | None, q3: float | None, factor: float = 1.5) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - factor * iqr, q3 + factor * iqr


def _report_rows(df: DataFrame, specs: list[list], counts: list) -> DataFrame:
    """One pass over ``df`` computing ``counts`` (a list of aggregate pairs per column),
    then one output row per column built from the literal ``specs``."""
    aggs = []
    for i, (up, lo) in enumerate(counts):
        aggs += [up.alias(f"u{i}"), lo.alias(f"l{i}")]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    totals = df.agg(*aggs)
    rows = []
    for i, spec in enumerate(specs):
        rows.append(F.struct(*spec, F.col(f"u{i}").alias("upper_count"), F.col(f"l{i}").alias("lower_count")))
    return totals.select(F.inline(F.array(*rows)), F.col("_rows"))


def outlier_report_iqr(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    lower: float = 25,
    upper: float = 75,
    round_fences: bool = True,
) -> DataFrame:
    """Per numeric column: missing values filled with the column mean; quartiles of the
    filled values; ``iqr = round(q3 - q1)`` and fences ``round(q3 + 1.5 iqr)`` and
    ``round(q1 - 1.5 iqr)`` (half to even); counts strictly above and below; total and
    percent of all rows. ``round_fences=False`` keeps the exact figures."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols)
    moments = fit_moments(df, cols)
    filled = df.select(
        *[F.coalesce(present(df, c).cast("double"), F.lit(moments[c][0]).cast("double")).alias(c) for c in cols]
    )
    pl, pu = lower / 100.0, upper / 100.0
    qs = fit_quantiles(filled, cols, [pl, pu])

    def rnd(x):
        if x is None:
            return None
        return float(round(x)) if round_fences else x

    specs, counts = [], []
    for c in cols:
        q1, q3 = qs[c][pl], qs[c][pu]
        if q1 is None or q3 is None:
            iqr = hi = lo = None
        else:
            iqr = rnd(q3 - q1)
            hi = rnd(q3 + 1.5 * iqr)
            lo = rnd(q1 - 1.5 * iqr)
        v = qcol(c)
        specs.append(
            [
                F.lit(c).alias("column_name"),
                F.lit(iqr).cast("double").alias("iqr"),
                F.lit(hi).cast("double").alias("upper_fence"),
                F.lit(lo).cast("double").alias("lower_fence"),
            ]
        )
        if hi is None:
            counts.append((F.lit(0).cast("long"), F.lit(0).cast("long")))
        else:
            counts.append((F.count_if(v > F.lit(hi)), F.count_if(v < F.lit(lo))))
    rep = _report_rows(filled, specs, counts)
    total = F.col("upper_count") + F.col("lower_count")
    return rep.select(
        "column_name",
        "iqr",
        "upper_fence",
        "lower_fence",
        "upper_count",
        "lower_count",
        total.alias("total"),
        F.bround(F.try_divide(total * 100.0, F.col("_rows")), 2).alias("outlier_pct"),
    )


def outlier_report_zscore(df: DataFrame, cols: Sequence[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """Per numeric column: mean, population deviation, counts with ``z > 3`` and
    ``z < -3`` over non-missing values (none when the deviation is 0), total and
    percent of all rows."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols)
    moments = fit_moments(df, cols)
    specs, counts = [], []
    for c in cols:
        mean, std, _ = moments[c]
        specs.append(
            [
                F.lit(c).alias("column_name"),
                F.lit(mean).cast("double").alias("mean"),
                F.lit(std).cast("double").alias("std"),
            ]
        )
        if mean is None or not std:
            counts.append((F.lit(0).cast("long"), F.lit(0).cast("long")))
        else:
            z = (present(df, c).cast("double") - F.lit(mean)) / F.lit(std)
            counts.append((F.count_if(z > threshold), F.count_if(z < -threshold)))
    rep = _report_rows(df, specs, counts)
    total = F.col("upper_count") + F.col("lower_count")
    return rep.select(
        "column_name",
        "mean",
        "std",
        "upper_count",
        "lower_count",
        total.alias("total"),
        F.bround(F.try_divide(total * 100.0, F.col("_rows")), 2).alias("outlier_pct"),
    )


def outlier_predicate(df: DataFrame, col: str, method: str = "iqr", threshold: float = 3.0):
    """A column expression that is true for outliers of ``col`` and NULL for missing
    values; the fitted figures are embedded as literals."""
    v = present(df, col).cast("double")
    if method == "iqr":
        q = fit_quantiles(df, [col], [0.25, 0.75])[col]
        lo, hi = iqr_fences(q[0.25], q[0.75])
        if lo is None:
            return F.lit(False) & v.isNotNull()
        return (v < F.lit(lo)) | (v > F.lit(hi))
    if method == "zscore":
        mean, std, _ = fit_moments(df, [col])[col]
        if mean is None or not std:
            return F.lit(False) & v.isNotNull()
        return F.abs((v - F.lit(mean)) / F.lit(std)) > threshold
    raise ValueError(f"method must be 'iqr' or 'zscore', not {method!r}")


def outlier_values(df: DataFrame, col: str, method: str = "iqr") -> DataFrame:
    """Distinct outlying values of ``col`` (unrounded 1.5 IQR fences, or ``|z| > 3``)
    with how many rows hold each."""
    require_columns(df, [col])
    pred = outlier_predicate(df, col, method)
    v = present(df, col)
    return df.where(pred).groupBy(v.alias(col)).agg(F.count(F.lit(1)).alias("count"))


def remove_outliers(
    df: DataFrame, col: str, method: str | None = "iqr", values: Sequence | DataFrame | None = None
) -> DataFrame:
    """Drop rows whose ``col`` is an outlier; rows with a missing value stay.

    Outliers come from ``method`` or are given as ``values``: a short list, or a
    DataFrame of values (anti-joined, so it may be large)."""
    require_columns(df, [col])
    if isinstance(values, DataFrame):
        other = values.select(values.columns[0]).distinct()
        key = other.columns[0]
        return df.join(other, qcol(col).eqNullSafe(other[key]) & qcol(col).isNotNull(), "left_anti")
    if values is not None:
        keep = ~present(df, col).isin(list(values))
    else:
        keep = ~outlier_predicate(df, col, method or "iqr")
    return df.where(F.coalesce(keep, F.lit(True)))


def top_outlier_columns(df: DataFrame, method: str = "iqr", k: int = 10, cols: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` columns with the most outliers by the IQR or z-score report, with their
    rank as ``position``."""
    rep = outlier_report_iqr(df, cols) if method == "iqr" else outlier_report_zscore(df, cols)
    top = rep.orderBy(F.col("total").desc(), F.col("column_name").asc()).limit(k)
    # The window runs over at most k report rows.
    w = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("column_name").asc()))
    return top.select(w.cast("int").alias("position"), "column_name", "total")
