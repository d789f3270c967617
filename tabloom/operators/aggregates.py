"""Aggregates, distinct values, reshaping and de-duplication."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.core import numeric_columns, present, qcol, require_columns

AGGREGATES = ("sum", "min", "avg", "max", "first", "last", "count", "count_distinct")


def aggregate(
    df: DataFrame,
    col: str,
    funcs: Sequence[str] = AGGREGATES,
    by: Sequence[str] = (),
    order_by: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Aggregates of ``col`` cast to a number, globally or per ``by`` group, skipping
    missing values. ``first`` and ``last`` are the values of the rows with the
    smallest and largest ``order_by`` (ties: the smaller value first, the larger
    last). Output columns are ``<col>_<func>`` (``avg`` and ``count_distinct`` are
    named ``<col>_avg`` and ``<col>_distinct``)."""
    require_columns(df, [col, *by] + ([order_by] if order_by else []))
    v = present(df, col).cast("double")
    prefix = prefix or col
    out = []
    for f in funcs:
        if f == "sum":
            out.append(F.sum(v).alias(f"{prefix}_sum"))
        elif f == "min":
            out.append(F.min(v).alias(f"{prefix}_min"))
        elif f in ("avg", "mean"):
            out.append(F.avg(v).alias(f"{prefix}_avg"))
        elif f == "max":
            out.append(F.max(v).alias(f"{prefix}_max"))
        elif f == "count":
            out.append(F.count(v).alias(f"{prefix}_count"))
        elif f == "count_distinct":
            out.append(F.count_distinct(v).alias(f"{prefix}_distinct"))
        elif f in ("first", "last"):
            if order_by is None:
                raise ValueError("first and last need order_by")
            key = F.when(v.isNotNull(), F.struct(qcol(order_by).alias("o"), v.alias("v")))
            pick = F.min_by(v, key) if f == "first" else F.max_by(v, key)
            out.append(pick.alias(f"{prefix}_{f}"))
        else:
            raise ValueError(f"unknown aggregate {f!r}; use {AGGREGATES}")
    if by:
        return df.groupBy(*[qcol(b) for b in by]).agg(*out)
    return df.agg(*out)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def value_counts(df: DataFrame, col: str, of_all_rows: bool = False) -> DataFrame:
    """Count and share of each non-null value; the share is over the rows that have a value,
    or ``of_all_rows``. The total is a single number fitted first, so the per-value table
    needs no second shuffle."""
    require_columns(df, [col])
    v = present(df, col)
    total = df.agg(F.count(F.lit(1) if of_all_rows else v)).first()[0]
    counts = df.where(v.isNotNull()).groupBy(v.alias(col)).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.try_divide(F.col("count").cast("double"), F.lit(total).cast("double")))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-null values of ``col`` as stored."""
    require_columns(df, [col])
    return df.select(qcol(col)).where(qcol(col).isNotNull()).distinct()


def pivot(df: DataFrame, index: str | Sequence[str], header: str, value: str, func: str = "sum") -> DataFrame:
    """A grid with one row per ``index`` value and one column per ``header`` value
    (named by its text). ``sum`` gives 0 for a cell whose rows all lack a value;
    ``mean`` and ``std`` (sample) give NULL there. Cells without rows are NULL, and
    rows or columns that are NULL throughout are dropped."""
    index = [index] if isinstance(index, str) else list(index)
    require_columns(df, index + [header, value])
    v = present(df, value).cast("double")
    base = df.where(qcol(header).isNotNull())
    for i in index:
        base = base.where(qcol(i).isNotNull())
    if func == "sum":
        agg = F.sum(F.coalesce(v, F.lit(0.0)))
    elif func in ("mean", "avg"):
        agg = F.avg(v)
    elif func in ("std", "stddev"):
        agg = F.stddev_samp(v)
    else:
        raise ValueError("func must be sum, mean or std")
    headers = [r[0] for r in base.select(qcol(header)).distinct().orderBy(qcol(header)).collect()]
    grid = base.groupBy(*[qcol(i) for i in index]).pivot(header, headers).agg(agg)
    names = [str(h) for h in headers]
    if func != "sum" and names:
        any_value = F.lit(False)
        for n in names:
            any_value = any_value | qcol(n).isNotNull()
        grid = grid.where(any_value)
        nonnull = grid.agg(*[F.count(qcol(n)).alias(n) for n in names]).first()
        keep = [n for n in names if nonnull[n]]
        grid = grid.select(*[qcol(i) for i in index], *[qcol(n) for n in keep])
    return grid


LETTERS_ONLY = re.compile(r"[a-zA-Z]+")


def unpivot(
    df: DataFrame,
    key_name: str = "field",
    value_name: str = "value",
    dtype: str = "string",
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Wide to long. By default the columns whose whole name is letters only are
    melted and the others kept as identifiers. Values are cast to ``dtype``; NULL
    cells keep their row."""
    if cols is None:
        cols = [c for c in df.columns if LETTERS_ONLY.fullmatch(c)]
    require_columns(df, cols)
    ids = [c for c in df.columns if c not in set(cols)]
    spark_type = {"string": "string", "number": "double", "integer": "bigint"}.get(dtype, dtype)
    pairs = F.array(
        *[F.struct(F.lit(c).alias(key_name), present(df, c).cast(spark_type).alias(value_name)) for c in cols]
    )
    return df.select(*[qcol(c) for c in ids], F.inline(pairs))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every repeat of a whole row after its first occurrence: a row seen k times
    appears k - 1 times. NULL equals NULL and NaN equals NaN."""
    return df.exceptAll(df.distinct())


def drop_duplicate_rows(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Each distinct row once. With ``order_by`` (a column outside the compared set)
    the kept copy is the last in that order."""
    if order_by is None:
        return df.distinct()
    data = [c for c in df.columns if c != order_by]
    return df.groupBy(*[qcol(c) for c in data]).agg(F.max(qcol(order_by)).alias(order_by)).select(
        *[qcol(c) for c in df.columns]
    )


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ascending: bool = True
) -> DataFrame:
    """One row per key: the whole row that comes first in ``order_by``. Runs as a
    partial-then-final aggregate, so a hot key is combined map-side."""
    require_columns(df, list(keys) + list(order_by))
    row = F.struct(*[qcol(c) for c in df.columns])
    order = F.struct(*[qcol(c) for c in order_by])
    pick = F.min_by(row, order) if ascending else F.max_by(row, order)
    return df.groupBy(*[qcol(k) for k in keys]).agg(pick.alias("_row")).select("_row.*")


def approx_distinct_values(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column, the HyperLogLog estimate of distinct non-null values (relative
    standard deviation ``rsd``) and the exact row count, in one pass.

    The columns are stacked into ``(column, value as text)`` pairs so that each
    column keeps one sketch, merged map-side, rather than one wide buffer holding
    every column's sketch."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("v")) for c in df.columns])
    sketches = df.select(F.inline(pairs)).groupBy("column_name").agg(
        F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"), F.count(F.lit(1)).alias("rows")
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column_name string, _ord int")
    return (
        names.join(sketches, "column_name", "left")
        .select("column_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"), F.coalesce("rows", F.lit(0)).alias("exact_rows"), "_ord")
        .orderBy("_ord")
        .select("column_name", "approx_distinct", "exact_rows")
    )


def approx_quantile_summary(df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: exact count of non-missing values and approximate q1,
    median and q3 (rank error at most ``n / accuracy``), in one pass."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"q{i}")[0].alias("q1"),
            F.col(f"q{i}")[1].alias("median"),
            F.col(f"q{i}")[2].alias("q3"),
        )
        for i, c in enumerate(cols)
    ]
    return totals.select(F.inline(F.array(*rows)))

