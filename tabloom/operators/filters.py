"""Row filters and column pruning driven by data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tabloom.core import categorical_columns, field_type, is_missing, present, qcol, require_columns

OPERATORS = {
    ">=": lambda a, b: a >= b,
    "<=": lambda a, b: a <= b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">": lambda a, b: a > b,
    "<": lambda a, b: a < b,
}


def split_predicate(df: DataFrame, col: str, op: str, value) -> Column:
    """``col <op> value`` compared in the column's own type; FALSE for missing values."""
    require_columns(df, [col])
    if op not in OPERATORS:
        raise ValueError(f"operator must be one of {sorted(OPERATORS)}")
    literal = F.lit(value).cast(field_type(df, col))
    return F.coalesce(OPERATORS[op](present(df, col), literal), F.lit(False))


def conditional_split(df: DataFrame, col: str, op: str, value) -> tuple[DataFrame, DataFrame]:
    """Rows matching the comparison, and the rest (missing values included)."""
    p = split_predicate(df, col, op, value)
    return df.where(p), df.where(~p)


def tag_split(df: DataFrame, col: str, op: str, value, name: str = "side") -> DataFrame:
    """The split as one table with ``side`` = 'matched' or 'rest', ready to be written
    with ``partitionBy(side)`` in a single pass."""
    p = split_predicate(df, col, op, value)
    return df.withColumn(name, F.when(p, F.lit("matched")).otherwise(F.lit("rest")))


def filter_range(df: DataFrame, col: str, lo, hi) -> tuple[DataFrame, Observation]:
    """Rows with ``lo <= col <= hi`` (missing values go too), and an observation that,
    once the result has been computed, holds ``outside``: the non-missing values
    outside the range. Both come from the same single pass."""
    require_columns(df, [col])
    v = present(df, col)
    obs = Observation("filter_range")
    outside = F.count_if(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))))
    observed = df.observe(obs, outside.alias("outside"))
    # NaN sorts above every number, so a finite upper bound already excludes it and
    # the plain range on the stored column can be pushed into the scan.
    raw = qcol(col).between(F.lit(lo), F.lit(hi))
    keep = raw if _finite(hi) else raw & v.isNotNull()
    return observed.where(keep), obs


def _finite(x) -> bool:
    try:
        return abs(float(x)) != float("inf") and float(x) == float(x)
    except (TypeError, ValueError):
        return True


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL and no NaN in any column."""
    return df.na.drop(how="any")


def sparse_column_report(df: DataFrame, max_pct: float = 90.0) -> DataFrame:
    """``(column_name, missing_pct, dropped)`` per column in table order; dropped when
    strictly more than ``max_pct`` percent of the cells are missing."""
    aggs = [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.try_divide(F.col(f"m{i}") * 100.0, F.col("_rows")).alias("missing_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    rep = totals.select(F.inline(F.array(*rows)))
    return rep.withColumn("dropped", F.coalesce(F.col("missing_pct") > F.lit(float(max_pct)), F.lit(False)))


def drop_sparse_columns(df: DataFrame, max_pct: float = 90.0) -> tuple[DataFrame, DataFrame]:
    """The table without its too-sparse columns, and the report that chose them."""
    rep = sparse_column_report(df, max_pct)
    dropped = [r["column_name"] for r in rep.where("dropped").collect()]
    return df.drop(*dropped), rep


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n_distinct)``: exact distinct non-missing values per column.

    The columns are stacked into ``(column, value)`` pairs and de-duplicated with one
    shuffle, instead of one distinct aggregate per column."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct bigint")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), present(df, c).cast("string").alias("value")) for c in cols]
    )
    stacked = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counted = stacked.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")
    return (
        names.join(counted, "column_name", "left")
        .select("column_name", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def high_cardinality_report(df: DataFrame, max_distinct: int = 5, spare: Sequence[str] = ()) -> DataFrame:
    """``(column_name, n_distinct, dropped)`` per categorical column in table order."""
    cols = categorical_columns(df)
    rep = distinct_counts(df, cols)
    keep = list(spare)
    return rep.withColumn("dropped", (F.col("n_distinct") > max_distinct) & ~F.col("column_name").isin(keep or [""]))


def drop_high_cardinality(
    df: DataFrame, max_distinct: int = 5, spare: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """The table without categorical columns of more than ``max_distinct`` values."""
    rep = high_cardinality_report(df, max_distinct, spare)
    dropped = [r["column_name"] for r in rep.where("dropped").collect()]
    return df.drop(*dropped), rep
