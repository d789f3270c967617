"""Dataset profiles: summaries, types, missing values and provenance.

Every report makes a fixed number of passes over the table however many columns it
has: per-column figures are computed side by side in one aggregate, or on the
table stacked into ``(column, value)`` pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import is_missing, is_numeric, numeric_columns, present, qcol, type_name, wall_micros
from tabloom.operators.filters import distinct_counts
from tabloom.operators.quantiles import quantile_table, qname

FIVE = (0.25, 0.5, 0.75)


def summary(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column over non-missing values: min, q1, median, q3, max and the
    number of distinct values, sorted by column name."""
    cols = sorted(cols if cols is not None else numeric_columns(df))
    q = quantile_table(df, cols, FIVE)
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c).cast("double")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    mm = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"))
        for i, c in enumerate(cols)
    ]
    mm = mm.select(F.inline(F.array(*rows)))
    dc = distinct_counts(df, cols).withColumnRenamed("n_distinct", "distinct_count")
    out = (
        mm.join(q, "column_name", "left")
        .join(dc, "column_name", "left")
        .select(
            "column_name",
            "min",
            F.col(qname(0.25)).alias("q1"),
            F.col(qname(0.5)).alias("median"),
            F.col(qname(0.75)).alias("q3"),
            "max",
            "distinct_count",
        )
    )
    return out.orderBy("column_name")


def dtype_report(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type name and number of NULL (or NaN) cells."""
    aggs = [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
            F.col(f"m{i}").alias("null_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return totals.select(F.inline(F.array(*rows)))


def _as_text(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    v = present(df, c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(v, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return v.cast("string")


def _as_number(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    v = present(df, c)
    if is_numeric(dtype) or isinstance(dtype, T.BooleanType):
        return v.cast("double")
    if isinstance(dtype, T.TimestampNTZType):
        return wall_micros(v).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(v).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(v).cast("double")
    return F.lit(None).cast("double")


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, mode)``: the most frequent non-missing value of each column as
    text, the smallest value on ties (numbers and times compared as such).

    The columns are stacked and counted in one shuffle; choosing the winner is a
    partial aggregate, so no value-count map of a whole column sits in one task."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, mode string")
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_number(df, c).alias("num"),
                _as_text(df, c).alias("txt"),
            )
            for c in cols
        ]
    )
    stacked = df.select(F.inline(pairs)).where(F.col("txt").isNotNull())
    counted = stacked.groupBy("column_name", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct((-F.col("n")).alias("n"), F.col("num"), F.col("txt"))
    return counted.groupBy("column_name").agg(F.min_by("txt", rank).alias("mode"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one missing cell: count, percent of rows, mean and
    median (numeric and boolean columns, 2 decimals, half to even), mode as text,
    Spark type and position (most missing first, ties in table order)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs).first()
    rows_n = counts["_rows"]
    with_missing = [c for i, c in enumerate(cols) if counts[f"m{i}"] > 0]
    spark = df.sparkSession
    if not with_missing:
        return spark.createDataFrame(
            [],
            "position int, column_name string, missing_count bigint, missing_pct double, mean double, "
            "median double, mode string, data_type string",
        )
    numeric = [c for c in with_missing if is_numeric(df.schema[c].dataType) or isinstance(df.schema[c].dataType, T.BooleanType)]
    if numeric:
        as_num = df.select(*[_as_number(df, c).alias(c) for c in numeric])
        med = {r["column_name"]: r[qname(0.5)] for r in quantile_table(as_num, numeric, [0.5]).collect()}
        means = as_num.agg(*[F.avg(qcol(c)).alias(c) for c in numeric]).first()
    else:
        med, means = {}, {}
    mode_rows = {r["column_name"]: r["mode"] for r in modes(df, with_missing).collect()}
    order = sorted(with_missing, key=lambda c: (-counts[f"m{cols.index(c)}"], cols.index(c)))
    rows = []
    for pos, c in enumerate(order, start=1):
        m = counts[f"m{cols.index(c)}"]
        mean = means[c] if c in numeric else None
        median = med.get(c) if c in numeric else None
        rows.append(
            (
                pos,
                c,
                m,
                100.0 * m / rows_n,
                None if mean is None else round(mean, 2),
                None if median is None else round(median, 2),
                mode_rows.get(c),
                type_name(df.schema[c].dataType),
            )
        )
    return spark.createDataFrame(
        rows,
        "position int, column_name string, missing_count bigint, missing_pct double, mean double, "
        "median double, mode string, data_type string",
    )


def audit(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Provenance: one row per source file that holds rows, times each field of the
    schema: file path (full URI) and name, format, field position, name and type.

    ``df`` must come straight from a file reader, so that ``_metadata`` is there."""
    files = df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name")
    ).distinct()
    fields = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("field_position"),
                F.lit(f.name).alias("field_name"),
                F.lit(type_name(f.dataType)).alias("field_type"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ]
    )
    return files.select("file_path", "file_name", F.lit(fmt).alias("format"), F.inline(fields))


def dataset_profile(df: DataFrame) -> DataFrame:
    """The overview of a dataset, one row per column: Spark type, missing cells,
    distinct non-missing values, and min, quartiles and max for numeric columns
    (quartiles linearly interpolated), with the table's row count on every row."""
    cols = df.columns
    numeric = numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"m{i}"))
    for i, c in enumerate(numeric):
        v = present(df, c).cast("double")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    base = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        j = numeric.index(c) if c in numeric else None
        rows.append(
            F.struct(
                F.lit(i).alias("_ord"),
                F.lit(c).alias("column_name"),
                F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                F.col(f"m{i}").alias("null_count"),
                (F.col(f"mn{j}") if j is not None else F.lit(None).cast("double")).alias("min"),
                (F.col(f"mx{j}") if j is not None else F.lit(None).cast("double")).alias("max"),
            )
        )
    base = base.select(F.inline(F.array(*rows)), F.col("_rows").alias("row_count"))
    # Exact distinct counts, one row per column: kept as a small table, and their
    # maximum over the numeric columns tells the quantiles which method fits.
    counted = [(r["column_name"], r["n_distinct"]) for r in distinct_counts(df, cols).collect()]
    dc = df.sparkSession.createDataFrame(counted, "column_name string, distinct_count bigint")
    out = base.join(dc, "column_name", "left")
    if numeric:
        widest = max((n for c, n in counted if c in numeric), default=0)
        q = quantile_table(df, numeric, FIVE, widest=widest)
        out = out.join(q.select("column_name", qname(0.25), qname(0.5), qname(0.75)), "column_name", "left")
    else:
        for p in FIVE:
            out = out.withColumn(qname(p), F.lit(None).cast("double"))
    return out.orderBy("_ord").select(
        "column_name",
        "data_type",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        "min",
        F.col(qname(0.25)).alias("q1"),
        F.col(qname(0.5)).alias("median"),
        F.col(qname(0.75)).alias("q3"),
        "max",
        "row_count",
    )
