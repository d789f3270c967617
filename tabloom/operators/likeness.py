"""How alike columns are: shared values between tables, and drift between old and new rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import cut_lineage, field_type, is_numeric, present, qcol
from tabloom.operators.running import running

WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TIMES = (T.TimestampType, T.TimestampNTZType)


def _short(text: Column) -> Column:
    """A text that is equal for equal texts only: itself, or its digest if it is long."""
    return F.when(F.length(text) < 32, text).otherwise(F.concat(F.lit("md5 of a long text: "), F.md5(text)))


def _comparable(df: DataFrame, name: str) -> Column | None:
    """A cell as text, marked by kind; None for kinds that aren't compared."""
    kind = field_type(df, name)
    if isinstance(kind, WHOLE):
        return F.concat(F.lit("n"), qcol(name).cast("string"))
    if isinstance(kind, TIMES):
        return F.concat(F.lit("t"), qcol(name).cast("string"))
    return F.concat(F.lit("s"), _short(qcol(name))) if isinstance(kind, T.StringType) else None


def merge_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """On which columns tables can be merged: one row for each ordered pair of columns of
    different tables that share a value.

    Whole numbers are compared with whole numbers, text with text and times with times; NULL
    is no value. ``common`` counts the distinct values of the left column that the right one
    holds too, ``containment`` is their share, and ``right_unique`` tells that no value stands
    in two rows on the right, so that a merge doesn't multiply rows.

    Every table is read once. Values held by the same columns are counted together before
    columns are paired, so pairs cost as much as there are such sets, not values."""
    columns, counted = [], []
    for table, df in tables.items():
        cells = []
        for c in df.columns:
            value = _comparable(df, c)
            if value is not None:
                cells.append(F.struct(F.lit(len(columns)).alias("column"), value.alias("value")))
                columns.append((table, c))
        if cells:
            seen = df.select(F.inline(F.array(*cells))).where("value is not null")
            counted.append(seen.groupBy("column", "value").agg((F.count(F.lit(1)) > 1).alias("repeats")))
    if not counted:
        raise ValueError("no table has a column of whole numbers, text or times")
    spark = next(iter(tables.values())).sparkSession
    holders = reduce(DataFrame.union, counted).groupBy("value").agg(F.sort_array(F.collect_list(F.struct("column", "repeats"))).alias("holders"))
    sets = cut_lineage(holders.groupBy("holders").agg(F.count(F.lit(1)).alias("values")), spark, "value-holders")

    one = sets.select("values", "holders", F.explode("holders").alias("left"))
    each = one.groupBy("left.column").agg(F.sum("values").alias("distinct"), (~F.bool_or("left.repeats")).alias("unique"))
    pairs = one.select("values", F.col("left.column").alias("left"), F.explode("holders.column").alias("right")).groupBy("left", "right").agg(F.sum("values").alias("common"))
    names = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(columns)], "column int, table_name string, column_name string")
    known = names.join(each, "column")

    def of(side: str) -> DataFrame:
        return known.select(
            F.col("column").alias(side), F.col("table_name").alias(f"{side}_table"), F.col("column_name").alias(f"{side}_column"),
            F.col("distinct").alias(f"{side}_distinct"), F.col("unique").alias(f"{side}_unique"),
        )

    return pairs.join(of("left"), "left").join(of("right"), "right").where("left_table != right_table").select(
        "left_table", "left_column", "right_table", "right_column", "left_distinct", "common",
        (F.col("common") / F.col("left_distinct")).alias("containment"), "right_unique",
    )


def column_drift(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far the values of each column have moved from ``old`` to ``new`` rows.

    Returns column_name, the shares of missing cells (``train_missing``, ``new_missing``),
    ``new_unseen`` (share of the new values that no old row has) and ``drift``, 0 to 1. For
    numbers drift is the greatest distance between the two cumulative distributions, for other
    columns half the summed distance between the shares of each value. A share of no cells is
    NULL, and so is drift if one side has no value. Missing is NULL or NaN.

    Both sides are combined into one table of value counts, so a frequent value is one row."""
    spark = old.sparkSession

    def cells(df: DataFrame, in_old: int) -> DataFrame:
        found = []
        for i, c in enumerate(columns):
            kind, value = field_type(df, c), present(df, c)
            whole, number = isinstance(kind, WHOLE), is_numeric(kind)
            found.append(F.struct(
                F.lit(i).alias("column"), F.lit(number).alias("number"),
                (value if whole else F.lit(None)).cast("long").alias("whole"),
                (value if number and not whole else F.lit(None)).cast("double").alias("real"),
                (F.lit(None).cast("string") if number else _short(value.cast("string"))).alias("text"),
            ))
        return df.select(F.inline(F.array(*found)), F.lit(in_old).alias("old"), F.lit(1 - in_old).alias("new"))

    counts = cells(old, 1).union(cells(new, 0)).groupBy("column", "number", "whole", "real", "text").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    counts = cut_lineage(counts.withColumn("held", F.coalesce("text", F.col("whole").cast("string"), F.col("real").cast("string")).isNotNull()), spark, "value-counts")

    def rows(side: str, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(side))), F.lit(0))

    held = F.col("held")
    totals = counts.groupBy("column").agg(
        F.try_divide(rows("old", ~held), F.sum("old")).alias("train_missing"), F.try_divide(rows("new", ~held), F.sum("new")).alias("new_missing"),
        F.try_divide(rows("new", held & (F.col("old") == 0)), rows("new", held)).alias("new_unseen"),
        rows("old", held).alias("all_old"), rows("new", held).alias("all_new"),
    )
    values = counts.where(held)
    steps = running(values.where("number"), ["column"], ["whole", "real"], {"up_old": F.col("old"), "up_new": F.col("new")})
    apart = F.abs(F.try_divide("up_old", "all_old") - F.try_divide("up_new", "all_new"))
    numbers = steps.join(totals, "column").groupBy("column").agg(F.max(apart).alias("drift"))
    apart = F.abs(F.try_divide("old", "all_old") - F.try_divide("new", "all_new"))
    others = values.where("not number").join(totals, "column").groupBy("column").agg((F.sum(apart) / 2).alias("drift"))
    names = spark.createDataFrame(list(enumerate(columns)), "column int, column_name string")
    return names.join(totals, "column", "left").join(numbers.union(others), "column", "left").select(
        "column_name", "train_missing", "new_missing", "new_unseen", F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift")
    )
