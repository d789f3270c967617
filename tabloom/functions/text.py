"""Text column functions: case, symbol cleaning, cleansing, regular-expression
replacement, corpus normalisation and free-text detection.

All but the stemmer are built-in Spark expressions and run inside generated code.
Stemming has no Spark equivalent, so it is a pandas UDF over token arrays that
stems each distinct token of a batch once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import qcol, require_columns
from tabloom.functions.porter import stem


def change_case(df: DataFrame, col: str, kind: str = "lower") -> DataFrame:
    """Upper- or lower-case a text column in place by full Unicode rules."""
    require_columns(df, [col])
    if kind not in ("lower", "upper"):
        raise ValueError("kind must be 'lower' or 'upper'")
    fn = F.lower if kind == "lower" else F.upper
    return df.withColumn(col, fn(qcol(col)))


def clean_symbols_expr(c: Column) -> Column:
    """Each run of characters other than ASCII letters, digits and ``_`` becomes one
    space; then leading and trailing spaces go."""
    return F.trim(F.regexp_replace(c, "[^A-Za-z0-9_]+", " "))


def clean_symbols(df: DataFrame, col: str) -> DataFrame:
    require_columns(df, [col])
    return df.withColumn(col, clean_symbols_expr(qcol(col)))


_GROUP_REF = re.compile(r"\\(\d+)|\\g<(\d+)>")


def java_replacement(replacement: str) -> str:
    """A Python-style replacement (``\\1``, ``\\g<1>``) in Java's syntax (``$1``), with
    literal ``$`` escaped."""
    out, last = [], 0
    for m in _GROUP_REF.finditer(replacement):
        out.append(replacement[last : m.start()].replace("\\", "\\\\").replace("$", "\\$"))
        out.append("$" + (m.group(1) or m.group(2)))
        last = m.end()
    out.append(replacement[last:].replace("\\", "\\\\").replace("$", "\\$"))
    return "".join(out)


def find_replace_expr(c: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(c, pattern, java_replacement(replacement))


def find_replace(df: DataFrame, col: str, pattern: str, replacement: str) -> DataFrame:
    """Replace every non-overlapping match of ``pattern``, left to right; group
    references are written ``\\1`` (or ``$1``)."""
    require_columns(df, [col])
    if "$" in replacement and not _GROUP_REF.search(replacement):
        return df.withColumn(col, F.regexp_replace(qcol(col), pattern, replacement))
    return df.withColumn(col, find_replace_expr(qcol(col), pattern, replacement))


def cleanse_expr(
    c: Column,
    casing: str | None = None,
    find: str | None = None,
    replace: str = "",
    remove_digits: bool = True,
    remove_punctuation: bool = True,
    strip: bool = True,
) -> Column:
    """Standardise text: set case, delete digit runs, delete characters that are not
    Unicode letters, digits, ``_`` or white space, strip white space of any kind, then
    the find-and-replace. Each step can be turned off."""
    out = c
    if casing == "upper":
        out = F.upper(out)
    elif casing == "lower":
        out = F.lower(out)
    if remove_digits:
        out = F.regexp_replace(out, r"(?U)\d+", "")
    if remove_punctuation:
        out = F.regexp_replace(out, r"(?U)[^\w\s]", "")
    if strip:
        out = F.regexp_replace(out, r"(?U)^\s+|\s+$", "")
    if find:
        out = find_replace_expr(out, find, replace)
    return out


def cleanse(df: DataFrame, col: str, **options) -> DataFrame:
    require_columns(df, [col])
    return df.withColumn(col, cleanse_expr(qcol(col), **options))


def tokens_expr(c: Column, stop_words: Iterable[str]) -> Column:
    """Lower-case ASCII-letter tokens without stop words (NULL for NULL text)."""
    letters = F.lower(F.regexp_replace(c, "[^a-zA-Z]", " "))
    parts = F.split(F.trim(letters), " +")
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]) if stop_words else F.array().cast("array<string>")
    return F.filter(parts, lambda t: (t != F.lit("")) & ~F.array_contains(stops, t))


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Porter-stem arrays of tokens; each distinct token of the batch is stemmed once."""
    cache: dict[str, str] = {}

    def one(arr):
        if arr is None:
            return None
        out = []
        for t in arr:
            s = cache.get(t)
            if s is None:
                s = cache[t] = stem(t)
            out.append(s)
        return out

    return tokens.map(one)


def normalize_text(
    df: DataFrame, col: str, stop_words: Sequence[str], out: str = "clean_data", out_len: str = "clean_data_len"
) -> DataFrame:
    """Append ``clean_data``: the text's lower-case ASCII-letter tokens without stop
    words, Porter-stemmed and joined by single spaces; and ``clean_data_len``, their
    number. NULL text gives NULL in both."""
    require_columns(df, [col])
    toks = tokens_expr(qcol(col), stop_words)
    staged = df.withColumn("_tokens", toks)
    stemmed = staged.withColumn("_stems", stem_tokens(F.col("_tokens")))
    return stemmed.withColumn(out, F.array_join("_stems", " ")).withColumn(
        out_len, F.size("_tokens").cast("int")
    ).withColumn(out_len, F.when(qcol(col).isNull(), F.lit(None).cast("int")).otherwise(F.col(out_len))).drop(
        "_tokens", "_stems"
    )


def text_columns(df: DataFrame, order_by: Sequence[str], min_words: int = 3) -> DataFrame:
    """String columns whose value in the first row (by ``order_by``) has at least
    ``min_words`` words (more than two by default); a word is a run of non-space
    characters and NULL has none."""
    require_columns(df, order_by)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    spark = df.sparkSession
    if not strings:
        return spark.createDataFrame([], "column_name string")
    first = df.agg(
        F.min_by(F.struct(*[qcol(c) for c in strings]), F.struct(*[qcol(c) for c in order_by])).alias("r")
    )
    words = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.size(F.filter(F.split(F.col("r")[c], r"\s+"), lambda w: w != F.lit(""))), F.lit(0)).alias("n"),
        )
        for c in strings
    ]
    return first.select(F.inline(F.array(*words))).where(F.col("n") >= min_words).select("column_name")
