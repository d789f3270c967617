"""Column selection, renaming, copying and type conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import (
    FLOAT_TYPES,
    categorical_columns,
    field_type,
    is_numeric,
    numeric_columns,
    present,
    qcol,
    require_columns,
)

# Short type names users pick, as Spark types: the component vocabulary (string,
# number, integer) and the pandas dtype names offered for strict casts.
COMPONENT_TYPES = {"string": "string", "number": "double", "integer": "bigint"}
PANDAS_TYPES = {
    "int64": "bigint",
    "float64": "double",
    "object": "string",
    "string": "string",
    "category": "string",
    "bool": "boolean",
    "datetime64": "timestamp_ntz",
    "timedelta": "interval day to second",
}

# A number as users type it: optional sign, digits with an optional decimal point,
# spaces around.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"


def export_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The named columns in the table's own order; an unknown name is an error."""
    require_columns(df, cols)
    wanted = set(cols)
    return df.select(*[qcol(c) for c in df.columns if c in wanted])


def select_by_kind(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """The numeric (integer, floating, decimal) or categorical (string, boolean) columns."""
    if kind == "numeric":
        cols = numeric_columns(df)
    elif kind == "categorical":
        cols = categorical_columns(df)
    else:
        raise ValueError("kind must be 'numeric' or 'categorical'")
    return df.select(*[qcol(c) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; names that do not exist are ignored."""
    present_names = [c for c in cols if c in df.columns]
    return df.drop(*present_names)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; surrounding white space of the new name is stripped."""
    require_columns(df, [old])
    new = new.strip()
    if new != old and new in df.columns:
        raise ValueError(f"column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def copy_column(df: DataFrame, col: str, new: str, dtype: str = "string") -> DataFrame:
    """Append a copy of ``col`` typed string, number (double) or integer (bigint)."""
    require_columns(df, [col])
    if dtype not in COMPONENT_TYPES:
        raise ValueError(f"dtype must be one of {sorted(COMPONENT_TYPES)}")
    return df.withColumn(new, present(df, col).cast(COMPONENT_TYPES[dtype]))


def strict_cast(df: DataFrame, col: str, spark_type: str) -> Column:
    """``col`` cast to ``spark_type``; a value that cannot be converted fails the job.

    Floating values are truncated toward zero for integer targets and NaN becomes
    NULL. Text bound for a number may hold a sign, a decimal point and surrounding
    spaces only."""
    src = field_type(df, col)
    c = present(df, col)
    target = T._parse_datatype_string(spark_type)
    if isinstance(src, T.StringType) and is_numeric(target):
        bad = c.isNotNull() & ~c.rlike(_DECIMAL_TEXT)
        parsed = F.trim(c).cast("double")
        if isinstance(target, FLOAT_TYPES):
            value = parsed.cast(spark_type)
        else:
            # Whole numbers are read as such: above 2^53 a double would change them.
            whole = c.rlike(r"^\s*[+-]?\d+\s*$") | F.lit(isinstance(target, T.DecimalType))
            value = F.when(whole, F.trim(c).cast(spark_type)).otherwise(parsed.cast(spark_type))
        return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot cast {col} value to {spark_type}: "), c))).otherwise(
            value
        )
    if isinstance(src, T.StringType) and isinstance(target, T.BooleanType):
        low = F.lower(F.trim(c))
        truthy = low.isin("true", "t", "yes", "y", "1")
        falsy = low.isin("false", "f", "no", "n", "0")
        return (
            F.when(c.isNull(), F.lit(None).cast("boolean"))
            .when(truthy, F.lit(True))
            .when(falsy, F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit(f"cannot cast {col} value to boolean: "), c)))
        )
    return c.cast(spark_type)


def cast_column(df: DataFrame, col: str, dtype: str) -> DataFrame:
    """Strict in-place cast to one of the pandas dtype names (int64, float64, object,
    string, category, bool, datetime64, timedelta) or a Spark type name."""
    require_columns(df, [col])
    spark_type = PANDAS_TYPES.get(dtype, dtype)
    return df.withColumn(col, strict_cast(df, col, spark_type))


def lenient_cast(df: DataFrame, col: str, dtype: str) -> Column:
    """``col`` converted to string, number or integer; values that do not convert
    become NULL."""
    if dtype not in COMPONENT_TYPES:
        raise ValueError(f"dtype must be one of {sorted(COMPONENT_TYPES)}")
    src = field_type(df, col)
    c = present(df, col)
    if dtype == "string":
        return c.cast("string")
    if isinstance(src, T.StringType):
        if dtype == "integer":
            return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("bigint"))
        return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))
    return c.try_cast(COMPONENT_TYPES[dtype])


def convert_column(df: DataFrame, col: str, dtype: str) -> DataFrame:
    """Lenient in-place conversion; no row is dropped."""
    require_columns(df, [col])
    return df.withColumn(col, lenient_cast(df, col, dtype))
