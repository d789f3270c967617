"""Derived numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.core import present, require_columns

OPERATIONS = ("add", "subtract", "multiply", "divide")


def derive_column(df: DataFrame, col: str, op: str, number: float, name: str = "new_column") -> DataFrame:
    """Append ``name`` = ``col <op> number`` in doubles. Missing input gives NULL, and
    dividing by 0 gives NULL rather than failing."""
    require_columns(df, [col])
    x = present(df, col).cast("double")
    k = F.lit(float(number))
    if op == "add":
        value = x + k
    elif op == "subtract":
        value = x - k
    elif op == "multiply":
        value = x * k
    elif op == "divide":
        value = F.try_divide(x, k)
    else:
        raise ValueError(f"op must be one of {OPERATIONS}")
    return df.withColumn(name, value)
