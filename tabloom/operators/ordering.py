"""Sorting, first and last rows, and contiguous parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import qcol, require_columns, with_position


def _keys(order_by: Sequence[str], ascending: bool | Sequence[bool], flip: bool = False):
    if isinstance(ascending, bool):
        ascending = [ascending] * len(order_by)
    out = []
    for c, asc in zip(order_by, ascending):
        if flip:
            out.append(qcol(c).desc_nulls_first() if asc else qcol(c).asc_nulls_first())
        else:
            out.append(qcol(c).asc_nulls_last() if asc else qcol(c).desc_nulls_last())
    return out


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Every row with ``position``, its 1-based place when ordered by ``cols`` (NULLs
    last in either direction), returned in that order."""
    require_columns(df, cols)
    p = with_position(df, list(cols), name="position", ascending=ascending)
    return p.select("position", *[qcol(c) for c in df.columns]).orderBy("position")


def head(
    df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None, ascending: bool = True
) -> DataFrame:
    """The first ``n`` rows in the given order with ``position`` 1..n. Runs as a
    distributed top-k: each task keeps its own n best rows."""
    require_columns(df, list(order_by) + list(cols or []))
    keys = _keys(order_by, ascending)
    top = df.orderBy(*keys).limit(n)
    # The window runs over at most n rows.
    pos = F.row_number().over(Window.orderBy(*keys)).cast("long")
    shown = list(cols) if cols else df.columns
    return top.select(pos.alias("position"), *[qcol(c) for c in shown])


def tail(
    df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None, ascending: bool = True
) -> DataFrame:
    """The last ``n`` rows in the given order, shown in that order with ``position``."""
    require_columns(df, list(order_by) + list(cols or []))
    last = df.orderBy(*_keys(order_by, ascending, flip=True)).limit(n)
    pos = F.row_number().over(Window.orderBy(*_keys(order_by, ascending))).cast("long")
    shown = list(cols) if cols else df.columns
    return last.select(pos.alias("position"), *[qcol(c) for c in shown])


def distribute(df: DataFrame, order_by: Sequence[str], parts: int = 2, name: str = "part") -> DataFrame:
    """Tag rows with contiguous parts in the given order: part i holds positions
    ``floor((i-1) N / k) + 1`` to ``floor(i N / k)``, so an odd row goes to the last
    part. Write with ``partitionBy(part)`` to get one output per part."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    n = df.count()
    p = with_position(df, list(order_by), name="_pos")
    part = F.floor((F.col("_pos") * parts + n - 1) / n).cast("int") if n else F.lit(1)
    return p.withColumn(name, part).drop("_pos")
