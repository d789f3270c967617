"""Shards along a Hilbert curve over several columns.

Each column is cut into ranges of about equally many rows, which makes every row a cell of
a grid. The Hilbert curve visits all cells, one neighbour after the other, so a run of rows
in its order is a compact region: its files have narrow minima and maxima in every column,
and a filter on any of them skips most shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import field_type, qcol, with_position


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whose columns hold numbers
    below ``2 ** bits``; ``bits`` times columns must stay below 63."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in reversed(range(1, bits)):  # undo the turns and mirrors of each level
        low = (1 << level) - 1
        for i in range(n):
            inside = (x[i] >> level) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in reversed(range(1, bits)):
        turn ^= np.where((x[n - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for i in range(n):
            out = (out << 1) | ((x[i] >> level) & 1)
    return out


def _number(df: DataFrame, name: str) -> Column:
    """A number that doesn't fall as the column grows; texts go by their first six bytes."""
    if isinstance(field_type(df, name), T.StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.encode(qcol(name), "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return qcol(name).cast("double")


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], tie: Sequence[str], shards: int = 8, bits: int = 5) -> DataFrame:
    """Deal all rows to ``shards`` runs of the Hilbert order over ``dimensions``.

    Returns the columns of ``df`` with shard (0 up) and slot (0 up without gaps in each
    shard). Row counts of shards differ by one at most. NULL is the lowest value of its
    column. Rows of one cell follow in the order of ``tie``; rows that agree there too are
    in any order. Columns named shard and slot are replaced."""
    shared = df.drop("shard", "slot")
    ends = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [_number(df, d) for d in dimensions]
    bounds = shared.agg(*[F.percentile_approx(n, ends, 10_000).alias(f"b{i}") for i, n in enumerate(numbers)], F.count(F.lit(1)).alias("rows")).first()
    cells = []
    for i, n in enumerate(numbers):
        cut = F.array(*[F.lit(b) for b in sorted(set(bounds[f"b{i}"] or []))]).cast("array<double>")
        cells.append(F.coalesce(F.size(F.filter(cut, _below(n))), F.lit(0)).alias(f"c{i}"))

    @F.pandas_udf("long")
    def index(cell: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cell.to_numpy(), bits))

    placed = with_position(shared.withColumn("_curve", index(F.struct(*cells))), ["_curve", *tie], "_place")
    total, at = F.lit(bounds["rows"]), F.col("_place") - 1
    # Shard k begins at row floor(k * total / shards).
    shard = F.floor(((at + 1) * shards - 1) / total)
    df = placed.withColumn("shard", shard.cast("int"))
    return df.select(*[qcol(c) for c in shared.columns], "shard", (at - F.floor(F.col("shard") * total / shards)).cast("long").alias("slot"))


def _below(n: Column):
    return lambda b: b < n
