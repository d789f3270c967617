"""Order-dependent statistics over every numeric column: rolling mean and standard
deviation, running sum, percentage change and average rank.

A window ordered over the whole table would run on one task. Rows are instead given
dense positions (:func:`tabloom.core.with_position`) and cut into blocks of
``block_rows`` consecutive positions, each block a window partition:

* rolling frames of n rows: each block also receives a copy of the previous block's
  last n - 1 rows as context, which are dropped after the window;
* running sums and forward fills: a per-block total (or last value) is carried into
  later blocks through a table with one row per block;
* ranks: a running count over the value-frequency table (see ``quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import numeric_columns, present, qcol, require_columns, with_position
from tabloom.operators.quantiles import average_ranks, melt_numeric

POSITION = "row_position"


def _blocked(df: DataFrame, order_by: Sequence[str], cols: Sequence[str], block_rows: int) -> DataFrame:
    """``(row_position, _blk, cols as doubles)`` with NaN turned into NULL."""
    p = with_position(df, list(order_by), name=POSITION)
    return p.select(
        F.col(POSITION),
        F.floor((F.col(POSITION) - 1) / block_rows).cast("long").alias("_blk"),
        *[present(p, c).cast("double").alias(c) for c in cols],
    )


def _rolling(
    df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None, stat, block_rows: int
) -> DataFrame:
    if n < 1:
        raise ValueError("window size must be at least 1")
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, list(order_by) + cols)
    block_rows = max(block_rows, n)
    base = _blocked(df, order_by, cols, block_rows).withColumn("_ctx", F.lit(False))
    if n > 1:
        tail = base.where((F.col(POSITION) - 1) % block_rows >= block_rows - (n - 1))
        base = base.unionByName(tail.withColumn("_blk", F.col("_blk") + 1).withColumn("_ctx", F.lit(True)))
    w = Window.partitionBy("_blk").orderBy(POSITION).rowsBetween(1 - n, 0)
    out = base.select(
        POSITION,
        "_ctx",
        *[F.when(F.count(qcol(c)).over(w) == n, stat(qcol(c)).over(w)).alias(c) for c in cols],
    )
    return out.where(~F.col("_ctx")).drop("_ctx")


def rolling_mean(
    df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None, block_rows: int = 1_000_000
) -> DataFrame:
    """Mean of each numeric column over the current row and the n - 1 before it; NULL
    unless all n values exist."""
    return _rolling(df, n, order_by, cols, F.avg, block_rows)


def rolling_std(
    df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None, block_rows: int = 1_000_000
) -> DataFrame:
    """Sample standard deviation over the same frame as :func:`rolling_mean`."""
    return _rolling(df, n, order_by, cols, F.stddev_samp, block_rows)


def expanding_sum(
    df: DataFrame, order_by: Sequence[str], cols: Sequence[str] | None = None, block_rows: int = 1_000_000
) -> DataFrame:
    """Running sum of the non-NULL values of each numeric column; NULL until the first
    value appears."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, list(order_by) + cols)
    base = _blocked(df, order_by, cols, block_rows)
    totals = base.groupBy("_blk").agg(*[F.sum(qcol(c)).alias(c) for c in cols])
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: the carried sums of all earlier blocks.
    carry = totals.select("_blk", *[F.sum(qcol(c)).over(before).alias(f"_carry_{i}") for i, c in enumerate(cols)])
    w = Window.partitionBy("_blk").orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    local = base.select(POSITION, "_blk", *[F.sum(qcol(c)).over(w).alias(c) for c in cols])
    joined = local.join(carry, "_blk", "left")
    out = []
    for i, c in enumerate(cols):
        lc, cc = qcol(c), F.col(f"_carry_{i}")
        out.append(F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(F.coalesce(lc, F.lit(0.0)) + F.coalesce(cc, F.lit(0.0))).alias(c))
    return joined.select(POSITION, *out)


def pct_change(
    df: DataFrame, order_by: Sequence[str], cols: Sequence[str] | None = None, block_rows: int = 1_000_000
) -> DataFrame:
    """``x / previous - 1`` after carrying the last value forward over NULLs; NULL for
    the first row, for missing filled values and for a previous value of 0."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, list(order_by) + cols)
    base = _blocked(df, order_by, cols, block_rows)
    last_in_block = base.groupBy("_blk").agg(
        *[F.max_by(qcol(c), F.when(qcol(c).isNotNull(), F.col(POSITION))).alias(c) for c in cols]
    )
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: the last value seen in any earlier block.
    carry = last_in_block.select(
        "_blk", *[F.last(qcol(c), ignorenulls=True).over(before).alias(f"_carry_{i}") for i, c in enumerate(cols)]
    )
    upto = Window.partitionBy("_blk").orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy("_blk").orderBy(POSITION)
    joined = base.join(carry, "_blk", "left")
    filled = joined.select(
        POSITION,
        "_blk",
        *[F.col(f"_carry_{i}") for i in range(len(cols))],
        *[F.coalesce(F.last(qcol(c), ignorenulls=True).over(upto), F.col(f"_carry_{i}")).alias(c) for i, c in enumerate(cols)],
    )
    out = []
    for i, c in enumerate(cols):
        prev = F.coalesce(F.lag(qcol(c)).over(ordered), F.col(f"_carry_{i}"))
        prev = F.when(F.col(POSITION) == 1, F.lit(None)).otherwise(prev)
        out.append((F.try_divide(qcol(c), prev) - 1).alias(c))
    return filled.select(POSITION, *out)


def rank_average(df: DataFrame, cols: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Ascending 1-based rank of each value among its column's non-NULL values, ties
    sharing their average rank; NULL stays NULL. ``keep`` columns are carried along
    (for example a key)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols + list(keep))
    ranks = average_ranks(melt_numeric(df, cols), ["column_name"])
    out = df.select(*[qcol(k).alias(f"_keep_{i}") for i, k in enumerate(keep)], *[present(df, c).cast("double").alias(c) for c in cols])
    for c in cols:
        r = ranks.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("rank").alias(f"_r_{c}"))
        out = out.join(r, qcol(c) == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
    return out.select(
        *[F.col(f"_keep_{i}").alias(k) for i, k in enumerate(keep)], *[F.col(f"_r_{c}").alias(c) for c in cols]
    )
