"""User code over tables: table-to-table functions and pandas code run one batch or
one group at a time on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def apply_function(df: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a table-to-table function, as ``DataFrame.transform`` does, rejecting a
    function that returns anything but a DataFrame."""
    out = fn(df)
    if not isinstance(out, DataFrame):
        raise TypeError("the function must return a DataFrame")
    return out


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Run pandas code that edits rows. Without ``by`` it sees one Arrow batch at a
    time (``mapInPandas``); with ``by`` it sees one whole group
    (``groupBy().applyInPandas``). Either way it never sees the whole table, and its
    output must match ``schema``."""
    if by:
        return df.groupBy(*by).applyInPandas(fn, schema)

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)

    return df.mapInPandas(batches, schema)
