"""Date parts of timestamp columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import field_type, qcol, require_columns


def as_timestamp(df: DataFrame, col: str):
    """The column as a timestamp without time zone; text is parsed."""
    dtype = field_type(df, col)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return qcol(col)
    return F.to_timestamp_ntz(qcol(col))


def date_parts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For the i-th listed column ``c`` (from 0) append ``c_<3i>`` = year,
    ``c_<3i+1>`` = day of month and ``c_<3i+2>`` = month; NULL gives NULL."""
    require_columns(df, cols)
    new = {}
    for i, c in enumerate(cols):
        ts = as_timestamp(df, c)
        new[f"{c}_{3 * i}"] = F.year(ts)
        new[f"{c}_{3 * i + 1}"] = F.dayofmonth(ts)
        new[f"{c}_{3 * i + 2}"] = F.month(ts)
    return df.withColumns(new)
