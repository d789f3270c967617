"""Order-dependent statistics on a small edge table (values and NULLs chosen to hit
every rule), checked against pandas; the same results must come back when the
table is cut into many blocks and value ranges."""

import math

import pandas as pd
import pytest

from tabloom.operators import windows

EDGE = [(0, 1.0), (1, None), (2, 3.0), (3, 3.0), (4, 0.0), (5, 5.0)]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, "i long, x double")


def _col(df, name="x"):
    return [None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in df.orderBy("row_position").toPandas()[name]]


def _approx(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)), (a, b)


@pytest.mark.parametrize("block_rows", [1_000_000, 2, 3])
def test_rolling(edge, block_rows):
    s = pd.Series([v for _, v in EDGE], dtype="float64")
    mean = [None if pd.isna(v) else v for v in s.rolling(2).mean()]
    std = [None if pd.isna(v) else v for v in s.rolling(2).std()]
    _approx(_col(windows.rolling_mean(edge, 2, ["i"], ["x"], block_rows=block_rows)), mean)
    _approx(_col(windows.rolling_std(edge, 2, ["i"], ["x"], block_rows=block_rows)), std)


@pytest.mark.parametrize("block_rows", [1_000_000, 2, 4])
def test_expanding_sum(edge, block_rows):
    _approx(_col(windows.expanding_sum(edge, ["i"], ["x"], block_rows=block_rows)), [1, 1, 4, 7, 7, 12])


@pytest.mark.parametrize("block_rows", [1_000_000, 2, 4])
def test_pct_change(edge, block_rows):
    # Division by a previous 0 gives NULL rather than infinity.
    _approx(_col(windows.pct_change(edge, ["i"], ["x"], block_rows=block_rows)), [None, 0.0, 2.0, 0.0, -1.0, None])


def test_rank_average(edge):
    out = windows.rank_average(edge, ["x"], keep=["i"]).orderBy("i").toPandas()
    got = [None if pd.isna(v) else v for v in out["x"]]
    assert got == [2.0, None, 3.5, 3.5, 1.0, 5.0]


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "i long, x double")
    assert windows.rolling_mean(empty, 2, ["i"], ["x"]).count() == 0
    one = spark.createDataFrame([(1, 2.0)], "i long, x double")
    assert _col(windows.expanding_sum(one, ["i"], ["x"])) == [2.0]
