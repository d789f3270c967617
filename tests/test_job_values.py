"""Jobs without expected SQL against pandas and NumPy over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tabloom.plans import eda, features, relational

NUMBERS = ["pclass", "age", "sib_sp", "parch", "fare"]


def components(x: np.ndarray) -> np.ndarray:
    """The two directions along which ``x`` varies most, their largest entry positive."""
    turn = np.linalg.eigh(np.cov(x.T))[1][:, :-3:-1]
    return turn * np.sign(turn[np.abs(turn).argmax(0), [0, 1]])


def sorted_rows(df: pd.DataFrame) -> np.ndarray:
    x = df.to_numpy(float)
    return x[np.lexsort(np.round(x, 6).T[::-1])]


@pytest.fixture(scope="module")
def passengers(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "passengers.parquet"))


def test_pca_projection(spark, sf0001, passengers):
    full = passengers.dropna(subset=NUMBERS)
    x = full[NUMBERS].to_numpy(float)
    want = pd.DataFrame((x - x.mean(0)) @ components(x)).assign(survived=full["survived"].to_numpy())
    assert np.allclose(sorted_rows(features.pca_projection(spark, sf0001).toPandas()), sorted_rows(want), atol=1e-6)


def test_saved_preparation(spark, sf0001, passengers):
    old = passengers["boarding_time"] < pd.Timestamp("2024-01-01")
    x = passengers[NUMBERS].astype(float)
    for c in ("sex", "embarked"):
        for value in sorted(passengers.loc[old, c].dropna().unique()):
            x[f"{c}={value}"] = (passengers[c] == value).astype(float)
    fit = x[old].dropna()
    span = (fit.max() - fit.min()).to_numpy()
    scaled = np.where(span > 0, (x - fit.min()).to_numpy() / np.where(span > 0, span, 1), 0 * x.to_numpy())
    trained = scaled[(old & x.notna().all(axis=1)).to_numpy()]
    placed = (scaled - trained.mean(0)) @ components(trained)
    want = pd.DataFrame({"id": passengers["passenger_id"], "a": placed[:, 0], "b": placed[:, 1], "survived": passengers["survived"]})[~old]
    got = features.apply_saved_preparation(spark, sf0001).toPandas()
    assert np.allclose(sorted_rows(got), sorted_rows(want), atol=1e-6, equal_nan=True)


def test_unpivot_columns(spark, sf0001, passengers):
    got = relational.unpivot_columns(spark, sf0001).toPandas()
    melted = "survived pclass name sex age parch ticket fare cabin embarked notes".split()
    assert list(got.columns) == ["passenger_id", "sib_sp", "boarding_time", "field", "value"]
    assert got["field"].value_counts().to_dict() == {c: len(passengers) for c in melted}
    for c in melted:
        found = got.loc[got["field"] == c, ["passenger_id", "value"]]
        if passengers[c].dtype.kind in "if":
            found = found.assign(value=found["value"].astype(float))
        assert sorted(map(str, found.itertuples(index=False, name=None))) == sorted(
            str((i, float(v) if passengers[c].dtype.kind in "if" else v)) for i, v in zip(passengers["passenger_id"], passengers[c])
        )


def test_estimates_are_near(spark, sf0001, passengers):
    reports = pd.read_parquet(os.path.join(sf0001, "project_reports.parquet"))
    for r in eda.approx_distinct_values(spark, sf0001).collect():
        exact = reports[r.column_name].nunique()
        assert r.exact_rows == len(reports) and abs(r.approx_distinct - exact) <= 0.05 * exact
    found = eda.approx_quantile_summary(spark, sf0001).collect()
    assert len(found) == 7
    for r in found:
        x = np.sort(passengers[r.column_name].dropna().to_numpy(float))
        assert r.n == len(x)
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            first, last = np.searchsorted(x, value, "left") + 1, np.searchsorted(x, value, "right")
            assert value in x and first <= (share + 0.01) * len(x) + 1 and last >= (share - 0.01) * len(x)
