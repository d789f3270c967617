"""Distributed exact statistics against NumPy and brute force: quantiles on both
paths, dense positions over many ranges, and Kendall's tau-b on both paths."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.core import with_position
from tabloom.operators.correlation import _count_inversions, _counted, _ranged_columns, _ranked, corr_kendall, corr_spearman
from tabloom.operators.quantiles import average_ranks, exact_quantiles, melt_numeric


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        g = int(rng.integers(0, 3))
        x = float(rng.integers(0, 40)) if i % 5 else float(rng.normal())
        rows.append((i, g, x if i % 11 else None, float("nan") if i % 97 == 0 else float(rng.integers(0, 4))))
    # A hot value: a third of the rows share it.
    rows += [(600 + i, 0, 7.0, 1.0) for i in range(300)]
    return spark.createDataFrame(rows, "id long, g int, x double, y double")


@pytest.mark.parametrize("limit", [10**9, 0])
def test_quantiles_both_paths(data, limit):
    long_df = melt_numeric(data, ["x", "y"], keep=["g"])
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]
    got = exact_quantiles(long_df, ["g", "column_name"], probs, ranges=8, distinct_limit=limit).toPandas()
    pdf = data.toPandas()
    for _, r in got.iterrows():
        vals = pdf.loc[pdf.g == r.g, r.column_name].dropna().to_numpy()
        assert r.n == len(vals)
        assert math.isclose(r.q, np.percentile(vals, r.p * 100), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("limit", [10**9, 0])
def test_average_ranks_both_paths(data, limit):
    long_df = melt_numeric(data, ["x"])
    got = average_ranks(long_df, ["column_name"], ranges=8, distinct_limit=limit).toPandas()
    s = data.toPandas()["x"].dropna()
    ranks = dict(zip(s, s.rank(method="average")))
    for _, r in got.iterrows():
        assert r["rank"] == ranks[r.value]


@pytest.mark.parametrize("ascending", [True, False])
def test_positions_with_hot_and_missing_keys(spark, ascending):
    # A third of the rows share one value and a third have none; ranges must cut both.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("x"), "id")
    out = with_position(df.repartition(6), ["x", "id"], ascending=ascending).toPandas().sort_values("position")
    pdf = df.toPandas().sort_values(["x", "id"], ascending=ascending, na_position="last")
    assert out["id"].tolist() == pdf["id"].tolist()
    assert out.position.tolist() == list(range(1, 3001))


def test_positions_over_text_keys(spark):
    # Made-up labels: accents, a shared prefix, an empty string and NULLs.
    words = ["zeta", "alpha", "Émile", "émile", "alphabet", "alp", "", None, "ß", "a" * 20, "a" * 19 + "b", None]
    rows = [(w, i) for i, w in enumerate(words * 20)]
    df = spark.createDataFrame(rows, "w string, i long")
    out = with_position(df, ["w", "i"]).toPandas().sort_values("position")
    want = sorted(rows, key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8"), r[1]))
    assert list(zip(out.w.where(out.w.notna(), None), out.i)) == want


def test_positions_restart_in_each_group_and_keep_missing_ones(spark):
    df = spark.range(600).select(F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("g"), "id")
    out = with_position(df, ["id"], ascending=False, by=["g"]).toPandas()
    assert len(out) == 600
    for _, part in out.groupby("g", dropna=False):
        assert part.sort_values("id", ascending=False).position.tolist() == list(range(1, 151))


def test_last_rows_keep_missing_keys(spark):
    from tabloom.operators.ordering import tail

    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x long")
    assert [r.x for r in tail(df, 2, ["x"]).orderBy("position").collect()] == [3, None]


def test_inversions_brute_force():
    rng = np.random.default_rng(3)
    for n in [0, 1, 2, 3, 17, 64, 200]:
        a = rng.integers(0, 9, n)
        brute = sum(1 for i, j in itertools.combinations(range(n), 2) if a[i] > a[j])
        assert _count_inversions(a) == brute


def _tau_b(x, y):
    keep = ~(np.isnan(x) | np.isnan(y))
    x, y = x[keep], y[keep]
    n = len(x)
    s = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i, j in itertools.combinations(range(n), 2))
    n0 = n * (n - 1) / 2
    t1 = sum(c * (c - 1) / 2 for c in pd.Series(x).value_counts())
    t2 = sum(c * (c - 1) / 2 for c in pd.Series(y).value_counts())
    den = (n0 - t1) * (n0 - t2)
    return None if n < 2 or den <= 0 else s / math.sqrt(den)


@pytest.mark.parametrize("ranges", [None, 4, 16])
def test_kendall_brute_force(spark, ranges):
    rng = np.random.default_rng(11)
    n = 150
    rows = [
        (float(rng.integers(0, 6)), float(rng.normal()) if i % 7 else None, float(i % 4), 3.0)
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    got = corr_kendall(df, ranges=ranges).toPandas()
    pdf = df.toPandas().astype(float)
    for _, r in got.iterrows():
        want = _tau_b(pdf[r.col_a].to_numpy(), pdf[r.col_b].to_numpy()) if r.col_a != r.col_b else (
            1.0 if pdf[r.col_a].dropna().nunique() > 1 else None
        )
        if want is None:
            assert pd.isna(r.value)
        else:
            assert math.isclose(r.value, want, rel_tol=1e-9)


@pytest.mark.parametrize("rows_per_range", [1_000_000, 40])
def test_spearman_equals_pandas(data, rows_per_range):
    df = data.select("id", "x", "y", F.lit(1.0).alias("same"), F.lit(None).cast("double").alias("none"))
    got = corr_spearman(df, rows_per_range=rows_per_range).toPandas().pivot(index="col_a", columns="col_b", values="value")
    want = df.toPandas().astype(float).corr("spearman")
    np.testing.assert_allclose(got.loc[want.index, want.columns].astype(float), want, rtol=1e-9)


def test_each_column_is_counted_once_for_all_its_pairs(data):
    rows = _ranged_columns(data, ["id", "x", "y"], 4)
    counted, beside = _counted(rows, 3)
    assert beside == ["n", "n1", "n2"]
    assert counted.count() == sum(data.toPandas()[c].nunique() for c in ["id", "x", "y"])


def test_ranks_of_all_pairs_stand_in_one_row_per_input_row(data):
    rows = _ranged_columns(data, ["id", "x", "y"], 4)
    counted, beside = _counted(rows, 3)
    ranked = _ranked(rows, counted, beside, [0, 1, 2]).toPandas()
    assert len(ranked) == data.count()
    pdf = data.toPandas()
    both = pdf[pdf.x.notna() & pdf.y.notna()]
    assert sorted(ranked["n2_1"][ranked["n_2"].notna()].dropna()) == sorted(both.x.rank())
