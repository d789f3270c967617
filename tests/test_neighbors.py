"""Nearest-neighbour imputation against brute force, and SMOTE's promises."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.core import read_table
from tabloom.operators import neighbors
from tabloom.operators.neighbors import impute_knn, smote
from tabloom.plans import features


@pytest.fixture(scope="module")
def small(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        a, b = int(rng.integers(0, 4)), int(rng.integers(0, 3))
        v = None if i % 6 == 0 else float(rng.integers(0, 80))
        rows.append((i, a, b, v))
    rows.append((1000, 1, 1, float("nan")))
    return spark.createDataFrame(rows, "k long, a int, b int, v double")


def test_impute_knn_brute_force(small):
    got = {r["k"]: r["v"] for r in impute_knn(small, "v", "k", ["a", "b"], k=3).collect()}
    pdf = small.toPandas()
    have = pdf[pdf.v.notna()]
    for _, r in pdf.iterrows():
        if not np.isnan(r.v):
            assert got[r.k] == r.v
            continue
        d = (have.a - r.a) ** 2 + (have.b - r.b) ** 2
        nearest = have.assign(d=d).sort_values(["d", "k"]).head(3)
        assert got[r.k] == float(round(nearest.v.mean()))


def test_impute_knn_without_features(small):
    mean = small.where(F.col("v").isNotNull() & ~F.isnan("v")).agg(F.avg("v")).first()[0]
    out = impute_knn(small, "v", "k", [], k=3).where(F.col("k") % 6 == 0).select("v").distinct().collect()
    assert [r["v"] for r in out] == [float(round(mean))]


def test_smote_promises(spark):
    rng = np.random.default_rng(9)
    rows = [(i, float(rng.normal()), float(rng.normal()), 0) for i in range(120)]
    rows += [(500 + i, float(rng.normal() + 3), float(rng.normal() + 3), 1) for i in range(30)]
    df = spark.createDataFrame(rows, "k long, x double, y double, t int")
    out = smote(df, ["x", "y"], "t", "k", k=5, seed=42)
    sizes = {r["t"]: r["count"] for r in out.groupBy("t").count().collect()}
    assert sizes == {0: 120, 1: 120}
    again = smote(df.repartition(3), ["x", "y"], "t", "k", k=5, seed=42)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    pts = np.array([(x, y) for _, x, y, t in rows if t == 1])
    real = {(x, y) for x, y in pts}
    for r in out.where("t = 1").collect():
        p = np.array([r.x, r.y])
        if (r.x, r.y) in real:
            continue
        # Some real row and one of its five nearest same-class rows bracket p.
        ok = False
        for i, base in enumerate(pts):
            d = np.sqrt(((pts - base) ** 2).sum(1))
            d[i] = np.inf
            for j in np.argsort(d, kind="stable")[:5]:
                seg = pts[j] - base
                u = np.dot(p - base, seg) / np.dot(seg, seg)
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(base + u * seg, p, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok


@pytest.mark.parametrize("leaf, queries", [(2_000, 20_000), (20, 7)])
def test_ten_features_equal_a_full_search(spark, monkeypatch, leaf, queries):
    monkeypatch.setattr(neighbors, "LEAF_ROWS", leaf)
    monkeypatch.setattr(neighbors, "LEAF_QUERIES", queries)
    rng = np.random.default_rng(11)
    points = np.round(rng.normal(size=(900, 10)) * [1, 1, 5, 1, 1, 1, 0, 1, 30, 1])
    points[:100] = points[0]  # one vector that many rows share
    rows = [(i % 870, p.tolist(), i % 3 if i < 890 else 9) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "id long, _f array<double>, c int")
    asked = df.where("id % 7 = 0").selectExpr("c", "_f as _q")
    cands = neighbors.reduce_candidates(df, "id", 4, by=["c"])
    got = {}
    for r in neighbors.nearest(asked, cands, 4, "id", by=["c"]).collect():
        got.setdefault((r.c, tuple(r["_q"])), []).append((r["_rank"], r["_d2"], r.id))
    want = {}
    for i, q, c in rows:
        if i % 7 == 0:
            near = sorted((sum((a - b) ** 2 for a, b in zip(q, f)), j) for j, f, d in rows if d == c)[:4]
            want[c, tuple(q)] = [(n, *x) for n, x in enumerate(near, 1)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_balanced_training_table(spark, sf0001):
    out = features.balanced_training_table(spark, sf0001).toPandas()
    rows = read_table(spark, sf0001, "passengers").where("fare is not null and not isnan(fare) and embarked is not null").toPandas()
    x = np.column_stack([rows[["pclass", "sib_sp", "parch", "fare"]], *[rows[c] == v for c in ("sex", "embarked") for v in sorted(rows[c].unique())]]).astype(float)
    known = rows[rows.age.notna()].sort_values(["passenger_id", "age"])
    age = rows.age.copy()
    for i in np.flatnonzero(rows.age.isna()):
        far = ((x[known.index] - x[i]) ** 2).sum(axis=1)
        age[i] = round(known.age.to_numpy()[np.argsort(far, kind="stable")[:3]].mean())
    real = out[~out.synthetic]
    want = sorted(zip(rows.passenger_id, map(tuple, np.column_stack([x, age])), rows.survived))
    assert sorted(zip(real.passenger_id, map(tuple, real.features), real.survived)) == want
    assert out.groupby("survived").size().nunique() == 1 and out[out.synthetic].passenger_id.isna().all()


def test_leaves_stay_small_when_rows_share_values():
    # Most rows have the smallest value of every feature, as counts and 0/1 features do.
    rng = np.random.default_rng(2)
    rows = np.column_stack([rng.exponential(1, 40_000), rng.poisson(0.3, (40_000, 3)) * 8, rng.random((40_000, 6)) < 0.1]).astype(float)
    tree = neighbors.LeafTree(rows[::20], 9)
    assert np.bincount(tree.leaf(rows)).max() < 2_000
