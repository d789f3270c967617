"""Rule checks, found types, saved components and large pair counts on small made-up rows."""

from __future__ import annotations

import numpy as np

from tabloom.core import work_dir
from tabloom.operators import checks, features
from tabloom.operators.correlation import _cross_sign_sum
from tabloom.sources.files import read_by_extension


def test_rules_correct_once_and_flag_the_rest(spark):
    rules = spark.createDataFrame([("sex", "m", "male"), ("sex", "male", "male")], "column_name string, found string, approved string")
    df = spark.createDataFrame([(1, " M "), (2, "male"), (3, "x"), (4, None), (4, None)], "id int, sex string")
    out = checks.correct_by_rules(df, rules)
    want = [(1, "male", "corrected"), (2, "male", "correct"), (3, "x", "invalid"), (4, None, "correct"), (4, None, "correct")]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)
    again = checks.correct_by_rules(out.drop("status"), rules)
    assert sorted(r.sex or "" for r in again.collect()) == sorted(r.sex or "" for r in out.collect())


def test_appending_the_same_rows_changes_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "id int, text string")
    path = work_dir(spark, "appended")
    for _ in range(2):
        checks.append_new(df, path)
    checks.append_new(spark.createDataFrame([(3, None)], df.schema), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_entries_leave_the_quarantine_once_known(spark):
    log = spark.createDataFrame(
        [(1, 1, "init", "a"), (2, 1, "init", "b"), (1, 9, "odd", "c"), (1, 9, "odd", "c"), (3, 1, "INIT", None)],
        "project_id long, module_id int, module_name string, action_name string",
    )
    projects = spark.createDataFrame([(1,)], "project_id long")
    modules = spark.createDataFrame([(1, "INIT")], "module_id int, module_name string")
    path = work_dir(spark, "log")
    first = {(1, 1, "INIT", "a", "loaded"), (2, 1, "INIT", "b", "unknown project"), (1, 9, "odd", "c", "unknown module"), (3, 1, "INIT", None, "unknown project")}
    for _ in range(2):
        assert sorted(map(tuple, checks.load_log(log, projects, modules, path).collect()), key=str) == sorted(first, key=str)
    # Later both a project and a module are known, and the log brings one new row.
    projects, modules = projects.union(spark.range(2, 3)), modules.union(spark.createDataFrame([(9, "NEW")], modules.schema))
    more = spark.createDataFrame([(1, 1, "init", "d")], log.schema)
    want = {(1, 1, "INIT", "a", "loaded"), (2, 1, "INIT", "b", "loaded"), (1, 9, "NEW", "c", "loaded"), (3, 1, "INIT", None, "unknown project"), (1, 1, "INIT", "d", "loaded")}
    assert sorted(map(tuple, checks.load_log(more, projects, modules, path).collect()), key=str) == sorted(want, key=str)
    assert spark.read.parquet(f"{path}/trusted").count() == 4


def test_one_cell_decides_the_type(spark):
    rows = [("1", "1", "TRUE", "x", "9223372036854775808", None), ("-2", "2.5e1", "false", "1", "3", "NA"), ("NaN", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    path = f"{work_dir(spark, 'untyped')}.csv"
    df.repartition(3).write.option("header", True).csv(path)
    got = read_by_extension(spark, path)
    assert [t for _, t in got.dtypes] == ["bigint", "double", "boolean", "string", "double", "bigint"]
    assert sorted(got.select("a").collect(), key=str) == [(-2,), (1,), (None,)]


def test_saved_components_equal_numpy(spark):
    x = np.random.default_rng(3).normal(size=(200, 3)) @ np.array([[3, 1, 0], [0, 1, 0.5], [0, 0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x] + [(None, 1.0, 1.0)], "a double, b double, c double")
    out, params = features.pca(df, ["a", "b", "c"], 2)
    turn = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :2]
    turn *= np.sign(turn[np.abs(turn).argmax(0), [0, 1]])
    want = (x - x.mean(0)) @ turn
    assert np.allclose(np.sort(np.array(out.collect()), 0), np.sort(want, 0))
    again = features.apply_pca(df, params).select("Col_1", "Col_2").collect()
    assert [tuple(r) for r in again].count((None, None)) == 1 and len(again) == 201


def test_more_pairs_than_64_bits_hold():
    n = 4_000_000_000
    assert _cross_sign_sum(np.array([[n, 0], [0, n]])) == n * n
