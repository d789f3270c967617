"""Versions, steps, shared values, drift and removal on small made-up rows, and groups that
lie in several ranges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tabloom.core import read_table, work_dir
from tabloom.operators.activity import next_steps
from tabloom.operators.likeness import column_drift, merge_keys
from tabloom.operators.removal import delete_projects
from tabloom.operators.running import in_ranges, running, with_next
from tabloom.operators.versions import data_versions, version_diff
from tabloom.plans import upkeep


@pytest.fixture(scope="module")
def groups(spark):
    """One group with most of the rows, a small one and one without a name; times repeat."""
    pick = random.Random(5)
    rows = [(pick.choice(["hot"] * 8 + ["few", None]), pick.choice([*range(150), None]), pick.randint(0, 9)) for _ in range(800)]
    return rows, spark.createDataFrame(rows, "name string, at int, n int").repartition(5)


def test_running_sums_cross_ranges(groups):
    rows, df = groups
    assert in_ranges(df, ["name", "at"]).where("name = 'hot'").select("_range").distinct().count() > 3
    got = running(df, ["name"], ["at"], {"total": F.col("n")}, {"most": F.struct("n", "at")}).collect()

    def before(r):
        return [(n, at) for name, at, n in rows if name == r.name and (at is None or (r.at is not None and at <= r.at))]

    assert len(got) == len(rows)
    for r in got:
        held = before(r)
        assert r.total == sum(n for n, _ in held)
        assert tuple(r.most) == max(held, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def test_next_rows_cross_ranges(groups):
    rows, df = groups
    got = with_next(df, ["name"], ["at", "n"]).collect()
    for name in ("hot", "few", None):
        order = sorted(((-1 if at is None else at, n) for g, at, n in rows if g == name))
        pairs = [((-1 if r.at is None else r.at, r.n), r.next and (-1 if r.next.at is None else r.next.at, r.next.n)) for r in got if r.name == name]
        assert sorted(pairs, key=str) == sorted(zip(order, [*order[1:], None]), key=str)


def day(n):
    return dt.datetime(2024, 1, n)


def test_actions_find_their_version(spark):
    actions = spark.createDataFrame(
        [(1, 2, "a", day(1)), (1, 2, "a", day(3)), (1, 2, "a", day(3)), (1, 3, None, day(9)), (8, 2, "a", day(9)), (None, 2, "a", day(9)), (1, 2, "late", None)],
        "project_id long, module_id int, action_name string, current_datetime timestamp_ntz",
    )
    files = spark.createDataFrame([(10, 1), (11, 1), (12, None)], "file_id long, project_id long")
    changes = spark.createDataFrame(
        [(5, 10, day(3), "UPDATE"), (5, 10, day(3), "UPDATE"), (6, 11, day(3), None), (4, 10, day(2), "INSERT"), (7, 99, day(1), "INSERT"), (8, 12, day(1), "INSERT"), (9, 10, None, "INSERT")],
        "change_id long, file_id long, change_date timestamp_ntz, change_type string",
    )
    got = data_versions(actions, files, changes).select("project_id", "action_name", "action_time", "data_version", "change_id", "file_id").collect()
    want = [
        (1, "a", day(1), 0, None, None), (1, "a", day(3), 3, 6, 11), (1, "a", day(3), 3, 6, 11), (1, None, day(9), 3, 6, 11),
        (8, "a", day(9), 0, None, None), (None, "a", day(9), 0, None, None), (1, "late", None, 0, None, None),
    ]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_versions_differ_by_record(spark):
    nan = float("nan")
    old = spark.createDataFrame(
        [(1, "a", 1.0), (1, "b", 2.0), (2, None, nan), (3, "x", 0.0), (3, "x", 0.0), (4, "gone", 1.0), (None, "", 1.0), (6, None, 1.0)], "id long, `the text` string, n double"
    )
    new = spark.createDataFrame(
        [(1, "b", 2.0), (1, "a", 1.0), (2, None, nan), (3, "x", -0.0), (5, "fresh", 1.0), (None, None, 1.0), (6, None, None)], old.schema
    )
    got = {r.id: tuple(r)[1:] for r in version_diff(old, new, "id").collect()}
    assert got == {
        3: ("changed", 2, 1, []), 4: ("removed", 1, 0, []), 5: ("added", 0, 1, []), None: ("changed", 1, 1, ["the text"]), 6: ("changed", 1, 1, ["n"]),
    }
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {r.id: (turned[r.change], r.new_rows, r.old_rows, r.changed_columns) for r in version_diff(new, old, "id").collect()} == got
    assert version_diff(old, old, "id").count() == 0


def test_steps_follow_each_other(spark):
    rows = [(1, 1, "a", None, day(1)), (1, 1, "a", None, day(1)), (1, 1, "b", "x", day(2)), (1, 1, "b", "y", day(2)), (2, 1, "a", None, day(5)), (2, 1, "b", None, day(5)), (3, 1, "a", None, day(1))]
    got = next_steps(spark.createDataFrame(rows, "project_id long, module_id int, action_name string, input string, current_datetime timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1, "b", 2, 2, 1.0), (1, "b", 1, "b", 1, 1, 1.0)]


def test_merge_keys(spark):
    long_text = "ä" * 4000
    a = spark.createDataFrame([(1, "x", 1.0), (2, long_text, 2.0), (2, "", None), (None, None, None)], "id int, label string, n double")
    b = spark.createDataFrame([(2, "X", "2"), (3, long_text, "1"), (4, "", None)], "id long, tag string, digits string")
    want = [("a", "id", "b", "id", 2, 1, 0.5, True), ("a", "label", "b", "tag", 3, 2, 2 / 3, True), ("b", "id", "a", "id", 3, 1, 1 / 3, False), ("b", "tag", "a", "label", 3, 2, 2 / 3, True)]
    assert sorted(map(tuple, merge_keys({"a": a, "b": b}).collect())) == want
    twice = {tuple(r)[:7] for r in merge_keys({"a": a.union(a), "b": b}).collect()}
    assert twice == {w[:7] for w in want}


def test_drift(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, 0.0, "a", None), (2, nan, "a", None), (3, 1.0, "b", None), (4, None, None, None)], "whole long, real double, text string, none string")
    new = spark.createDataFrame([(3, -0.0, "c", None), (9, 0.0, "a", "v")], old.schema)
    columns = ["whole", "real", "text", "none"]
    got = {r.column_name: tuple(r)[1:] for r in column_drift(old, new, columns).collect()}
    assert got["whole"] == (0.0, 0.0, 0.5, 0.5) and got["real"] == (0.5, 0.0, 0.0, 0.5)
    assert got["text"] == pytest.approx((0.25, 0.0, 0.5, 0.5)) and got["none"] == (1.0, 0.5, 1.0, None)
    nothing = column_drift(old.limit(0), new.limit(0), columns).collect()
    assert len(nothing) == 4 and all(tuple(r)[1:] == (None,) * 4 for r in nothing)
    assert {r.drift for r in column_drift(new, new, columns).collect()} == {0.0}


def test_deleting_an_account_keeps_all_else(spark, odd):
    names = ["projects", "dataset_files", "file_changes", "project_reports", "project_actions"]
    tables = {t: read_table(spark, odd, t) for t in names}
    path = work_dir(spark, "left")
    receipt = delete_projects(tables, 77, path)
    left = {t: read_table(spark, path, t) for t in names}
    gone = {t: tables[t].count() - left[t].count() for t in names}
    assert all(left[t].exceptAll(tables[t]).count() == 0 for t in names)
    totals = receipt.agg(*[F.sum(c).alias(c) for c in ("files", "changes", "actions", "milestones")]).first()
    assert receipt.count() > 0 and list(totals) == [gone[t] for t in names[1:]]
    assert delete_projects(left, 77, work_dir(spark, "again")).count() == 0


@pytest.mark.parametrize("job", ["action_data_lineage", "next_step_report", "merge_key_discovery", "upload_drift_check"])
def test_jobs_run_on_odd_rows(spark, odd, job):
    assert getattr(upkeep, job)(spark, odd).count() > 0
