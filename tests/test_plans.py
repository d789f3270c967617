"""Plan checks over every ready-made job: Python runs only as Arrow-batched pandas
code (never row-at-a-time UDFs), and the jobs that read one table prune its
columns in the Parquet scan."""

import inspect

import pytest

from tabloom.plans import activity, cleaning, eda, exports, features, relational, streams

JOBS = [
    (mod.__name__.rsplit(".", 1)[-1], name, fn)
    for mod in (eda, cleaning, relational, features, activity, exports, streams)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name not in ("passengers", "table_stream")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_no_row_at_a_time_python(spark, sf0001, mod, name, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "job,table,columns",
    [
        (eda.select_numeric_columns, "passengers", 7),
        (cleaning.filter_range, "passengers", 2),
        (activity.project_action_history, "project_actions", 3),
        (cleaning.change_case, "projects", 2),
    ],
    ids=lambda x: getattr(x, "__name__", str(x)),
)
def test_scans_read_only_needed_columns(spark, sf0001, job, table, columns):
    plan = _plan(job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
        assert schema.count(":") == columns
