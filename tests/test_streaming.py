"""Streaming jobs resume from their checkpoint: files that arrive between runs are
processed once, nothing is repeated, and late or repeated rows are handled."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tabloom.streaming import jobs

SCHEMA = "project_id long, module_id int, module_name string, action_name string, input string, current_datetime timestamp_ntz"


def _t(h, m=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)


# Made-up action-log rows: a double insert, a late row, NULLs and case variants.
WAVE1 = [
    (1, 2, "EDA", "Show Dataset", None, _t(0, 5)),
    (1, 2, "EDA", "Show Dataset", None, _t(0, 5)),
    (1, 3, "eda", "Scaling", "", _t(1, 10)),
    (2, 4, "FE", "PCA", "2", _t(5)),
]
WAVE2 = [
    (2, 4, "FE", "PCA", "2", _t(5)),
    (3, 2, " EDA", "Correlation", "['age', 'région']", _t(3, 30)),
    (3, 1, "INIT", "Upload", None, _t(6)),
]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, src):
    return jobs.read_stream(spark, f"{src}/*", SCHEMA, "parquet")


def test_dedupe_stream_resumes(spark):
    base = tempfile.mkdtemp()
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    _write(spark, WAVE1, src, "w1")
    jobs.dedupe_stream(_stream(spark, src), "current_datetime", "73 hours", out, ck)
    _write(spark, WAVE2, src, "w2")
    jobs.dedupe_stream(_stream(spark, src), "current_datetime", "73 hours", out, ck)
    got = spark.read.schema(SCHEMA).parquet(out)
    want = spark.createDataFrame(WAVE1 + WAVE2, SCHEMA).distinct()
    assert got.count() == want.count() == 5
    assert got.exceptAll(want).count() == 0


def test_hourly_activity_resumes(spark):
    base = tempfile.mkdtemp()
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    _write(spark, WAVE1, src, "w1")
    jobs.module_activity_stream(_stream(spark, src), out, ck)
    _write(spark, WAVE2, src, "w2")
    jobs.module_activity_stream(_stream(spark, src), out, ck)
    got = {(r.window_start, r.module_id): r.actions for r in jobs.module_activity_table(spark, out).collect()}
    batch = spark.createDataFrame(WAVE1 + WAVE2, SCHEMA).groupBy(
        F.date_trunc("hour", "current_datetime").alias("w"), "module_id"
    ).count()
    want = {(r.w, r.module_id): r["count"] for r in batch.collect()}
    assert got == want


def test_cdc_split_stream_routes_every_row_once(spark):
    base = tempfile.mkdtemp()
    schema = "change_id long, change_type string, file_id long, change_date timestamp_ntz"
    rows = [(1, "INSERT", 7, _t(0)), (1, "INSERT", 7, _t(0)), (2, " DELETE", 7, _t(1)), (3, None, 8, _t(2)), (4, "insert", 9, _t(3))]
    spark.createDataFrame(rows[:3], schema).write.parquet(f"{base}/src/a")
    jobs.cdc_split_stream(jobs.read_stream(spark, f"{base}/src/*", schema), f"{base}/out", f"{base}/ck")
    spark.createDataFrame(rows[3:], schema).write.parquet(f"{base}/src/b")
    jobs.cdc_split_stream(jobs.read_stream(spark, f"{base}/src/*", schema), f"{base}/out", f"{base}/ck")
    back = spark.read.schema(schema + ", route string").parquet(f"{base}/out")
    got = sorted(((r.route and r.route[1:], r.change_id) for r in back.collect()), key=lambda x: (str(x[0]), x[1]))
    assert got == sorted([("INSERT", 1), ("INSERT", 1), (" DELETE", 2), (None, 3), ("insert", 4)], key=lambda x: (str(x[0]), x[1]))


def test_very_late_actions_count(spark, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    base = tempfile.mkdtemp()
    # Each wave is a run of its own: a row 300 hours late, and one that comes after a sum was stored.
    waves = [[(1, 2, "EDA", "a", None, _t(300))], [(1, 2, "EDA", "a", None, _t(0, 5))], [(1, 2, "EDA", "a", None, _t(0, 7))], [(1, 2, "EDA", "b", None, _t(300, 59))]]
    for i, rows in enumerate(waves):
        _write(spark, rows, f"{base}/src", f"w{i}")
        jobs.module_activity_stream(_stream(spark, f"{base}/src"), f"{base}/out", f"{base}/ck")
        got = {(r.window_start, r.module_id): r.actions for r in jobs.module_activity_table(spark, f"{base}/out").collect()}
        assert sum(got.values()) == i + 1
    assert got == {(_t(0), 2): 2, (_t(300), 2): 2}


def test_activity_hours_in_a_zone_with_clock_changes(spark):
    base = tempfile.mkdtemp()
    spring = dt.datetime(2024, 3, 31, 2, 30)  # an hour that the zone's clocks leave out
    _write(spark, [(1, 2, "EDA", "a", None, spring)], f"{base}/src", "w")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        jobs.module_activity_stream(_stream(spark, f"{base}/src"), f"{base}/out", f"{base}/ck")
        assert jobs.module_activity_table(spark, f"{base}/out").first().window_start == spring.replace(minute=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_registry_counts_late_changes_once(spark):
    base = tempfile.mkdtemp()
    files = spark.createDataFrame([(7, 1, "a.csv"), (8, 1, "b.csv")], "file_id long, project_id long, file_name string")
    schema = "change_id long, change_type string, file_id long, change_date timestamp_ntz"
    waves = [[(5, "INSERT", 7, _t(300)), (5, "INSERT", 7, _t(300))], [(2, " update", 7, _t(0)), (5, "INSERT", 7, _t(300)), (9, "DELETE", 99, _t(1))], [(2, " update", 7, _t(0)), (3, None, 7, _t(400))]]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/src/w{i}")
        jobs.file_registry_stream(files, jobs.read_stream(spark, f"{base}/src/*", schema), f"{base}/out", f"{base}/ck")
    got = {r.file_id: (r.last_change_type, r.last_change_date, r.change_count) for r in jobs.file_registry_table(files, f"{base}/out").collect()}
    assert got == {7: ("INSERT", _t(300), 2), 8: (None, None, 0)}
