"""Readers and writers round-trip odd rows exactly: NULL next to empty text,
surrounding spaces, quotes, separators and line breaks inside cells, accents,
NaN, and microsecond timestamps."""

import datetime as dt
import os
import tempfile

import pytest

from tabloom.sources import files

SCHEMA = "id long, s string, f double, t timestamp_ntz"
# Made-up rows covering the awkward cases.
ROWS = [
    (1, None, 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, "", None, None),
    (3, "  padded  ", float("nan"), dt.datetime(2022, 1, 1)),
    (4, 'say "hi", then\ttab', -0.25, dt.datetime(2023, 6, 1, 0, 0, 0, 1)),
    (5, "line one\nline two", 1e-7, dt.datetime(2025, 1, 1, 23, 59, 59, 999999)),
    (6, "Émile Zoë ß", 12345678.125, dt.datetime(2024, 2, 29, 12, 0)),
]


def _expected():
    out = []
    for r in ROWS:
        f = None if r[2] is not None and r[2] != r[2] else r[2]
        out.append((r[0], r[1], f, r[3]))
    return sorted(out, key=lambda r: r[0])


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("fmt", ["csv", "tsv", "json"])
def test_round_trip(spark, table, fmt):
    path = os.path.join(tempfile.mkdtemp(), f"out.{fmt}")
    files.write_format(table.repartition(2), path, fmt)
    files.write_format(table, path, fmt, mode="overwrite")
    assert _sorted(files.read_back(spark, path, fmt, SCHEMA)) == _expected()


def test_xml_round_trip(spark, table):
    path = tempfile.mkdtemp() + "/x"
    files.write_xml(table, path)
    assert _sorted(files.read_xml(spark, path, SCHEMA)) == _expected()


def test_missing_tokens_and_header_check(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/a.csv", "w") as fh:
        fh.write('id,s,f,t\n1,NA,N/A,\n2," x ",NaN,2024-01-01 00:00:00.000001\n3,null,2.5,NULL\n')
    got = _sorted(files.read_csv(spark, f"{d}/a.csv", SCHEMA))
    assert got == [(1, None, None, None), (2, " x ", None, dt.datetime(2024, 1, 1, 0, 0, 0, 1)), (3, None, 2.5, None)]
    with open(f"{d}/b.csv", "w") as fh:
        fh.write("id,wrong,f,t\n1,a,1.0,\n")
    with pytest.raises(Exception):
        files.read_csv(spark, f"{d}/b.csv", SCHEMA).collect()


def test_column_oriented_json(spark):
    d = tempfile.mkdtemp()
    # Two made-up documents; row "b" of the first lacks a value for f.
    with open(f"{d}/one.json", "w") as fh:
        fh.write('{"id": {"a": 1, "b": 2}, "s": {"a": "x", "b": null}, "f": {"a": 0.5}, "t": {"a": "2024-01-01T00:00:00.000001"}}')
    with open(f"{d}/two.json", "w") as fh:
        fh.write('{"id": {"a": 3}, "s": {"a": " é "}, "f": {"a": 2}, "t": {}}')
    got = _sorted(files.read_json(spark, d, SCHEMA, orient="columns"))
    assert got == [(1, "x", 0.5, dt.datetime(2024, 1, 1, 0, 0, 0, 1)), (2, None, None, None), (3, " é ", 2.0, None)]


def test_format_by_extension():
    assert files.format_of("s3a://bucket/x/data.CSV") == "csv"
    assert files.format_of("/a/b.tsv/") == "tsv"
    with pytest.raises(ValueError):
        files.format_of("/a/b.parquetx")


def test_object_name():
    assert files.object_name("projects", "CSV", 1700000000123) == "projects_1700000000123.csv"


def test_json_array_of_records(spark):
    d = tempfile.mkdtemp()
    # A made-up upload: one pretty-printed array of records.
    with open(f"{d}/a.json", "w") as fh:
        fh.write('[\n  {"id": 1, "s": "x", "f": 1.5},\n  {"id": 2, "t": "2024-01-01T00:00:00.000001"}\n]\n')
    got = _sorted(files.read_json(spark, d, SCHEMA, orient="array"))
    assert got == [(1, "x", 1.5, None), (2, None, None, dt.datetime(2024, 1, 1, 0, 0, 0, 1))]


def test_pivot_mean_drops_empty_rows_and_columns(spark):
    from tabloom.operators.aggregates import pivot

    df = spark.createDataFrame(
        [(1, "a", 1.0), (1, "a", 3.0), (2, "a", None), (2, "b", None), (None, "a", 5.0)],
        "i int, h string, v double",
    )
    out = pivot(df, "i", "h", "v", "mean")
    assert out.columns == ["i", "a"]
    assert [tuple(r) for r in out.collect()] == [(1, 2.0)]
    total = pivot(df, "i", "h", "v", "sum")
    assert sorted(tuple(r) for r in total.collect()) == [(1, 4.0, None), (2, 0.0, 0.0)]
