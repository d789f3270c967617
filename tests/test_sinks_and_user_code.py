"""Multicast, provenance, workbook input, connector options and user code, on
small rows the tests build."""

import io
import os
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.operators import custom
from tabloom.operators.profile import audit
from tabloom.sources import databases, files
from tabloom.sources.multicast import multicast

SCHEMA = "id long, name string, size long"
# Made-up file records, with a repeated row, spaces and a NULL size.
ROWS = [(1, "a.csv", 10), (2, " b ", None), (2, " b ", None), (3, "Ünïcode", 0)]


def test_multicast_writes_every_sink(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    base = tempfile.mkdtemp()
    multicast(df, [lambda d: files.write_csv(d, f"{base}/csv"), lambda d: files.write_json(d, f"{base}/json")])
    for fmt in ("csv", "json"):
        back = files.read_back(spark, f"{base}/{fmt}", fmt, SCHEMA)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_audit_lists_each_file_and_field(spark):
    path = tempfile.mkdtemp() + "/t"
    spark.createDataFrame(ROWS, SCHEMA).repartition(2).write.parquet(path)
    out = audit(spark.read.parquet(path)).toPandas()
    files_seen = out.file_path.nunique()
    assert files_seen >= 1 and len(out) == 3 * files_seen
    assert out.drop_duplicates("field_position").sort_values("field_position").field_name.tolist() == ["id", "name", "size"]
    assert set(out.field_type) == {"bigint", "string"}


def _xlsx(rows):
    def cell(r, c, v):
        ref = f"{chr(65 + c)}{r}"
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    def sheet(data):
        body = "".join(
            f'<row r="{i}">' + "".join(cell(i, c, v) for c, v in enumerate(row)) + "</row>" for i, row in enumerate(data, 1)
        )
        return f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="s" sheetId="1" r:id="rId1"/><sheet name="x" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet(rows))
        z.writestr("xl/worksheets/sheet2.xml", sheet([["other"], ["data"]]))
    return buf.getvalue()


def test_jdbc_options():
    opts = databases.jdbc_table_options("jdbc:x://h/db", "t", "id", 0, 100, 4)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "4"
    with pytest.raises(ValueError):
        databases.jdbc_table_options("jdbc:x://h/db", "t", "id")
    assert databases.mongodb_options("mongodb://h", "d", "c") == {
        "connection.uri": "mongodb://h", "database": "d", "collection": "c"
    }


def test_user_code_batches_and_groups(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    doubled = custom.map_batches(df, lambda p: p.assign(size=p["size"] * 2), SCHEMA)
    assert sorted(r.size for r in doubled.collect() if r.size is not None) == [0, 20]
    per_group = custom.map_batches(
        df, lambda p: pd.DataFrame({"id": [p["id"].iloc[0]], "n": [len(p)]}), "id long, n long", by=["id"]
    )
    assert sorted(map(tuple, per_group.collect())) == [(1, 1), (2, 2), (3, 1)]
    with pytest.raises(TypeError):
        custom.apply_function(df, lambda d: 5)
    assert custom.apply_function(df, lambda d: d.where(F.col("id") > 1)).count() == 3
