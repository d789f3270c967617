"""File readers and writers: CSV, TSV, JSON (records or column-oriented), XML, and
the choice of reader by file extension.

Text formats are read as strings first and typed afterwards, so one rule covers
all of them: the usual missing-value tokens become NULL, everything else keeps its
exact text, and a value that does not fit the schema fails the job instead of
silently turning into NULL. Timestamps are written and read with microseconds."""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import FLOAT_TYPES, qcol

# Cell texts that count as missing when reading delimited files (pandas' usual
# tokens).
NA_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_JSON = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FORMATS = {".csv": "csv", ".tsv": "tsv", ".json": "json", ".jsonl": "json", ".xml": "xml", ".xlsx": "xlsx"}


def _schema(schema: T.StructType | str) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _string_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def typed(df: DataFrame, schema: T.StructType, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Cast string columns to ``schema``; cells equal to a missing-value token become
    NULL. A cell that does not parse fails the job (ANSI casts). NaN in floating
    columns becomes NULL."""
    out = []
    for f in schema.fields:
        c = qcol(f.name)
        if na_tokens:
            c = F.when(c.isin(list(na_tokens)), F.lit(None)).otherwise(c)
        if isinstance(f.dataType, T.StringType):
            out.append(c.alias(f.name))
            continue
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.regexp_replace(c, "T", " ")
        value = c.cast(f.dataType)
        if isinstance(f.dataType, FLOAT_TYPES):
            value = F.when(F.isnan(value), F.lit(None).cast(f.dataType)).otherwise(value)
        out.append(value.alias(f.name))
    return df.select(*out)


def found_schema(raw: DataFrame, na_tokens: Sequence[str] = NA_TOKENS) -> T.StructType:
    """The types of a table of strings, from all its cells but the missing ones: bigint if
    each is a whole number in range, else double if each is a number, else boolean if each
    is true or false, else string. Dates and times stay text. A column without a value is
    bigint. One aggregate reads everything once."""
    rules = {
        "bigint": lambda c: c.rlike(r"^[+-]?[0-9]+$") & c.try_cast("bigint").isNotNull(),
        "double": lambda c: c.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"),
        "boolean": lambda c: F.lower(c).isin("true", "false"),
    }
    cells = [F.when(~qcol(c).isin(list(na_tokens)), qcol(c)) for c in raw.columns]
    fits = [F.coalesce(F.bool_and(F.when(c.isNotNull(), rule(c))), F.lit(True)).alias(f"{i} {t}") for i, c in enumerate(cells) for t, rule in rules.items()]
    found = raw.agg(*fits).first()
    kinds = [next((t for t in rules if found[f"{i} {t}"]), "string") for i in range(len(cells))]
    return T.StructType([T.StructField(c, T._parse_datatype_string(k)) for c, k in zip(raw.columns, kinds)])


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    sep: str = ",",
    na_tokens: Sequence[str] = NA_TOKENS,
    check_header: bool = True,
    multiline: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """A delimited text file (or folder) with a header row, typed by ``schema``, or without
    one by what the cells hold (:func:`found_schema`).

    Quotes are doubled inside quoted cells; leading and trailing spaces are kept. A
    header whose names differ from the schema is rejected. ``multiline`` allows
    line breaks inside quoted cells, at the cost of reading each file in one task."""
    schema = _schema(schema)
    reader = spark.read if schema is None else spark.read.schema(_string_schema(schema)).option("enforceSchema", not check_header)
    reader = (
        reader.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
    )
    if keep_empty:
        reader = reader.option("nullValue", "\u0000").option("emptyValue", "")
    raw = reader.csv(path)
    return typed(raw, found_schema(raw, na_tokens) if schema is None else schema, na_tokens)


def read_csv(spark: SparkSession, path, schema=None, **options) -> DataFrame:
    return read_delimited(spark, path, schema, sep=",", **options)


def read_tsv(spark: SparkSession, path, schema=None, **options) -> DataFrame:
    return read_delimited(spark, path, schema, sep="\t", **options)


def read_json_records(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str, array: bool = False
) -> DataFrame:
    """JSON Lines (one object per line), or with ``array`` files each holding one JSON
    array of records (parsed whole, one task per file), typed by ``schema``; absent
    keys and ``null`` give NULL."""
    schema = _schema(schema)
    raw = (
        spark.read.schema(_string_schema(schema))
        .option("mode", "FAILFAST")
        .option("multiLine", array)
        .json(path)
    )
    return typed(raw, schema, na_tokens=())


def read_json_columns(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Column-oriented JSON documents ``{column: {row label: value}}``, one per file,
    as rows: every row label of a document becomes one row, its values gathered
    from all columns. Each file is parsed whole by one task."""
    schema = _schema(schema)
    docs = spark.read.option("wholetext", True).text(path).select(
        F.input_file_name().alias("_file"),
        F.from_json("value", "map<string, map<string, string>>").alias("_doc"),
    )
    cells = docs.select("_file", F.explode("_doc").alias("_col", "_cells")).select(
        "_file", "_col", F.explode("_cells").alias("_label", "_value")
    )
    names = [f.name for f in schema.fields]
    wide = cells.groupBy("_file", "_label").pivot("_col", names).agg(F.first("_value"))
    for n in names:
        if n not in wide.columns:
            wide = wide.withColumn(n, F.lit(None).cast("string"))
    return typed(wide.select(*[qcol(n) for n in names]), schema, na_tokens=())


def read_json(spark: SparkSession, path, schema, orient: str = "records") -> DataFrame:
    """``records``: JSON Lines; ``array``: files holding an array of records;
    ``columns``: column-oriented documents."""
    if orient == "records":
        return read_json_records(spark, path, schema)
    if orient == "array":
        return read_json_records(spark, path, schema, array=True)
    if orient == "columns":
        return read_json_columns(spark, path, schema)
    raise ValueError("orient must be 'records', 'array' or 'columns'")


def read_xml(spark: SparkSession, path, schema: T.StructType | str, row_tag: str = "row") -> DataFrame:
    """One row per ``row_tag`` element; element text kept exactly, an absent element
    giving NULL."""
    schema = _schema(schema)
    raw = (
        spark.read.schema(_string_schema(schema))
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", False)
        .option("mode", "FAILFAST")
        .xml(path)
    )
    return typed(raw, schema, na_tokens=())


def format_of(path: str) -> str:
    """The reader for a path, from its extension (case-insensitive)."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext not in FORMATS:
        raise ValueError(f"unknown file extension {ext!r} in {path}")
    return FORMATS[ext]


def read_by_extension(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Read a file or folder with the reader its extension names."""
    fmt = format_of(path)
    if fmt == "csv":
        return read_csv(spark, path, schema, **options)
    if fmt == "tsv":
        return read_tsv(spark, path, schema, **options)
    if fmt == "json":
        return read_json(spark, path, schema, **options)
    if fmt == "xml":
        return read_xml(spark, path, schema, **options)
    from tabloom.sources.workbooks import read_workbooks

    return read_workbooks(spark, path, schema)


def read_sources(spark: SparkSession, sources: Sequence[tuple[str, str]], schema) -> DataFrame:
    """Several sources, each ``(path, format)``, stacked into one table."""
    from tabloom.operators.setops import concat_all

    readers = {"csv": read_csv, "tsv": read_tsv, "json": read_json, "xml": read_xml}
    tables = []
    for path, fmt in sources:
        if fmt == "parquet":
            tables.append(spark.read.schema(_schema(schema)).parquet(path))
        elif fmt == "xlsx":
            from tabloom.sources.workbooks import read_workbooks

            tables.append(read_workbooks(spark, path, schema))
        else:
            tables.append(readers[fmt](spark, path, schema))
    return concat_all(tables)


# ---------------------------------------------------------------------------
# Writers


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """A folder of delimited files with a header: quotes doubled, spaces kept, NULL as
    an empty unquoted cell, timestamps with microseconds."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_delimited(df, path, ",", mode)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_delimited(df, path, "\t", mode)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines: one object per row with every column present, NULL as ``null``."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", TIMESTAMP_JSON)
        .option("timestampFormat", TIMESTAMP_JSON)
        .json(path)
    )


def write_xml(df: DataFrame, path: str, row_tag: str = "row", root_tag: str = "data", mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .option("rowTag", row_tag)
        .option("rootTag", root_tag)
        .option("timestampNTZFormat", TIMESTAMP_JSON)
        .xml(path)
    )


WRITERS = {"csv": write_csv, "tsv": write_tsv, "json": write_json}


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    if fmt not in WRITERS:
        raise ValueError(f"format must be one of {sorted(WRITERS)}")
    WRITERS[fmt](df, path, mode)


def read_back(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_format` with the same conventions: NULL
    is an empty unquoted cell, an empty string stays empty."""
    if fmt == "json":
        return read_json_records(spark, path, schema)
    sep = "\t" if fmt == "tsv" else ","
    return read_delimited(spark, path, schema, sep=sep, na_tokens=(), multiline=True, keep_empty=True)


def object_name(name: str, fmt: str, at_ms: int | None = None) -> str:
    """``NAME_EPOCHMS.FORMAT`` for an export started at ``at_ms`` (now by default)."""
    at_ms = int(time.time() * 1000) if at_ms is None else at_ms
    return f"{name}_{at_ms}.{fmt.lower()}"


def write_object(df: DataFrame, bucket_uri: str, name: str, fmt: str, at_ms: int | None = None) -> str:
    """Export to an object-store bucket (``s3a://``, ``gs://``, ``abfss://`` or
    ``file://``) under ``NAME_EPOCHMS.FORMAT``; returns the object's URI."""
    uri = f"{bucket_uri.rstrip('/')}/{object_name(name, fmt, at_ms)}"
    write_format(df, uri, fmt.lower())
    return uri


def read_object(spark: SparkSession, uri: str, schema, **options) -> DataFrame:
    """A data file in a bucket, read straight from the store with the reader its
    extension names; an unknown extension is an error."""
    return read_by_extension(spark, uri, schema, **options)
