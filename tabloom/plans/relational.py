"""Joins, stacking, aggregation, reshaping, sampling and splitting over the
platform's tables and the uploaded dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.core import read_table, work_dir
from tabloom.operators import aggregates, joins, ordering, sampling, setops


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def merge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects joined to their files on project id (NULL ids match each other)."""
    return joins.merge(_t(spark, data_dir, "projects"), _t(spark, data_dir, "dataset_files"), "project_id", "project_id")


def merge_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with the details of their file."""
    return joins.merge_join_inner(_t(spark, data_dir, "dataset_files"), _t(spark, data_dir, "file_changes"), "file_id", "file_id")


def merge_join_half_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change row, with its file's details where the file is known."""
    return joins.merge_join_half_outer(
        _t(spark, data_dir, "dataset_files"), _t(spark, data_dir, "file_changes"), "file_id", "file_id"
    )


def merge_join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and files side by side, unmatched rows of both kept."""
    return joins.merge_join_full_outer(
        _t(spark, data_dir, "dataset_files"), _t(spark, data_dir, "file_changes"), "file_id", "file_id"
    )


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milestones of registered projects."""
    return joins.semi_join(_t(spark, data_dir, "projects"), _t(spark, data_dir, "project_actions"), "project_id", "project_id")


def join_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th project (by id) beside the i-th file (by id)."""
    return joins.join_by_position(
        _t(spark, data_dir, "projects"), _t(spark, data_dir, "dataset_files"), ["project_id"], ["file_id"]
    )


def concat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action log and milestones stacked by column name."""
    return setops.concat(_t(spark, data_dir, "project_reports"), _t(spark, data_dir, "project_actions"))


def aggregate_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare statistics per passenger class, first and last by passenger id."""
    return aggregates.aggregate(
        _t(spark, data_dir, "passengers"),
        "fare",
        ["sum", "min", "avg", "max", "count", "count_distinct", "first", "last"],
        by=["pclass"],
        order_by="passenger_id",
    ).select("pclass", "fare_sum", "fare_min", "fare_avg", "fare_max", "fare_count", "fare_distinct", "fare_first", "fare_last")


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fare by class (rows) and survival (columns)."""
    return aggregates.pivot(_t(spark, data_dir, "passengers"), "pclass", "survived", "fare", "sum")


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-named columns of the uploaded dataset melted to (field, value) text."""
    return aggregates.unpivot(_t(spark, data_dir, "passengers"), "field", "value", "string")


def distribute_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file registry cut in two contiguous halves by file id, each written as its
    own output."""
    parts = ordering.distribute(_t(spark, data_dir, "dataset_files"), ["file_id"], 2)
    path = work_dir(spark, "distribute_halves")
    parts.write.partitionBy("part").parquet(path)
    return spark.read.schema("file_id long, part int").parquet(path).select("file_id", "part")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 100 projects."""
    return sampling.sample_rows(_t(spark, data_dir, "projects"), 100, "project_id", 42)


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 5% sample of the file registry."""
    return sampling.sample_fraction(_t(spark, data_dir, "dataset_files"), 0.05, "file_id", 42)



# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names).

_FILE_SOURCE = "f.project_id, f.file_number, f.file_name, f.file_format, f.size_bytes, f.uploaded_at"

MERGE_TABLES_SQL = """
SELECT p.project_id, p.user_id, p.project_type, p.project_name, p.description, p.file_name AS file_name_x,
  p.target_column, p.upload_date, p.last_modified, f.file_id, f.file_number, f.file_name AS file_name_y,
  f.file_format, f.size_bytes, f.uploaded_at
FROM projects p JOIN dataset_files f ON p.project_id IS NOT DISTINCT FROM f.project_id"""
MERGE_JOIN_INNER_SQL = f"SELECT c.*, {_FILE_SOURCE} FROM file_changes c JOIN dataset_files f ON c.file_id = f.file_id"
MERGE_JOIN_HALF_OUTER_SQL = f"SELECT c.*, {_FILE_SOURCE} FROM file_changes c LEFT JOIN dataset_files f ON c.file_id = f.file_id"
MERGE_JOIN_FULL_OUTER_SQL = f"""
SELECT c.change_id, c.change_type, coalesce(c.file_id, f.file_id) AS file_id, c.change_date, {_FILE_SOURCE}
FROM file_changes c FULL JOIN dataset_files f ON c.file_id = f.file_id"""
SEMI_JOIN_SQL = "SELECT * FROM project_actions WHERE project_id IN (SELECT project_id FROM projects)"
JOIN_BY_POSITION_SQL = """
SELECT p.project_id, p.user_id, p.project_type, p.project_name, p.description, p.file_name, p.target_column,
  p.upload_date, p.last_modified, f.file_id, f.project_id AS project_id_, f.file_number, f.file_name AS file_name_,
  f.file_format, f.size_bytes, f.uploaded_at
FROM (SELECT *, row_number() OVER (ORDER BY project_id) AS pos FROM projects) p
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY file_id) AS pos FROM dataset_files) f ON p.pos = f.pos"""
CONCAT_TABLES_SQL = """
SELECT project_id, module_id, module_name, action_name, input, current_datetime, CAST(NULL AS INTEGER) AS project_action_id
FROM project_reports
UNION ALL
SELECT project_id, NULL, NULL, NULL, input, current_datetime, project_action_id FROM project_actions"""
_FARE = "(CASE WHEN isnan(fare) THEN NULL ELSE fare END)"
AGGREGATE_COLUMN_SQL = f"""
SELECT pclass, sum({_FARE}) AS fare_sum, min({_FARE}) AS fare_min, avg({_FARE}) AS fare_avg, max({_FARE}) AS fare_max,
  CAST(count({_FARE}) AS BIGINT) AS fare_count, CAST(count(DISTINCT {_FARE}) AS BIGINT) AS fare_distinct,
  first({_FARE} ORDER BY passenger_id, {_FARE}) FILTER (WHERE {_FARE} IS NOT NULL) AS fare_first,
  last({_FARE} ORDER BY passenger_id, {_FARE}) FILTER (WHERE {_FARE} IS NOT NULL) AS fare_last
FROM passengers GROUP BY pclass"""
PIVOT_TABLE_SQL = f"""
SELECT pclass,
  CASE WHEN count(*) FILTER (WHERE survived = 0) > 0 THEN sum(coalesce({_FARE}, 0)) FILTER (WHERE survived = 0) END AS "0",
  CASE WHEN count(*) FILTER (WHERE survived = 1) > 0 THEN sum(coalesce({_FARE}, 0)) FILTER (WHERE survived = 1) END AS "1"
FROM passengers WHERE pclass IS NOT NULL AND survived IS NOT NULL GROUP BY pclass"""
DISTRIBUTE_HALVES_SQL = """
SELECT file_id, CASE WHEN pos <= n // 2 THEN 1 ELSE 2 END AS part
FROM (SELECT file_id, row_number() OVER (ORDER BY file_id) AS pos, count(*) OVER () AS n FROM dataset_files)"""
