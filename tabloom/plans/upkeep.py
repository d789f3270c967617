"""Jobs that trace, hold together and clear the platform's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import read_table, work_dir
from tabloom.operators.activity import next_steps
from tabloom.operators.likeness import column_drift, merge_keys
from tabloom.operators.removal import delete_projects
from tabloom.operators.versions import data_versions

PLATFORM = ["modules", "projects", "dataset_files", "file_changes", "project_reports", "project_actions", "passengers"]
#: Rows boarded before this time are those that the saved preparation was fitted on.
TRAINED_BEFORE = "2024-01-01 00:00:00"
CLOSED_ACCOUNT = 77


def action_data_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged action with the version of its project's data that it ran on."""
    return data_versions(*[read_table(spark, data_dir, t) for t in ("project_reports", "dataset_files", "file_changes")])


def next_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which step users take after which, over all projects."""
    return next_steps(read_table(spark, data_dir, "project_reports"))


def merge_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which columns the platform's tables can be merged."""
    return merge_keys({t: read_table(spark, data_dir, t) for t in PLATFORM})


def upload_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far newly uploaded passengers have moved from those the preparation was fitted on."""
    df = read_table(spark, data_dir, "passengers")
    trained = F.coalesce(F.col("boarding_time") < F.lit(TRAINED_BEFORE).cast("timestamp_ntz"), F.lit(False))
    return column_drift(df.where(trained), df.where(~trained), [c for c in df.columns if c not in ("passenger_id", "boarding_time")])


def delete_account_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables written without the projects of a closed account; returns the receipt."""
    names = [t for t in PLATFORM if t not in ("modules", "passengers")]
    return delete_projects({t: read_table(spark, data_dir, t) for t in names}, CLOSED_ACCOUNT, work_dir(spark, "without-account"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names).

ACTION_DATA_LINEAGE_SQL = """
WITH made AS (
  SELECT DISTINCT f.project_id, c.change_id, c.file_id, c.change_date
  FROM file_changes c JOIN dataset_files f ON c.file_id = f.file_id),
numbered AS (
  SELECT *, count(*) OVER (PARTITION BY project_id ORDER BY change_date) AS data_version,
    row_number() OVER (PARTITION BY project_id, change_date ORDER BY change_id DESC) AS place
  FROM made)
SELECT r.project_id, r.module_id, r.action_name, r.current_datetime AS action_time,
  coalesce(n.data_version, 0) AS data_version, n.change_id, n.file_id, n.change_date
FROM project_reports r ASOF LEFT JOIN (SELECT * FROM numbered WHERE place = 1) n
  ON r.project_id = n.project_id AND r.current_datetime >= n.change_date"""

NEXT_STEP_REPORT_SQL = """
WITH steps AS (
  SELECT project_id, module_id, action_name,
    lead(module_id) OVER w AS next_module_id, lead(action_name) OVER w AS next_action_name
  FROM (SELECT DISTINCT * FROM project_reports)
  WINDOW w AS (PARTITION BY project_id ORDER BY current_datetime, module_id, action_name)),
counted AS (
  SELECT module_id, action_name, next_module_id, next_action_name, count(*) AS transitions, count(DISTINCT project_id) AS projects
  FROM steps WHERE next_module_id IS NOT NULL GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY module_id, action_name) AS share FROM counted"""

DELETE_ACCOUNT_PROJECTS_SQL = """
SELECT p.project_id,
  (SELECT count(*) FROM dataset_files f WHERE f.project_id = p.project_id) AS files,
  (SELECT count(*) FROM file_changes c JOIN dataset_files f ON c.file_id = f.file_id WHERE f.project_id = p.project_id) AS changes,
  (SELECT count(*) FROM project_reports r WHERE r.project_id = p.project_id) AS actions,
  (SELECT count(*) FROM project_actions a WHERE a.project_id = p.project_id) AS milestones
FROM projects p WHERE p.user_id = 77"""


def _cells_sql(table: str, columns: str, kind: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS t, '{c}' AS c, '{kind}' AS kind, CAST({c} AS VARCHAR) AS v FROM {table} WHERE {c} IS NOT NULL" for c in columns.split()
    )


MERGE_KEY_DISCOVERY_SQL = "WITH cells AS (" + " UNION ALL ".join([
    _cells_sql("modules", "module_id", "number"),
    _cells_sql("modules", "module_name description", "text"),
    _cells_sql("projects", "project_id user_id", "number"),
    _cells_sql("projects", "project_type project_name description file_name target_column", "text"),
    _cells_sql("projects", "upload_date last_modified", "time"),
    _cells_sql("dataset_files", "file_id project_id file_number size_bytes", "number"),
    _cells_sql("dataset_files", "file_name file_format", "text"),
    _cells_sql("dataset_files", "uploaded_at", "time"),
    _cells_sql("file_changes", "change_id file_id", "number"),
    _cells_sql("file_changes", "change_type", "text"),
    _cells_sql("file_changes", "change_date", "time"),
    _cells_sql("project_reports", "project_id module_id", "number"),
    _cells_sql("project_reports", "module_name action_name input", "text"),
    _cells_sql("project_reports", "current_datetime", "time"),
    _cells_sql("project_actions", "project_id project_action_id", "number"),
    _cells_sql("project_actions", "input", "text"),
    _cells_sql("project_actions", "current_datetime", "time"),
    _cells_sql("passengers", "passenger_id survived pclass sib_sp parch", "number"),
    _cells_sql("passengers", "name sex ticket cabin embarked notes", "text"),
    _cells_sql("passengers", "boarding_time", "time"),
]) + """),
held AS (SELECT t, c, kind, v, count(*) AS n FROM cells GROUP BY ALL),
sized AS (SELECT t, c, count(*) AS size, max(n) = 1 AS single FROM held GROUP BY ALL),
shared AS (
  SELECT l.t AS lt, l.c AS lc, r.t AS rt, r.c AS rc, count(*) AS common
  FROM held l JOIN held r ON l.kind = r.kind AND l.v = r.v AND l.t <> r.t GROUP BY ALL)
SELECT lt AS left_table, lc AS left_column, rt AS right_table, rc AS right_column,
  a.size AS left_distinct, common, common / a.size AS containment, b.single AS right_unique
FROM shared JOIN sized a ON a.t = lt AND a.c = lc JOIN sized b ON b.t = rt AND b.c = rc"""

UPLOAD_DRIFT_CHECK_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(boarding_time < TIMESTAMP '2024-01-01', false) AS trained, {number} AS number, {text} AS label FROM passengers"
    for columns, as_number in (("survived pclass sib_sp parch age fare", True), ("name sex ticket cabin embarked notes", False))
    for c in columns.split()
    for number, text in [(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END", "NULL::VARCHAR") if as_number else ("NULL::DOUBLE", c)]
) + """),
sides AS (
  SELECT column_name, count(*) FILTER (trained) AS rows_old, count(*) FILTER (NOT trained) AS rows_new,
    count(coalesce(label, number::VARCHAR)) FILTER (trained) AS old, count(coalesce(label, number::VARCHAR)) FILTER (NOT trained) AS new
  FROM cells GROUP BY ALL),
held AS (
  SELECT column_name, number, label, count(*) FILTER (trained) AS o, count(*) FILTER (NOT trained) AS n
  FROM cells WHERE number IS NOT NULL OR label IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, sum(o) OVER w / old AS up_old, sum(n) OVER w / new AS up_new
  FROM held JOIN sides USING (column_name) WINDOW w AS (PARTITION BY column_name ORDER BY number))
SELECT column_name, any_value(1 - old / rows_old) AS train_missing, any_value(1 - new / rows_new) AS new_missing,
  coalesce(sum(n) FILTER (o = 0), 0) / any_value(new) AS new_unseen,
  CASE WHEN any_value(label) IS NULL THEN max(abs(up_old - up_new)) ELSE sum(abs(o / old - n / new)) / 2 END AS drift
FROM steps GROUP BY column_name"""
