"""Jobs over the platform's logs: project action history, module activity, project
summaries, the file registry and change-data-capture routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import read_table, work_dir
from tabloom.operators import activity

HISTORY_PROJECT = 5000000001
REPORT_PROJECT = 1000
CHANGE_SCHEMA = "change_id long, change_type string, file_id long, change_date timestamp_ntz"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def project_action_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged action of one project paired with each of its milestones."""
    return activity.action_history(
        _t(spark, data_dir, "project_reports"), _t(spark, data_dir, "project_actions"), HISTORY_PROJECT
    )


def module_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One project's report-milestone pairs counted per module, with shares."""
    return activity.activity_report(
        _t(spark, data_dir, "project_reports"), _t(spark, data_dir, "project_actions"), REPORT_PROJECT
    )


def project_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: module activity, first and last action, milestones reached."""
    return activity.project_activity_summary(
        _t(spark, data_dir, "projects"), _t(spark, data_dir, "project_reports"), _t(spark, data_dir, "project_actions")
    )


def file_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded-file registry after merging the change log, stored as a table;
    merging the same changes a second time leaves it unchanged."""
    files = _t(spark, data_dir, "dataset_files")
    changes = _t(spark, data_dir, "file_changes")
    path = work_dir(spark, "file_registry")
    state, registry = activity.merge_changes(files, None, changes)
    state.write.parquet(f"{path}/state/v1")
    registry.write.parquet(f"{path}/registry/v1")
    stored = spark.read.parquet(f"{path}/state/v1")
    state2, registry2 = activity.merge_changes(files, stored, changes)
    state2.write.parquet(f"{path}/state/v2")
    registry2.write.parquet(f"{path}/registry/v2")
    return spark.read.parquet(f"{path}/registry/v2")


def cdc_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows routed to one folder per change type as stored (NULL types to
    their own folder), written in one pass and read back with the route."""
    changes = _t(spark, data_dir, "file_changes")
    path = work_dir(spark, "cdc_split")
    changes.withColumn("route", F.concat(F.lit("_"), F.col("change_type"))).write.partitionBy("route").parquet(path)
    back = spark.read.schema(CHANGE_SCHEMA + ", route string").parquet(path)
    return back.select(F.substr("route", F.lit(2)).alias("route"), "change_id", "change_type", "file_id", "change_date")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names).

PROJECT_ACTION_HISTORY_SQL = f"""
SELECT a.project_action_id AS action_id, a.current_datetime AS action_time, r.input, r.module_name
FROM project_reports r JOIN project_actions a ON r.project_id = a.project_id
WHERE r.project_id = {HISTORY_PROJECT}"""

MODULE_ACTIVITY_REPORT_SQL = f"""
WITH pairs AS (
  SELECT r.module_name FROM project_reports r JOIN project_actions a ON r.project_id = a.project_id
  WHERE r.project_id = {REPORT_PROJECT})
SELECT module_name, CAST(count(*) AS BIGINT) AS total_actions, count(*) / sum(count(*)) OVER () AS share
FROM pairs GROUP BY module_name"""

PROJECT_ACTIVITY_SUMMARY_SQL = """
SELECT p.project_id,
  CAST(coalesce(r.n_reports, 0) AS BIGINT) AS n_reports, CAST(coalesce(r.n_eda, 0) AS BIGINT) AS n_eda,
  CAST(coalesce(r.n_dp, 0) AS BIGINT) AS n_dp, CAST(coalesce(r.n_fe, 0) AS BIGINT) AS n_fe,
  r.first_action, r.last_action,
  CAST(coalesce(a.n_milestones, 0) AS BIGINT) AS n_milestones, a.max_milestone
FROM projects p
LEFT JOIN (SELECT project_id, count(*) AS n_reports, count(*) FILTER (WHERE module_id = 2) AS n_eda,
                  count(*) FILTER (WHERE module_id = 3) AS n_dp, count(*) FILTER (WHERE module_id = 4) AS n_fe,
                  min(current_datetime) AS first_action, max(current_datetime) AS last_action
           FROM project_reports GROUP BY project_id) r ON r.project_id = p.project_id
LEFT JOIN (SELECT project_id, count(*) AS n_milestones, max(project_action_id) AS max_milestone
           FROM project_actions GROUP BY project_id) a ON a.project_id = p.project_id"""

FILE_REGISTRY_UPSERT_SQL = r"""
WITH c AS (
  SELECT DISTINCT change_id, upper(regexp_replace(change_type, '^\s+|\s+$', '', 'g')) AS t, file_id, change_date
  FROM file_changes WHERE change_type IS NOT NULL),
l AS (
  SELECT file_id, t, change_date, count(DISTINCT change_id) OVER (PARTITION BY file_id) AS n,
         row_number() OVER (PARTITION BY file_id ORDER BY change_date DESC, change_id DESC) AS rn
  FROM c)
SELECT f.file_id, f.project_id, f.file_name, l.t AS last_change_type, l.change_date AS last_change_date,
  CAST(coalesce(l.n, 0) AS BIGINT) AS change_count
FROM dataset_files f LEFT JOIN (SELECT * FROM l WHERE rn = 1) l ON l.file_id = f.file_id
WHERE l.t IS NULL OR l.t <> 'DELETE'"""

CDC_SPLIT_SQL = "SELECT change_type AS route, change_id, change_type, file_id, change_date FROM file_changes"

MODULE_ACTIVITY_STREAM_SQL = """
SELECT date_trunc('hour', current_datetime) AS window_start, module_id, CAST(count(*) AS BIGINT) AS actions
FROM project_reports GROUP BY 1, 2"""

DEDUPE_ACTION_LOG_STREAM_SQL = "SELECT DISTINCT * FROM project_reports"
