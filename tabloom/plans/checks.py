"""Jobs that hold the platform's tables against its rules and set aside what breaks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, read_table, work_dir
from tabloom.operators import checks

#: Approved values of the uploaded dataset's coded columns: (column, found, approved).
APPROVED = [
    ("sex", "male", "male"), ("sex", "m", "male"), ("sex", "female", "female"), ("sex", "f", "female"),
    ("embarked", "s", "S"), ("embarked", "c", "C"), ("embarked", "q", "Q"),
]


def correct_by_approved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with corrected sex and port; rows that no rule covers are also written
    to a quarantine table."""
    rules = spark.createDataFrame(APPROVED, "column_name string, found string, approved string")
    df = read_table(spark, data_dir, "passengers").select("passenger_id", "sex", "embarked")
    out = cut_lineage(checks.correct_by_rules(df, rules), spark, "corrected")
    out.where("status = 'invalid'").write.parquet(work_dir(spark, "quarantine"))
    return out


def milestone_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project milestone with a verdict: accepted, repeated or too early."""
    return checks.milestone_verdicts(read_table(spark, data_dir, "project_actions"))


def column_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dataset columns users work on, per module."""
    return checks.column_usage(read_table(spark, data_dir, "project_reports"))


def load_trusted_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log loaded into a trusted table; entries of unknown projects or modules
    go to a quarantine table with their status. Returns both."""
    tables = [read_table(spark, data_dir, t) for t in ("project_reports", "projects", "modules")]
    return checks.load_log(*tables, work_dir(spark, "action-log"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names).

CORRECT_BY_APPROVED_RULES_SQL = """
WITH found AS (
  SELECT passenger_id, sex, embarked,
    CASE lower(trim(sex)) WHEN 'male' THEN 'male' WHEN 'm' THEN 'male' WHEN 'female' THEN 'female' WHEN 'f' THEN 'female' END AS s,
    CASE lower(trim(embarked)) WHEN 's' THEN 'S' WHEN 'c' THEN 'C' WHEN 'q' THEN 'Q' END AS e
  FROM passengers)
SELECT passenger_id, coalesce(s, sex) AS sex, coalesce(e, embarked) AS embarked,
  CASE WHEN (sex IS NOT NULL AND s IS NULL) OR (embarked IS NOT NULL AND e IS NULL) THEN 'invalid'
       WHEN coalesce(s <> sex, false) OR coalesce(e <> embarked, false) THEN 'corrected' ELSE 'correct' END AS status
FROM found"""

MILESTONE_RULE_AUDIT_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY project_id
    ORDER BY current_datetime NULLS FIRST, project_action_id NULLS FIRST, input NULLS FIRST) AS place
  FROM (SELECT DISTINCT project_id, project_action_id, input, current_datetime FROM project_actions)),
scaled AS (
  SELECT *, min(CASE WHEN project_action_id = 3 THEN place END) OVER (PARTITION BY project_id) AS first_scaling FROM placed),
judged AS (
  SELECT *, coalesce(project_action_id = 4, false) AND coalesce(place < first_scaling, true) AS early FROM scaled)
SELECT project_id, project_action_id, input, current_datetime,
  CASE WHEN early THEN 'too early'
       WHEN project_action_id IN (2, 3, 4)
         AND row_number() OVER (PARTITION BY project_id, project_action_id, early ORDER BY place) > 1 THEN 'repeated'
       ELSE 'accepted' END AS verdict
FROM judged"""

COLUMN_USAGE_REPORT_SQL = """
WITH lists AS (
  SELECT *, trim(input, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare
  FROM (SELECT DISTINCT * FROM project_reports)),
used AS (
  SELECT module_id, project_id, current_datetime,
    unnest(list_distinct(string_split(substring(bare, 3, length(bare) - 4), ''', '''))) AS column_name
  FROM lists WHERE starts_with(bare, '[''') AND ends_with(bare, ''']') AND length(bare) >= 4)
SELECT column_name, module_id, count(*) AS actions, count(DISTINCT project_id) AS projects, max(current_datetime) AS last_used
FROM used GROUP BY column_name, module_id"""

LOAD_TRUSTED_ACTION_LOG_SQL = """
SELECT DISTINCT r.project_id, r.module_id,
  CASE WHEN m.module_id IS NULL THEN r.module_name ELSE m.module_name END AS module_name,
  r.action_name, r.input, r.current_datetime,
  CASE WHEN p.project_id IS NULL THEN 'unknown project' WHEN m.module_id IS NULL THEN 'unknown module' ELSE 'loaded' END AS status
FROM project_reports r LEFT JOIN modules m ON r.module_id = m.module_id LEFT JOIN projects p ON r.project_id = p.project_id"""
