"""Queries over the platform's own logs: module actions, project milestones and the
uploaded-file registry with its change log.

The logs are skewed (one project holds a tenth of all actions), so every query
aggregates each side per key *before* joining: a per-project or per-module count
is combined map-side, and joins then meet one row per key instead of every pair of
log rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.running import with_next


def action_history(reports: DataFrame, actions: DataFrame, project_id: int) -> DataFrame:
    """Every pair of a logged module action and a milestone of one project:
    ``(action_id, action_time, input, module_name)``. The pairing is the result
    itself, so it is an equi-join on the project after filtering both sides."""
    r = reports.where(F.col("project_id") == F.lit(project_id)).select(
        "project_id", F.col("input").alias("_input"), F.col("module_name").alias("_module")
    )
    a = actions.where(F.col("project_id") == F.lit(project_id)).select(
        "project_id",
        F.col("project_action_id").alias("action_id"),
        F.col("current_datetime").alias("action_time"),
    )
    return a.join(r, "project_id").select(
        "action_id", "action_time", F.col("_input").alias("input"), F.col("_module").alias("module_name")
    )


def activity_report(reports: DataFrame, actions: DataFrame, project_id: int) -> DataFrame:
    """Per module name (as stored), the number of report-milestone pairs of one
    project, and its share of all pairs. Each module's count is its report rows
    times the project's milestone rows, so no pair is materialised."""
    per_module = (
        reports.where(F.col("project_id") == F.lit(project_id))
        .groupBy("module_name")
        .agg(F.count(F.lit(1)).alias("_reports"))
    )
    milestones = actions.where(F.col("project_id") == F.lit(project_id)).agg(F.count(F.lit(1)).alias("_m"))
    m = milestones.first()["_m"]
    counted = per_module.select("module_name", (F.col("_reports") * F.lit(m)).alias("total_actions")).where(
        F.col("total_actions") > 0
    )
    total = counted.agg(F.sum("total_actions")).first()[0]
    return counted.withColumn(
        "share", F.try_divide(F.col("total_actions").cast("double"), F.lit(total).cast("double"))
    )


def project_activity_summary(projects: DataFrame, reports: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per project: report counts overall and per module (EDA, DP, FE by
    module id), first and last action time, milestone count and highest milestone.
    Logs of unknown projects are left out; counts are 0, never NULL."""
    mid = F.col("module_id")
    r = reports.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(mid == 2).alias("n_eda"),
        F.count_if(mid == 3).alias("n_dp"),
        F.count_if(mid == 4).alias("n_fe"),
        F.min("current_datetime").alias("first_action"),
        F.max("current_datetime").alias("last_action"),
    )
    a = actions.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_milestones"), F.max("project_action_id").alias("max_milestone")
    )
    p = projects.select("project_id")
    out = p.join(r, "project_id", "left").join(a, "project_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "project_id",
        F.coalesce("n_reports", zero).alias("n_reports"),
        F.coalesce("n_eda", zero).alias("n_eda"),
        F.coalesce("n_dp", zero).alias("n_dp"),
        F.coalesce("n_fe", zero).alias("n_fe"),
        "first_action",
        "last_action",
        F.coalesce("n_milestones", zero).alias("n_milestones"),
        "max_milestone",
    )


# ---------------------------------------------------------------------------
# File registry


def normal_change_type(c: Column) -> Column:
    """Change types compared trimmed of any white space and case-insensitively."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def change_state(changes: DataFrame) -> DataFrame:
    """The change log reduced to what the registry needs: one row per change id
    (copies share an id), type normalised, NULL types dropped."""
    return (
        changes.where(F.col("change_type").isNotNull())
        .select("change_id", normal_change_type(F.col("change_type")).alias("change_type"), "file_id", "change_date")
        .dropDuplicates(["change_id"])
    )


def latest_changes(state: DataFrame) -> DataFrame:
    """Per file: the latest change (greatest date, then greatest id) and the number of
    distinct changes. A partial aggregate, so a busy file is combined map-side."""
    order = F.struct("change_date", "change_id")
    return state.groupBy("file_id").agg(
        F.max_by("change_type", order).alias("last_change_type"),
        F.max("change_date").alias("last_change_date"),
        F.count_distinct("change_id").alias("change_count"),
    )


def registry_from(files: DataFrame, state: DataFrame) -> DataFrame:
    """Registry rows: files whose latest change is not DELETE, with that change."""
    latest = latest_changes(state)
    joined = files.select("file_id", "project_id", "file_name").join(latest, "file_id", "left")
    return joined.where(
        F.col("last_change_type").isNull() | (F.col("last_change_type") != F.lit("DELETE"))
    ).select(
        "file_id",
        "project_id",
        "file_name",
        "last_change_type",
        "last_change_date",
        F.coalesce("change_count", F.lit(0).cast("long")).alias("change_count"),
    )


def merge_changes(files: DataFrame, state: DataFrame | None, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new change rows into the stored change state and derive the registry.

    Changes for files absent from ``files`` are left out. Merging the same changes
    again leaves state and registry unchanged, since changes are keyed by id."""
    new = change_state(changes).join(files.select("file_id"), "file_id", "left_semi")
    merged = new if state is None else state.unionByName(new).dropDuplicates(["change_id"])
    return merged, registry_from(files, merged)


def file_registry_upsert(files: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry after applying a whole change log to the uploaded files."""
    return merge_changes(files, None, changes)[1]


def next_steps(reports: DataFrame) -> DataFrame:
    """How often one step follows another, over all projects.

    A step is a module with an action name. Repeated log rows are one action. A project's
    actions follow each other by time, then module, then action name. Returns both steps,
    ``transitions``, the number of ``projects`` they come from, and their ``share`` of all
    transitions from the first step. A busy project is followed in many tasks."""
    entries = reports.distinct().select("project_id", "current_datetime", "module_id", "action_name")
    moves = with_next(entries, ["project_id"], ["current_datetime", "module_id", "action_name"]).where("next is not null")
    steps = ["module_id", "action_name", "next_module_id", "next_action_name"]
    moves = moves.select("project_id", "module_id", "action_name", F.col("next.module_id").alias(steps[2]), F.col("next.action_name").alias(steps[3]))
    counts = moves.groupBy("project_id", *steps).agg(F.count(F.lit(1)).alias("n")).groupBy(*steps).agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("projects")
    )
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("module_id", "action_name")))
