"""Deleting an account's projects with all that belongs to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.core import cut_lineage


def delete_projects(tables: Mapping[str, DataFrame], user_id: int, path: str) -> DataFrame:
    """Write the platform's tables without the projects of an account, and return a receipt.

    ``tables`` holds projects, dataset_files, file_changes, project_reports and
    project_actions. Each is written to ``<path>/<name>.parquet``; the given tables stay as
    they are. With a project go its files, their changes, its actions and its milestones.
    Rows of unknown projects or files stay, as do projects without an owner. The receipt has
    one row for each deleted project: project_id, files, changes, actions and milestones, the
    numbers of rows that went with it. An unknown account deletes nothing."""
    projects, files, changes = (tables[t] for t in ("projects", "dataset_files", "file_changes"))
    spark = projects.sparkSession
    theirs = F.col("user_id").eqNullSafe(F.lit(user_id))
    gone = cut_lineage(projects.where(theirs).select("project_id").distinct(), spark, "deleted-projects")
    gone_files = cut_lineage(files.select("file_id", "project_id").distinct().join(gone, "project_id", "left_semi"), spark, "deleted-files")

    def rows_of(table: str, name: str) -> DataFrame:
        return tables[table].groupBy("project_id").agg(F.count(F.lit(1)).alias(name))

    changed = changes.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).join(gone_files, "file_id").groupBy("project_id").agg(F.sum("rows").alias("changes"))
    receipt = gone
    for part in (rows_of("dataset_files", "files"), changed, rows_of("project_reports", "actions"), rows_of("project_actions", "milestones")):
        receipt = receipt.join(part, "project_id", "left")
    receipt = cut_lineage(receipt.na.fill(0, ["files", "changes", "actions", "milestones"]), spark, "receipt")

    kept = {"projects": projects.where(~theirs), "file_changes": changes.join(gone_files, "file_id", "left_anti").select(*changes.columns)}
    for table in ("dataset_files", "project_reports", "project_actions"):
        kept[table] = tables[table].join(gone, "project_id", "left_anti").select(*tables[table].columns)
    for table, df in kept.items():
        df.write.parquet(f"{path}/{table}.parquet")
    return receipt
