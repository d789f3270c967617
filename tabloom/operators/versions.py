"""Versions of a project's data: which one an action ran on, and what a new one changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, qcol, require_columns
from tabloom.operators.running import running


def data_versions(actions: DataFrame, files: DataFrame, changes: DataFrame) -> DataFrame:
    """Every logged action with the version of its project's data at that time.

    ``data_version`` counts the changes of the project's files up to and at the action's
    time; change_id, file_id and change_date tell the latest of them, the greatest change_id
    at equal times. Changes delivered twice count once. Changes of unknown files and changes
    without a time count nowhere. An action without a project or a time has version 0."""
    owner = files.where("project_id is not null").select("file_id", "project_id").distinct()
    made = changes.where("change_date is not null").select("change_id", "file_id", "change_date").distinct().join(owner, "file_id")
    events = made.select("project_id", F.col("change_date").alias("at"), F.struct("change_date", "change_id", "file_id").alias("change")).unionByName(
        actions.select("project_id", F.col("current_datetime").alias("at"), F.struct("module_id", "action_name").alias("action")),
        allowMissingColumns=True,
    )
    placed = running(events, ["project_id"], ["at"], {"data_version": F.col("change").isNotNull().cast("long")}, {"latest": F.col("change")})
    return placed.where("action is not null").select(
        "project_id", "action.module_id", "action.action_name", F.col("at").alias("action_time"),
        "data_version", "latest.change_id", "latest.file_id", "latest.change_date",
    )


def version_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What changes when ``new`` replaces ``old``: one row for each record that differs.

    A record is all rows with one value of ``key``. It is the same if both versions hold the
    same rows equally often, in any order. ``change`` is added, removed or changed;
    ``old_rows`` and ``new_rows`` count its rows. ``changed_columns`` lists, in table order,
    the columns whose distinct values in the record differ; it is empty for added and removed
    records, and where only repeats differ. NULL equals NULL, and NaN equals NaN. Cells are
    compared by 64-bit hashes, so long texts are not shuffled."""
    require_columns(new, old.columns)
    others = [c for c in old.columns if c != key]

    def side(df: DataFrame, in_old: int) -> DataFrame:
        cells = F.array(*[F.xxhash64(qcol(c)) for c in others]).cast("array<bigint>")
        return df.select(qcol(key).alias("key"), cells.alias("cells"), F.lit(in_old).alias("old"), F.lit(1 - in_old).alias("new"))

    rows = side(old, 1).union(side(new, 0)).groupBy("key", "cells").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    rows = cut_lineage(rows, old.sparkSession, "version-rows")
    records = rows.groupBy("key").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    records = records.where("differs")
    shared = records.where("old_rows > 0 and new_rows > 0").select(F.col("key").alias("of"))
    cells = rows.join(shared, F.col("key").eqNullSafe(F.col("of")), "left_semi").select("key", "old", "new", F.posexplode("cells").alias("place", "cell"))
    sets = cells.groupBy("key", "place", "cell").agg((F.max("old") > 0).alias("in_old"), (F.max("new") > 0).alias("in_new"))
    moved = sets.where("in_old != in_new").groupBy(F.col("key").alias("of")).agg(F.sort_array(F.collect_set("place")).alias("places"))
    names = F.array(*[F.lit(c) for c in others]).cast("array<string>")
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return records.join(moved, F.col("key").eqNullSafe(F.col("of")), "left").select(
        F.col("key").alias(key), change.alias("change"), "old_rows", "new_rows",
        F.coalesce(F.transform("places", lambda i: F.get(names, i)), F.array().cast("array<string>")).alias("changed_columns"),
    )
