"""Holding tables against rules: approved values of coded columns, the order of project
milestones, and log entries of known projects and modules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, path_exists, qcol

WHITE = " \t\n\x0b\x0c\r"


def _folded(c: Column) -> Column:
    return F.lower(F.btrim(c, F.lit(WHITE)))


def correct_by_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace the cells that a rule covers by its approved value, and add ``status``.

    ``rules`` holds (column_name, found, approved). A cell matches a rule of its column
    if both agree without surrounding white space and without case; of several such rules
    the smallest approved value counts. Other cells stay as stored. A row is ``invalid`` if
    one of its non-null cells in a column with rules matches none, else ``corrected`` if a
    cell changed, else ``correct``."""
    keyed = rules.groupBy("column_name", _folded(F.col("found")).alias("_found")).agg(F.min("approved").alias("_approved"))
    columns = [r["column_name"] for r in rules.select("column_name").distinct().collect()]
    out = df
    for i, c in enumerate(columns):
        mine = keyed.where(F.col("column_name") == c).select(F.col("_found").alias(f"_found{i}"), F.col("_approved").alias(f"_approved{i}"))
        out = out.join(mine, _folded(qcol(c)) == F.col(f"_found{i}"), "left")
    approved = {c: F.col(f"_approved{i}") for i, c in enumerate(columns)}
    none = F.lit(False)
    invalid = reduce(Column.__or__, [qcol(c).isNotNull() & a.isNull() for c, a in approved.items()], none)
    changed = reduce(Column.__or__, [F.coalesce(qcol(c) != a, none) for c, a in approved.items()], none)
    cells = [F.coalesce(approved[c], qcol(c)).alias(c) if c in approved else qcol(c) for c in df.columns]
    return out.select(*cells, F.when(invalid, "invalid").when(changed, "corrected").otherwise("correct").alias("status"))


def milestone_verdicts(actions: DataFrame) -> DataFrame:
    """Judge every milestone of every project: encoding (2), scaling (3) and PCA (4)
    count once, and PCA only after scaling.

    Rows that agree in all columns are one entry. Entries follow each other by time, then
    id, then input, NULL first. ``verdict`` is ``repeated`` after an accepted entry of the
    same id, ``too early`` for PCA before any scaling, else ``accepted``. Only the first
    milestones of a project are looked up, so a busy project is combined before it is
    shuffled."""
    place = F.struct("current_datetime", "project_action_id", "input")
    entries = actions.select("project_id", "project_action_id", "input", "current_datetime").distinct()
    entries = entries.withColumn("_at", place)
    kind = F.col("project_action_id")

    def with_first(df: DataFrame, **firsts: Column) -> DataFrame:
        found = df.groupBy(F.col("project_id").alias("_project")).agg(*[F.min(c).alias(n) for n, c in firsts.items()])
        return df.join(found, F.col("project_id").eqNullSafe(F.col("_project"))).drop("_project")

    df = with_first(entries, _encoded=F.when(kind == 2, F.col("_at")), _scaled=F.when(kind == 3, F.col("_at")))
    late = F.coalesce(F.col("_at") > F.col("_scaled"), F.lit(False))
    df = with_first(df, _reduced=F.when((kind == 4) & late, F.col("_at")))
    first = F.when(kind == 2, F.col("_encoded")).when(kind == 3, F.col("_scaled")).when(kind == 4, F.col("_reduced"))
    verdict = F.when((kind == 4) & ~late, "too early").when(F.col("_at") > first, "repeated").otherwise("accepted")
    return df.select("project_id", "project_action_id", "input", "current_datetime", verdict.alias("verdict"))


def column_usage(reports: DataFrame) -> DataFrame:
    """How often logged actions chose each dataset column, per module.

    An input such as ``['age', 'fare']`` is a list of column names; others are ignored.
    Repeated log rows are one action, and a list counts a name once. Returns column_name,
    module_id, actions, projects (distinct ones) and last_used."""
    bare = F.btrim("input", F.lit(WHITE))
    lists = reports.where(bare.startswith("['") & bare.endswith("']") & (F.length(bare) >= 4)).distinct()
    names = F.split(F.substr(bare, F.lit(3), F.length(bare) - 4), "', '")
    used = lists.select("module_id", "project_id", "current_datetime", F.explode(F.array_distinct(names)).alias("column_name"))
    return used.groupBy("column_name", "module_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("project_id").alias("projects"),
        F.max("current_datetime").alias("last_used"),
    )


def checked_log(reports: DataFrame, projects: DataFrame, modules: DataFrame) -> DataFrame:
    """The action log with each module's proper name, repeated entries once, and a
    ``status``: ``unknown project``, ``unknown module`` or ``loaded``."""
    names = modules.where("module_id is not null").groupBy(F.col("module_id").alias("_module")).agg(F.min("module_name").alias("_name"))
    df = reports.join(names, F.col("module_id") == F.col("_module"), "left")
    df = df.withColumn("module_name", F.when(F.col("_module").isNull(), F.col("module_name")).otherwise(F.col("_name")))
    df = df.select(*[qcol(c) for c in reports.columns], F.col("_module").isNotNull().alias("_known")).distinct()
    ids = projects.select(F.col("project_id").alias("_project")).distinct()
    df = df.join(ids, F.col("project_id") == F.col("_project"), "left")
    status = F.when(F.col("_project").isNull(), "unknown project").when(~F.col("_known"), "unknown module").otherwise("loaded")
    return df.select(*[qcol(c) for c in reports.columns], status.alias("status"))


def append_new(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` that the Parquet table at ``path`` lacks, so that writing
    the same rows again changes nothing."""
    if path_exists(df.sparkSession, path):
        held = df.sparkSession.read.schema(df.schema).parquet(path).alias("held")
        same = reduce(Column.__and__, [F.col(f"new.`{c}`").eqNullSafe(F.col(f"held.`{c}`")) for c in df.columns])
        df = df.alias("new").join(held, same, "left_anti")
    df.write.mode("append").parquet(path)


def _loads(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbers of the loads under ``path``, and whether each was finished."""
    if not path_exists(spark, path):
        return {}
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in found]
    return {int(n[5:]): path_exists(spark, f"{path}/{n}/_SUCCESS") for n in names if n.startswith("load=")}


def load_log(reports: DataFrame, projects: DataFrame, modules: DataFrame, path: str) -> DataFrame:
    """Load log rows into ``<path>/trusted``, and set aside those that :func:`checked_log`
    refuses. Returns all entries of both tables with their status.

    What earlier loads set aside is checked again with the new rows, so an entry moves to the
    trusted table once its project and module are known, and stands in one of the two only.
    Each load writes the whole quarantine anew to ``<path>/quarantine/load=<number>``; the
    last finished one counts. Loading the same rows again changes nothing, and a load that was
    cut off is made good by the next one."""
    spark, aside = reports.sparkSession, f"{path}/quarantine"
    loads = _loads(spark, aside)
    finished = [n for n, done in loads.items() if done]
    if finished:
        reports = reports.union(spark.read.parquet(f"{aside}/load={max(finished)}").select(*[qcol(c) for c in reports.columns]))
    entries = cut_lineage(checked_log(reports, projects, modules), spark, "checked-log")
    loaded = F.col("status") == "loaded"
    append_new(entries.where(loaded), f"{path}/trusted")
    now = f"{aside}/load={max(loads, default=0) + 1}"
    entries.where(~loaded).write.parquet(now)
    return spark.read.schema(entries.schema).parquet(f"{path}/trusted").union(spark.read.schema(entries.schema).parquet(now))
