"""Streaming jobs over the platform's logs, each reading a table's file as a stream
in file order and keeping its progress in a checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import read_table, work_dir
from tabloom.streaming import jobs

REPORTS = (
    "project_id long, module_id int, module_name string, action_name string, input string, "
    "current_datetime timestamp_ntz"
)
CHANGES = "change_id long, change_type string, file_id long, change_date timestamp_ntz"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` read as a stream (a one-file glob, so that the
    other tables of the folder stay out)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    glob = path[:-1] + "[" + path[-1] + "]"
    return jobs.read_stream(spark, glob, schema, "parquet", base=data_dir.rstrip("/"))


def module_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly actions per module from the streamed action log, late rows included."""
    base = work_dir(spark, "module_activity")
    jobs.module_activity_stream(table_stream(spark, data_dir, "project_reports", REPORTS), f"{base}/out", f"{base}/checkpoint")
    return jobs.module_activity_table(spark, f"{base}/out")


def dedupe_action_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed action log without double inserts, appended to a table."""
    base = work_dir(spark, "dedupe_action_log")
    jobs.dedupe_stream(
        table_stream(spark, data_dir, "project_reports", REPORTS),
        "current_datetime",
        "73 hours",
        f"{base}/out",
        f"{base}/checkpoint",
    )
    return spark.read.schema(REPORTS).parquet(f"{base}/out")


def file_registry_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file registry kept current from the streamed change log."""
    base = work_dir(spark, "file_registry_stream")
    files = read_table(spark, data_dir, "dataset_files")
    jobs.file_registry_stream(files, table_stream(spark, data_dir, "file_changes", CHANGES), f"{base}/summary", f"{base}/checkpoint")
    return jobs.file_registry_table(files, f"{base}/summary")


def cdc_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed change log routed to one folder per change type as stored, read
    back with the route."""
    base = work_dir(spark, "cdc_split")
    jobs.cdc_split_stream(table_stream(spark, data_dir, "file_changes", CHANGES), f"{base}/out", f"{base}/checkpoint")
    back = spark.read.schema(CHANGES + ", route string").parquet(f"{base}/out")
    return back.select(F.substr("route", F.lit(2)).alias("route"), "change_id", "change_type", "file_id", "change_date")
