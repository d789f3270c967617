"""Export jobs and user-code jobs: dataset files, object-store exports, user
functions and scripts, and a run of several ETL components over one upload."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabloom.core import read_table, work_dir
from tabloom.operators import aggregates, columns, custom, filters, ordering, sampling
from tabloom.sources import files
from tabloom.sources.multicast import multicast

PASSENGERS = (
    "passenger_id long, survived int, pclass int, name string, sex string, age double, sib_sp int, parch int, "
    "ticket string, fare double, cabin string, embarked string, notes string, boarding_time timestamp_ntz"
)
PROJECTS = (
    "project_id long, user_id long, project_type string, project_name string, description string, "
    "file_name string, target_column string, upload_date timestamp_ntz, last_modified timestamp_ntz"
)


def export_dataset_files(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """The uploaded dataset written as a CSV (or TSV, JSON Lines) folder, written a
    second time over the first, and read back."""
    df = read_table(spark, data_dir, "passengers")
    path = work_dir(spark, "export_dataset_files")
    files.write_format(df, path, fmt)
    files.write_format(df, path, fmt, mode="overwrite")
    return files.read_back(spark, path, fmt, PASSENGERS)


def export_object_store(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """The project registry exported to a bucket as ``projects_<epoch ms>.csv`` and
    read back from there."""
    df = read_table(spark, data_dir, "projects")
    bucket = work_dir(spark, "bucket")
    if "://" not in bucket:
        bucket = "file://" + bucket
    uri = files.write_object(df, bucket, "projects", fmt)
    return files.read_back(spark, uri, fmt, PROJECTS)


def add_family_size(df: DataFrame) -> DataFrame:
    """A user function: family size aboard and a flag for travelling alone."""
    size = F.col("sib_sp") + F.col("parch") + 1
    return df.withColumn("family_size", size).withColumn("alone", size == 1)


def apply_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded dataset with a user-supplied table function applied."""
    return custom.apply_function(read_table(spark, data_dir, "passengers"), add_family_size)


def titles(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user script: the honorific from each name and the fare per family member."""
    title = pdf["name"].str.extract(r",\s*([^.]+)\.", expand=False).str.strip()
    family = pdf["sib_sp"] + pdf["parch"] + 1
    return pd.DataFrame(
        {"passenger_id": pdf["passenger_id"], "title": title, "fare_per_person": pdf["fare"] / family}
    )


def custom_batch_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pandas code run over the dataset one Arrow batch at a time."""
    df = read_table(spark, data_dir, "passengers").select("passenger_id", "name", "sib_sp", "parch", "fare")
    return custom.map_batches(df, titles, "passenger_id long, title string, fare_per_person double")


def dataflow_components_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several ETL components over one upload. Each reads the same input and writes its
    own output folder; the bundle is a manifest of component, folder and row count.
    The input is read once and kept for the run."""
    df = read_table(spark, data_dir, "passengers").persist()
    base = work_dir(spark, "dataflow")
    matched, rest = filters.conditional_split(df, "fare", ">=", 50)
    outputs = {
        "row_count": aggregates.row_count(df),
        "export_columns": columns.export_columns(df, ["passenger_id", "name", "fare"]),
        "sort_rows": ordering.sort_rows(df.select("passenger_id", "fare"), ["fare", "passenger_id"]),
        "aggregate": aggregates.aggregate(df, "fare", ["sum", "avg", "count"], by=["pclass"]),
        "split_matched": matched,
        "split_rest": rest,
        "sample_rows": sampling.sample_rows(df, 100, "passenger_id"),
        "dedupe": aggregates.dedupe_by_key(df, ["passenger_id"], ["passenger_id", "fare"]),
    }
    manifest = []
    try:
        for name, out in outputs.items():
            path = f"{base}/{name}"
            # The row count is observed while the output is written, in the same pass.
            seen = Observation(name)
            files.write_csv(out.observe(seen, F.count(F.lit(1)).alias("rows")), path)
            manifest.append((name, path, seen.get["rows"]))
    finally:
        df.unpersist()
    return spark.createDataFrame(manifest, "component string, output_path string, rows long")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names): exports read back
# equal their source, with NaN read back as NULL.

EXPORT_DATASET_FILES_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sib_sp, parch, ticket,
  CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked, notes, boarding_time FROM passengers"""
EXPORT_OBJECT_STORE_SQL = "SELECT * FROM projects"


FILES = (
    "file_id long, project_id long, file_number int, file_name string, file_format string, "
    "size_bytes long, uploaded_at timestamp_ntz"
)


def multicast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file registry sent to two sinks, a CSV folder and a JSON Lines folder, from
    one read of the input; each sink read back and tagged with its name."""
    df = read_table(spark, data_dir, "dataset_files")
    base = work_dir(spark, "multicast")
    multicast(df, [lambda d: files.write_csv(d, f"{base}/csv"), lambda d: files.write_json(d, f"{base}/json")])
    back = [
        files.read_back(spark, f"{base}/{fmt}", fmt, FILES).select(F.lit(fmt).alias("sink"), "*") for fmt in ("csv", "json")
    ]
    return back[0].unionByName(back[1])


MULTICAST_FILES_SQL = "SELECT 'csv' AS sink, * FROM dataset_files UNION ALL SELECT 'json' AS sink, * FROM dataset_files"

APPLY_FUNCTION_SQL = """
SELECT *, sib_sp + parch + 1 AS family_size, sib_sp + parch + 1 = 1 AS alone FROM passengers"""

CUSTOM_BATCH_SCRIPT_SQL = r"""
SELECT passenger_id, NULLIF(trim(regexp_extract(name, ',\s*([^.]+)\.', 1)), '') AS title,
  fare / (sib_sp + parch + 1) AS fare_per_person FROM passengers"""
