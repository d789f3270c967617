"""Preprocessing jobs: column edits, casts, filters, imputation, de-duplication,
outlier removal and text cleaning, as a user applies them to an uploaded dataset
(``passengers``) or to the platform's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import read_table, work_dir
from tabloom.functions import text
from tabloom.functions.arithmetic import derive_column as derive
from tabloom.functions.dates import date_parts as add_date_parts
from tabloom.operators import aggregates, columns, features, filters, outliers
from tabloom.sources.files import write_csv

# The stop words of the text-normalisation job.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it",
    "of", "on", "or", "that", "the", "this", "to", "was", "with",
]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects without description and last-modified time; unknown names ignored."""
    return columns.drop_columns(_t(spark, data_dir, "projects"), ["description", "last_modified", "no_such_column"])


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file registry with ``file_format`` renamed to ``format``."""
    return columns.rename_column(_t(spark, data_dir, "dataset_files"), "file_format", "  format ")


def copy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file registry with a numeric copy of the file size appended."""
    return columns.copy_column(_t(spark, data_dir, "dataset_files"), "size_bytes", "size_number", "number")


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with age cast strictly to a 64-bit integer."""
    return columns.cast_column(_t(spark, data_dir, "passengers"), "age", "int64")


def convert_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with the ticket converted leniently to an integer."""
    return columns.convert_column(_t(spark, data_dir, "passengers"), "ticket", "integer")


def conditional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers split on ``fare >= 50`` into two outputs written in one pass, read
    back with the side they landed in."""
    df = _t(spark, data_dir, "passengers").select("passenger_id", "fare")
    tagged = filters.tag_split(df, "fare", ">=", 50)
    path = work_dir(spark, "conditional_split")
    tagged.write.partitionBy("side").parquet(path)
    back = spark.read.schema("passenger_id long, fare double, side string").parquet(path)
    return back.select("side", "passenger_id", "fare")


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers aged 0 to 100. How many have an age outside the range is written to the
    working folder, as a table of one row."""
    df = _t(spark, data_dir, "passengers").select("passenger_id", "age")
    outside = F.count_if(~F.isnan("age") & ~F.col("age").between(0, 100)).alias("outside")
    df.agg(outside).write.parquet(f"{work_dir(spark, 'filter_range')}/outside")
    kept, _ = filters.filter_range(df, "age", 0, 100)
    return kept


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects with every field filled."""
    return filters.drop_null_rows(_t(spark, data_dir, "projects"))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column of the uploaded dataset; columns over 90% are dropped
    and the slimmer table is written."""
    table, report = filters.drop_sparse_columns(_t(spark, data_dir, "passengers"), 90.0)
    table.write.parquet(work_dir(spark, "drop_sparse_columns"))
    return report


def drop_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of categorical columns; those over five are dropped before
    encoding and the slimmer table is written."""
    table, report = filters.drop_high_cardinality(_t(spark, data_dir, "passengers"), 5, spare=["survived"])
    table.write.parquet(work_dir(spark, "drop_high_cardinality"))
    return report


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers without fare outliers (1.5 IQR fences); missing fares stay."""
    df = _t(spark, data_dir, "passengers").select("passenger_id", "fare")
    return outliers.remove_outliers(df, "fare", "iqr")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_mean(_t(spark, data_dir, "passengers").select("passenger_id", "age"), ["age"])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_median(_t(spark, data_dir, "passengers").select("passenger_id", "fare"), ["fare"])


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_constant(_t(spark, data_dir, "passengers").select("passenger_id", "cabin"), "cabin", "Unknown")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_mode(_t(spark, data_dir, "passengers").select("passenger_id", "embarked"), ["embarked"])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extra copy of a repeated passenger row."""
    return aggregates.duplicate_rows(_t(spark, data_dir, "passengers"))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log without double inserts."""
    return aggregates.drop_duplicate_rows(_t(spark, data_dir, "project_reports"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first change of every file, by date then change id."""
    return aggregates.dedupe_by_key(_t(spark, data_dir, "file_changes"), ["file_id"], ["change_date", "change_id"])


def change_case(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _t(spark, data_dir, "projects").select("project_id", "project_name")
    return text.change_case(df, "project_name", "lower")


def clean_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.clean_symbols(_t(spark, data_dir, "passengers").select("passenger_id", "name"), "name")


def cleanse_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _t(spark, data_dir, "projects").select("project_id", "description")
    return text.cleanse(df, "description", casing="upper", find=r"\s+", replace="_")


def find_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _t(spark, data_dir, "passengers").select("passenger_id", "cabin")
    return text.find_replace(df, "cabin", "([A-G])([0-9]+)", r"\1-\2")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _t(spark, data_dir, "passengers").select("passenger_id", "fare")
    return derive(df, "fare", "divide", 2, "new_column")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = add_date_parts(_t(spark, data_dir, "projects"), ["upload_date", "last_modified"])
    return df.select(
        "project_id", "upload_date_0", "upload_date_1", "upload_date_2", "last_modified_3", "last_modified_4", "last_modified_5"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _t(spark, data_dir, "passengers").select("passenger_id", "notes")
    return text.normalize_text(df, "notes", STOP_WORDS)


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger id, name and fare (table order) written as CSV with a header."""
    sel = columns.export_columns(_t(spark, data_dir, "passengers"), ["fare", "name", "passenger_id"])
    write_csv(sel, work_dir(spark, "export_columns"))
    return sel


def preprocess_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """A preprocessing session over the uploaded dataset, saved back as Parquet:
    drop columns over 90% missing, strip symbols from the name, normalise the sex
    and port labels' case, fill age with the median and the port with the mode,
    remove fare outliers, and drop repeated rows."""
    df = _t(spark, data_dir, "passengers")
    df, _ = filters.drop_sparse_columns(df, 90.0)
    df = text.clean_symbols(df, "name")
    df = df.withColumn("sex", F.lower(F.trim("sex"))).withColumn("embarked", F.upper(F.trim("embarked")))
    df = features.impute_median(df, ["age"])
    df = features.impute_mode(df, ["embarked"])
    df = outliers.remove_outliers(df, "fare", "iqr")
    df = aggregates.drop_duplicate_rows(df)
    path = work_dir(spark, "preprocess_dataset")
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names).


def _num(c: str) -> str:
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


_P_REST = "survived, pclass, name, sex"
DROP_COLUMNS_SQL = "SELECT project_id, user_id, project_type, project_name, file_name, target_column, upload_date FROM projects"
RENAME_COLUMN_SQL = (
    "SELECT file_id, project_id, file_number, file_name, file_format AS format, size_bytes, uploaded_at FROM dataset_files"
)
COPY_COLUMN_SQL = "SELECT *, CAST(size_bytes AS DOUBLE) AS size_number FROM dataset_files"
CAST_COLUMN_SQL = f"""
SELECT passenger_id, {_P_REST}, CAST(trunc({_num('age')}) AS BIGINT) AS age,
  sib_sp, parch, ticket, fare, cabin, embarked, notes, boarding_time FROM passengers"""
CONVERT_COLUMN_SQL = f"""
SELECT passenger_id, {_P_REST}, age, sib_sp, parch,
  CASE WHEN regexp_full_match(ticket, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(ticket) AS BIGINT) END AS ticket,
  fare, cabin, embarked, notes, boarding_time FROM passengers"""
CONDITIONAL_SPLIT_SQL = f"""
SELECT CASE WHEN {_num('fare')} >= 50 THEN 'matched' ELSE 'rest' END AS side, passenger_id, fare FROM passengers"""
FILTER_RANGE_SQL = f"SELECT passenger_id, age FROM passengers WHERE {_num('age')} BETWEEN 0 AND 100"
DROP_NULL_ROWS_SQL = """
SELECT * FROM projects WHERE project_id IS NOT NULL AND user_id IS NOT NULL AND project_type IS NOT NULL
  AND project_name IS NOT NULL AND description IS NOT NULL AND file_name IS NOT NULL AND target_column IS NOT NULL
  AND upload_date IS NOT NULL AND last_modified IS NOT NULL"""
_PASSENGER_COLUMNS = [
    "passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket", "fare", "cabin",
    "embarked", "notes", "boarding_time",
]


def _missing_pred(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in ("age", "fare") else f"{c} IS NULL"


DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {_missing_pred(c)}) / count(*) AS missing_pct, "
    f"100.0 * count(*) FILTER (WHERE {_missing_pred(c)}) / count(*) > 90 AS dropped FROM passengers"
    for c in _PASSENGER_COLUMNS
)
DROP_HIGH_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, count(DISTINCT {c}) > 5 AS dropped "
    "FROM passengers"
    for c in ("name", "sex", "ticket", "cabin", "embarked", "notes")
)
REMOVE_OUTLIERS_SQL = f"""
WITH q AS (SELECT quantile_cont({_num('fare')}, 0.25) AS q1, quantile_cont({_num('fare')}, 0.75) AS q3 FROM passengers)
SELECT passenger_id, fare FROM passengers, q
WHERE {_num('fare')} IS NULL OR NOT ({_num('fare')} < q1 - 1.5 * (q3 - q1) OR {_num('fare')} > q3 + 1.5 * (q3 - q1))"""
IMPUTE_MEAN_SQL = f"SELECT passenger_id, coalesce({_num('age')}, (SELECT avg({_num('age')}) FROM passengers)) AS age FROM passengers"
IMPUTE_MEDIAN_SQL = (
    f"SELECT passenger_id, coalesce({_num('fare')}, (SELECT quantile_cont({_num('fare')}, 0.5) FROM passengers)) "
    "AS fare FROM passengers"
)
IMPUTE_CONSTANT_SQL = "SELECT passenger_id, coalesce(cabin, 'Unknown') AS cabin FROM passengers"
IMPUTE_MODE_SQL = """
SELECT passenger_id, coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL
  GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked FROM passengers"""
_ALL_P = ", ".join(_PASSENGER_COLUMNS)
DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL_P} FROM (SELECT *, row_number() OVER (PARTITION BY {_ALL_P}) AS rn FROM passengers) WHERE rn > 1"""
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM project_reports"
DEDUPE_BY_KEY_SQL = """
SELECT change_id, change_type, file_id, change_date FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY change_date, change_id) AS rn FROM file_changes)
WHERE rn = 1"""
CHANGE_CASE_SQL = "SELECT project_id, lower(project_name) AS project_name FROM projects"
CLEAN_SYMBOLS_SQL = "SELECT passenger_id, trim(regexp_replace(name, '[^A-Za-z0-9_]+', ' ', 'g')) AS name FROM passengers"
CLEANSE_TEXT_SQL = r"""
SELECT project_id, regexp_replace(
  regexp_replace(regexp_replace(regexp_replace(upper(replace(description, 'ß', 'ss')), '\d+', '', 'g'),
    '[^\p{L}\p{M}\p{Nd}_\s]', '', 'g'), '^\s+|\s+$', '', 'g'),
  '\s+', '_', 'g') AS description FROM projects"""
FIND_REPLACE_SQL = r"SELECT passenger_id, regexp_replace(cabin, '([A-G])([0-9]+)', '\1-\2', 'g') AS cabin FROM passengers"
DERIVE_COLUMN_SQL = f"SELECT passenger_id, fare, {_num('fare')} / 2 AS new_column FROM passengers"
DATE_PARTS_SQL = """
SELECT project_id,
  CAST(year(upload_date) AS INTEGER) AS upload_date_0, CAST(day(upload_date) AS INTEGER) AS upload_date_1,
  CAST(month(upload_date) AS INTEGER) AS upload_date_2, CAST(year(last_modified) AS INTEGER) AS last_modified_3,
  CAST(day(last_modified) AS INTEGER) AS last_modified_4, CAST(month(last_modified) AS INTEGER) AS last_modified_5
FROM projects"""
EXPORT_COLUMNS_SQL = "SELECT passenger_id, name, fare FROM passengers"
