"""Exploratory jobs over an uploaded dataset (``passengers``) and the platform's own
tables: profiles, missing values, outliers, correlations, distributions, ordered
statistics and chart data. Each job takes a Spark session and the folder holding
the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import read_table
from tabloom.functions.text import text_columns as find_text_columns
from tabloom.operators import aggregates, charts, correlation, ordering, outliers, profile, windows
from tabloom.operators.columns import select_by_kind

PASSENGER_NUMERIC = ["passenger_id", "survived", "pclass", "age", "sib_sp", "parch", "fare"]
FILE_ORDER = ["uploaded_at", "file_id"]
FILE_NUMERIC = ["file_id", "project_id", "file_number", "size_bytes"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the uploaded dataset, in table order."""
    return select_by_kind(passengers(spark, data_dir), "numeric")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview page: type, missing and distinct counts and five-number summary
    per column."""
    return profile.dataset_profile(passengers(spark, data_dir))


def data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: min, quartiles, max and distinct count."""
    return profile.summary(passengers(spark, data_dir))


def dtype_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: Spark type and missing cells."""
    return profile.dtype_report(passengers(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, most missing first, with fill candidates."""
    return profile.missing_report(passengers(spark, data_dir))


def outlier_report_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded IQR fences and outlier counts per numeric column."""
    return outliers.outlier_report_iqr(passengers(spark, data_dir), PASSENGER_NUMERIC)


def outlier_report_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and |z| > 3 counts per numeric column."""
    return outliers.outlier_report_zscore(passengers(spark, data_dir), PASSENGER_NUMERIC)


def outlier_values_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares outside the unrounded 1.5 IQR fences, with their counts."""
    return outliers.outlier_values(passengers(spark, data_dir), "fare", "iqr")


def outlier_values_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages more than three deviations from the mean, with their counts."""
    return outliers.outlier_values(passengers(spark, data_dir), "age", "zscore")


def top_outlier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three columns with the most IQR outliers."""
    return outliers.top_outlier_columns(passengers(spark, data_dir), "iqr", 3, PASSENGER_NUMERIC)


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the numeric columns (also the heatmap's data)."""
    return correlation.corr_pearson(passengers(spark, data_dir), PASSENGER_NUMERIC)


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix of the numeric columns."""
    return correlation.corr_spearman(passengers(spark, data_dir), PASSENGER_NUMERIC)


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b matrix of the numeric columns, exact over all row pairs."""
    return correlation.corr_kendall(passengers(spark, data_dir), PASSENGER_NUMERIC)


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance matrix of the numeric columns."""
    return correlation.covariance(passengers(spark, data_dir), PASSENGER_NUMERIC)


def high_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with |r| > 0.3 against an earlier column."""
    return correlation.high_correlation(passengers(spark, data_dir), 0.3, PASSENGER_NUMERIC)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per port of embarkation."""
    return aggregates.value_counts(passengers(spark, data_dir), "embarked")


def value_counts_share_of_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance by port, as shares of all passengers, those without a port included."""
    return aggregates.value_counts(passengers(spark, data_dir), "embarked", of_all_rows=True)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the action log."""
    return aggregates.row_count(read_table(spark, data_dir, "project_reports"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct module names of the action log, as stored."""
    return aggregates.distinct_values(read_table(spark, data_dir, "project_reports"), "module_name")


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every column of the action log."""
    return aggregates.approx_distinct_values(read_table(spark, data_dir, "project_reports"), 0.01)


def approx_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric column."""
    return aggregates.approx_quantile_summary(passengers(spark, data_dir), PASSENGER_NUMERIC)


def text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns holding free text in the first row by passenger id."""
    return find_text_columns(passengers(spark, data_dir), ["passenger_id"])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare histogram with 20 bins."""
    return charts.histogram(passengers(spark, data_dir), "fare", 20)


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per age bin divided by bin width, per survival class."""
    return charts.density_histogram(passengers(spark, data_dir), "age", "fare", "survived", 30)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare box plot per class."""
    return charts.box_stats(passengers(spark, data_dir), "fare", "pclass")


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age density curve on 100 points."""
    return charts.kde(passengers(spark, data_dir), "age", 100)


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age against fare on a 50 x 50 grid, per survival class."""
    return charts.scatter_grid(passengers(spark, data_dir), ["age", "fare"], "survived", 50)


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare over boarding time thinned to 500 buckets."""
    return charts.line_series(passengers(spark, data_dir), "boarding_time", "fare", 500)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_files")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row rolling mean of the file registry's numeric columns by upload time."""
    return windows.rolling_mean(_files(spark, data_dir), 3, FILE_ORDER, FILE_NUMERIC)


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row rolling sample deviation, as :func:`rolling_mean`."""
    return windows.rolling_std(_files(spark, data_dir), 3, FILE_ORDER, FILE_NUMERIC)


def expanding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sums by upload time."""
    return windows.expanding_sum(_files(spark, data_dir), FILE_ORDER, FILE_NUMERIC)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional change from the previous file by upload time."""
    return windows.pct_change(_files(spark, data_dir), FILE_ORDER, FILE_NUMERIC)


def rank_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ranks of the registry's numeric columns, keyed by the original file id."""
    files = _files(spark, data_dir).withColumn("file_key", F.col("file_id"))
    return windows.rank_average(files, FILE_NUMERIC, keep=["file_key"])


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects ordered by owner (NULL last), then id."""
    return ordering.sort_rows(read_table(spark, data_dir, "projects"), ["user_id", "project_id"], True)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten changes by change id."""
    return ordering.head(read_table(spark, data_dir, "file_changes"), 10, ["change_id"])


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last ten changes by change id."""
    return ordering.tail(read_table(spark, data_dir, "file_changes"), 10, ["change_id"])


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names) for the jobs above
# whose result SQL can state.


def _num(c: str) -> str:
    """A column as a double with NaN as NULL."""
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


def _iqr_part(c: str) -> str:
    filled = f"coalesce({_num(c)}, (SELECT avg({_num(c)}) FROM passengers))"
    return f"""SELECT '{c}' AS column_name, iqr, uf AS upper_fence, lf AS lower_fence,
  CAST(count(*) FILTER (WHERE x > uf) AS BIGINT) AS upper_count,
  CAST(count(*) FILTER (WHERE x < lf) AS BIGINT) AS lower_count
FROM (SELECT {filled} AS x FROM passengers) f,
  (SELECT iqr, round_even(q3 + 1.5 * iqr, 0) AS uf, round_even(q1 - 1.5 * iqr, 0) AS lf
   FROM (SELECT round_even(q3 - q1, 0) AS iqr, q1, q3
         FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
               FROM (SELECT {filled} AS x FROM passengers)))) fe
GROUP BY iqr, uf, lf"""


OUTLIER_REPORT_IQR_SQL = (
    "SELECT column_name, iqr, upper_fence, lower_fence, upper_count, lower_count, "
    "upper_count + lower_count AS total, "
    "round_even(100.0 * (upper_count + lower_count) / (SELECT count(*) FROM passengers), 2) AS outlier_pct FROM ("
    + " UNION ALL ".join(_iqr_part(c) for c in PASSENGER_NUMERIC)
    + ")"
)


def _z_part(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, m AS mean, s AS std,
  CAST(CASE WHEN s > 0 THEN count(*) FILTER (WHERE (x - m) / s > 3) ELSE 0 END AS BIGINT) AS upper_count,
  CAST(CASE WHEN s > 0 THEN count(*) FILTER (WHERE (x - m) / s < -3) ELSE 0 END AS BIGINT) AS lower_count
FROM (SELECT {_num(c)} AS x FROM passengers) t,
  (SELECT avg({_num(c)}) AS m, stddev_pop({_num(c)}) AS s FROM passengers) st
GROUP BY m, s"""


OUTLIER_REPORT_ZSCORE_SQL = (
    "SELECT column_name, mean, std, upper_count, lower_count, upper_count + lower_count AS total, "
    "round_even(100.0 * (upper_count + lower_count) / (SELECT count(*) FROM passengers), 2) AS outlier_pct FROM ("
    + " UNION ALL ".join(_z_part(c) for c in PASSENGER_NUMERIC)
    + ")"
)

OUTLIER_VALUES_IQR_SQL = f"""
WITH v AS (SELECT {_num('fare')} AS fare FROM passengers),
q AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM v)
SELECT fare, CAST(count(*) AS BIGINT) AS count FROM v, q
WHERE fare < q1 - 1.5 * (q3 - q1) OR fare > q3 + 1.5 * (q3 - q1)
GROUP BY fare"""

OUTLIER_VALUES_ZSCORE_SQL = f"""
WITH v AS (SELECT {_num('age')} AS age FROM passengers),
s AS (SELECT avg(age) AS m, stddev_pop(age) AS sd FROM v)
SELECT age, CAST(count(*) AS BIGINT) AS count FROM v, s
WHERE sd > 0 AND abs((age - m) / sd) > 3
GROUP BY age"""

TOP_OUTLIER_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, column_name) AS INTEGER) AS position, column_name, total
FROM ({OUTLIER_REPORT_IQR_SQL}) ORDER BY total DESC, column_name LIMIT 3"""


def _pearson(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN var_samp({_num(a)}) > 0 THEN 1.0 END"
    x, y = _num(a), _num(b)
    return f"regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


CORR_PEARSON_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({_pearson(a, b)} AS DOUBLE) AS value FROM passengers"
    for a in PASSENGER_NUMERIC
    for b in PASSENGER_NUMERIC
)

COVARIANCE_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST("
    + (f"var_samp({_num(a)})" if a == b else f"covar_samp({_num(a)}, {_num(b)})")
    + " AS DOUBLE) AS value FROM passengers"
    for a in PASSENGER_NUMERIC
    for b in PASSENGER_NUMERIC
)

HIGH_CORRELATION_SQL = (
    "WITH m AS (" + CORR_PEARSON_SQL + "), o AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', {i})" for i, c in enumerate(PASSENGER_NUMERIC))
    + ") t(name, ord)) SELECT DISTINCT m.col_b AS column_name FROM m JOIN o a ON a.name = m.col_a "
    "JOIN o b ON b.name = m.col_b WHERE a.ord < b.ord AND abs(m.value) > 0.3"
)

SELECT_NUMERIC_COLUMNS_SQL = "SELECT passenger_id, survived, pclass, age, sib_sp, parch, fare FROM passengers"

VALUE_COUNTS_SQL = """
SELECT embarked, CAST(count(*) AS BIGINT) AS count, count(*) / sum(count(*)) OVER () AS share
FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked"""

VALUE_COUNTS_SHARE_OF_ROWS_SQL = """
SELECT embarked, count(*) AS count, count(*) / (SELECT count(*) FROM passengers) AS share
FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked"""

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count FROM project_reports"

DISTINCT_VALUES_SQL = "SELECT DISTINCT module_name FROM project_reports WHERE module_name IS NOT NULL"

HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_num('fare')} AS x FROM passengers),
r AS (SELECT min(x) AS a, max(x) AS b, (max(x) - min(x)) / 20 AS w FROM v),
c AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((x - a) / w) AS INTEGER) + 1, 20) END AS bin,
             count(*) AS n
      FROM v, r WHERE x IS NOT NULL GROUP BY 1)
SELECT g.bin, a + (g.bin - 1) * w AS lo, a + g.bin * w AS hi, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin"""

DENSITY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT survived, {_num('age')} AS x, {_num('fare')} AS y FROM passengers),
k AS (SELECT * FROM v WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT min(x) AS a, (max(x) - min(x)) / 30 AS w FROM k),
b AS (SELECT survived, CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((x - a) / w) AS INTEGER) + 1, 30) END AS bin, y, a, w
      FROM k, r)
SELECT survived, bin, a + (bin - 1) * w AS lo, a + bin * w AS hi, sum(y) / NULLIF(w, 0) AS value
FROM b GROUP BY survived, bin, a, w"""

BOX_STATS_SQL = f"""
WITH v AS (SELECT pclass, {_num('fare')} AS x FROM passengers),
q AS (SELECT pclass, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v WHERE x IS NOT NULL GROUP BY pclass)
SELECT q.pclass, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM v JOIN q ON v.pclass IS NOT DISTINCT FROM q.pclass WHERE x IS NOT NULL
GROUP BY q.pclass, q1, median, q3"""

KDE_CURVE_SQL = f"""
WITH v AS (SELECT {_num('age')} AS x FROM passengers),
k AS (SELECT x FROM v WHERE x IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS a, max(x) AS b, stddev_samp(x) AS sd FROM k),
g AS (SELECT CAST(range AS INTEGER) AS point, a + range * (b - a) / 99 AS gx FROM range(0, 100), s)
SELECT point, gx AS x,
  sum(exp(-pow((gx - k.x) / (sd * pow(n, -0.2)), 2) / 2)) / (n * sd * pow(n, -0.2) * sqrt(2 * pi())) AS density
FROM g, k, s GROUP BY point, gx, n, sd"""

SCATTER_GRID_SQL = f"""
WITH v AS (SELECT survived, {_num('age')} AS x, {_num('fare')} AS y FROM passengers),
k AS (SELECT * FROM v WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT min(x) AS ax, (max(x) - min(x)) / 50 AS wx, min(y) AS ay, (max(y) - min(y)) / 50 AS wy FROM k)
SELECT survived,
  CASE WHEN wx = 0 THEN 1 ELSE least(CAST(floor((x - ax) / wx) AS INTEGER) + 1, 50) END AS x_bin,
  CASE WHEN wy = 0 THEN 1 ELSE least(CAST(floor((y - ay) / wy) AS INTEGER) + 1, 50) END AS y_bin,
  CAST(count(*) AS BIGINT) AS count
FROM k, r GROUP BY 1, 2, 3"""

LINE_SERIES_SQL = f"""
WITH v AS (SELECT epoch_us(boarding_time) AS x, {_num('fare')} AS y FROM passengers),
k AS (SELECT * FROM v WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT min(x) AS a, max(x) - min(x) AS span FROM k),
b AS (SELECT CASE WHEN span = 0 THEN 1 ELSE least(CAST((x - a) * 500 // span AS INTEGER) + 1, 500) END AS bucket, x, y
      FROM k, r)
SELECT bucket, first(y ORDER BY x, y) AS first_y, last(y ORDER BY x, y) AS last_y, min(y) AS min_y, max(y) AS max_y
FROM b GROUP BY bucket"""

_FILE_ORDERED = """(SELECT row_number() OVER (ORDER BY uploaded_at, file_id) AS row_position,
  CAST(file_id AS DOUBLE) AS file_id, CAST(project_id AS DOUBLE) AS project_id,
  CAST(file_number AS DOUBLE) AS file_number, CAST(size_bytes AS DOUBLE) AS size_bytes FROM dataset_files)"""


def _rolling_sql(fn: str) -> str:
    cols = ", ".join(
        f"CASE WHEN count({c}) OVER w = 3 THEN {fn}({c}) OVER w END AS {c}" for c in FILE_NUMERIC
    )
    return (
        f"SELECT row_position, {cols} FROM {_FILE_ORDERED} "
        "WINDOW w AS (ORDER BY row_position ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
    )


ROLLING_MEAN_SQL = _rolling_sql("avg")
ROLLING_STD_SQL = _rolling_sql("stddev_samp")
EXPANDING_SUM_SQL = (
    "SELECT row_position, "
    + ", ".join(f"sum({c}) OVER w AS {c}" for c in FILE_NUMERIC)
    + f" FROM {_FILE_ORDERED} WINDOW w AS (ORDER BY row_position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
PCT_CHANGE_SQL = (
    "WITH f AS (SELECT row_position, "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in FILE_NUMERIC)
    + f" FROM {_FILE_ORDERED} WINDOW w AS (ORDER BY row_position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT row_position, "
    + ", ".join(f"{c} / NULLIF(lag({c}) OVER (ORDER BY row_position), 0) - 1 AS {c}" for c in FILE_NUMERIC)
    + " FROM f"
)
RANK_AVERAGE_SQL = (
    "SELECT file_id AS file_key, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE CAST(rank() OVER (ORDER BY {c}) AS DOUBLE) "
        f"+ (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 END AS {c}"
        for c in FILE_NUMERIC
    )
    + " FROM dataset_files"
)

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS LAST, project_id) AS position, * FROM projects"""

HEAD_ROWS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY change_id) AS position, * FROM file_changes) WHERE position <= 10"""

TAIL_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY change_id) AS position, change_id, change_type, file_id, change_date
FROM (SELECT * FROM file_changes ORDER BY change_id DESC LIMIT 10)"""

_PASSENGER_TYPES = [
    ("passenger_id", "bigint"), ("survived", "int"), ("pclass", "int"), ("name", "string"), ("sex", "string"),
    ("age", "double"), ("sib_sp", "int"), ("parch", "int"), ("ticket", "string"), ("fare", "double"),
    ("cabin", "string"), ("embarked", "string"), ("notes", "string"), ("boarding_time", "timestamp_ntz"),
]


def _value(c: str, t: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if t == "double" else c


def _profile_part(pos: int, c: str, t: str) -> str:
    v = _value(c, t)
    if t in ("bigint", "int", "double"):
        stats = [f"min({v})", f"quantile_cont({v}, 0.25)", f"quantile_cont({v}, 0.5)", f"quantile_cont({v}, 0.75)", f"max({v})"]
    else:
        stats = ["NULL"] * 5
    named = ", ".join(f"CAST({e} AS DOUBLE) AS {a}" for e, a in zip(stats, ("min", "q1", "median", "q3", "max")))
    return (
        f"SELECT {pos} AS ord, '{c}' AS column_name, '{t}' AS data_type, "
        f"CAST(count(*) FILTER (WHERE {v} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(DISTINCT {v}) AS BIGINT) AS distinct_count, {named}, CAST(count(*) AS BIGINT) AS row_count "
        "FROM passengers"
    )


DATASET_PROFILE_SQL = (
    "SELECT column_name, data_type, null_count, distinct_count, min, q1, median, q3, max, row_count FROM ("
    + " UNION ALL ".join(_profile_part(i, c, t) for i, (c, t) in enumerate(_PASSENGER_TYPES))
    + ")"
)


def _missing_part(pos: int, c: str, t: str) -> str:
    v = _value(c, t)
    numeric = t in ("bigint", "int", "double")
    text = f"strftime({v}, '%Y-%m-%d %H:%M:%S.%f')" if t == "timestamp_ntz" else f"CAST({v} AS VARCHAR)"
    mean = f"round_even(avg({v}), 2)" if numeric else "NULL::DOUBLE"
    median = f"round_even(quantile_cont({v}, 0.5), 2)" if numeric else "NULL::DOUBLE"
    mode = (
        f"(SELECT {text} FROM passengers WHERE {v} IS NOT NULL GROUP BY {v} ORDER BY count(*) DESC, {v} LIMIT 1)"
    )
    return (
        f"SELECT {pos} AS ord, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {v} IS NULL) AS BIGINT) AS "
        f"missing_count, 100.0 * count(*) FILTER (WHERE {v} IS NULL) / count(*) AS missing_pct, {mean} AS mean, "
        f"{median} AS median, {mode} AS mode, '{t}' AS data_type FROM passengers"
    )


MISSING_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY missing_count DESC, ord) AS INTEGER) AS position, column_name, "
    "missing_count, missing_pct, mean, median, mode, data_type FROM ("
    + " UNION ALL ".join(_missing_part(i, c, t) for i, (c, t) in enumerate(_PASSENGER_TYPES))
    + ") WHERE missing_count > 0"
)

_STRING_COLUMNS = [c for c, t in _PASSENGER_TYPES if t == "string"]

TEXT_COLUMNS_SQL = (
    "WITH f AS (SELECT * FROM passengers ORDER BY passenger_id LIMIT 1) SELECT column_name FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, len(list_filter(regexp_split_to_array(coalesce({c}, ''), '\\s+'), lambda x: x <> '')) AS n FROM f"
        for c in _STRING_COLUMNS
    )
    + ") WHERE n > 2"
)

DATA_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({_value(c, t)}) AS DOUBLE) AS min, quantile_cont({_value(c, t)}, 0.25) AS q1, "
    f"quantile_cont({_value(c, t)}, 0.5) AS median, quantile_cont({_value(c, t)}, 0.75) AS q3, "
    f"CAST(max({_value(c, t)}) AS DOUBLE) AS max, CAST(count(DISTINCT {_value(c, t)}) AS BIGINT) AS distinct_count FROM passengers"
    for c, t in sorted(_PASSENGER_TYPES)
    if t in ("bigint", "int", "double")
)

DTYPE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(*) FILTER (WHERE {_value(c, t)} IS NULL) AS BIGINT) "
    "AS null_count FROM passengers"
    for c, t in _PASSENGER_TYPES
)
