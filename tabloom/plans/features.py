"""Feature-engineering jobs: encoders, scalers, principal components, class
balancing, train/test splits and saved transforms, over the uploaded dataset
(``passengers``) and the platform's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, qcol, read_table, work_dir
from tabloom.operators import features, filters, neighbors, sampling

FEATURES = ["pclass", "age", "sib_sp", "parch", "fare"]
#: The project whose feature-engineering session is run and recorded.
SESSION_PROJECT = 1000
SCALED = ["passenger_id", "survived", "pclass", "age", "sib_sp", "parch", "fare"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port of embarkation coded by its place among the sorted ports."""
    df = _t(spark, data_dir, "passengers").select("passenger_id", "embarked")
    return features.encode_ordinal(df, ["embarked"])


def encode_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per module name."""
    return features.encode_dummies(_t(spark, data_dir, "modules"), ["module_name"])


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module names of the action log one-hot encoded with the dictionary fitted on
    the module table; unseen spellings give zeros."""
    params = features.fit_categories(_t(spark, data_dir, "modules"), ["module_name"])
    reports = _t(spark, data_dir, "project_reports").select("project_id", "module_id", "module_name")
    return features.encode_one_hot(reports, ["module_name"], params).select(
        "project_id", "module_id", "module_name_DP", "module_name_EDA", "module_name_FE", "module_name_INIT"
    )


def _scaled(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    df = _t(spark, data_dir, "passengers").select(*SCALED)
    return features.scale(df, kind, target="survived")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "minmax")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "standard")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "robust")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal components of the passenger features, target alongside; the
    fitted means and loadings are saved."""
    out, params = features.pca(_t(spark, data_dir, "passengers"), FEATURES, 2, "survived")
    features.save_params(params, work_dir(spark, "pca_params"))
    return out


def undersample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.undersample(_t(spark, data_dir, "passengers"), "survived", "passenger_id", 42)


def oversample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.oversample(_t(spark, data_dir, "passengers"), "survived", "passenger_id", 42)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes grown to the largest by interpolating towards same-class neighbours."""
    return neighbors.smote(_t(spark, data_dir, "passengers"), FEATURES, "survived", "passenger_id", k=5, seed=42)


def balanced_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded dataset ready for training: missing ages filled from the three nearest
    rows, sex and port of embarkation as 0/1 features, and the smaller class grown.

    Rows without a fare or port are left out. ``features`` holds class, siblings, parents, fare,
    one value for each sex and port as stored, in sorted order, and age. Synthetic rows have no id."""
    df = _t(spark, data_dir, "passengers").select("passenger_id", "survived", "pclass", "sib_sp", "parch", "fare", "age", "sex", "embarked")
    df = df.where("fare is not null and not isnan(fare) and embarked is not null")
    params = features.fit_categories(df, ["sex", "embarked"])
    # Numbered names: categories that differ only in case would clash as column names.
    coded = [(F.col(c) == category).cast("int") for c in ("sex", "embarked") for category, _ in features.category_codes(params, c)]
    base = ["pclass", "sib_sp", "parch", "fare", *[f"is_{i}" for i in range(len(coded))]]
    df = df.select("passenger_id", "survived", "age", *base[:4], *[c.alias(f"is_{i}") for i, c in enumerate(coded)])
    # Written first: Spark's planner is slow with an array over many computed columns.
    full = neighbors.impute_knn(cut_lineage(df, spark, "coded-rows"), "age", "passenger_id", base, k=3)
    real = full.select("passenger_id", F.array(*[qcol(c).cast("double") for c in [*base, "age"]]).alias("features"), "survived")
    real = cut_lineage(real, spark, "training-rows")
    new = neighbors.synthetic_rows(real.select(F.col("survived").alias("_class"), F.col("passenger_id").alias("_key"), F.col("features").alias("_f")))
    new = new.select(F.lit(None).cast("long").alias("passenger_id"), F.col("_f").alias("features"), F.col("_class").alias("survived"), F.lit(True).alias("synthetic"))
    return real.withColumn("synthetic", F.lit(False)).unionByName(new)


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled from the three nearest passengers by class and family size."""
    df = _t(spark, data_dir, "passengers")
    out = neighbors.impute_knn(df, "age", "passenger_id", ["pclass", "sib_sp", "parch"], k=3)
    return out.select("passenger_id", "age")


def train_test_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 75/25 split of the uploaded dataset; features and target of each
    split are written as their own outputs in one pass each."""
    df = _t(spark, data_dir, "passengers")
    tagged = sampling.train_test_split(df, 0.25, "passenger_id", 42)
    path = work_dir(spark, "train_test_split")
    tagged.drop("survived").write.partitionBy("split").parquet(f"{path}/features")
    tagged.select("survived", "split").write.partitionBy("split").parquet(f"{path}/target")
    return tagged


def fit_and_apply_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler (age, fare) and an ordinal encoder (port) once, save
    them, and transform the dataset with the reloaded parameters in a new session."""
    df = _t(spark, data_dir, "passengers")
    path = work_dir(spark, "fitted")
    scaler = features.scaler_params(spark, features.fit_scaler(df, "standard", ["age", "fare"]))
    features.save_params(scaler, f"{path}/scaler")
    features.save_params(features.fit_categories(df, ["embarked"]), f"{path}/categories")
    later = spark.newSession()
    applied = features.apply_fitted(
        read_table(later, data_dir, "passengers"),
        scaler=features.load_params(later, f"{path}/scaler"),
        categories=features.load_params(later, f"{path}/categories"),
    )
    return applied.select("passenger_id", "age_scaled", "fare_scaled", "embarked_code")


def apply_saved_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder, a min-max scaler and two principal components on the passengers who
    boarded before 2024, save them, and apply the reloaded parameters to all others."""
    df = _t(spark, data_dir, "passengers").select("passenger_id", *FEATURES, "sex", "embarked", "survived", "boarding_time")
    old = F.coalesce(F.expr("boarding_time < timestamp_ntz'2024-01-01 00:00:00'"), F.lit(False))
    training, new = df.where(old).drop("boarding_time"), df.where(~old).drop("boarding_time")
    path = work_dir(spark, "preparation")

    def saved(params: DataFrame, name: str) -> DataFrame:
        features.save_params(params, f"{path}/{name}")
        return features.load_params(spark, f"{path}/{name}")

    coded = ["sex", "embarked"]
    categories = saved(features.fit_categories(training, coded), "categories")

    def encoded(df: DataFrame) -> DataFrame:
        """One-hot columns by number: categories may differ in case alone, names may not."""
        out = features.encode_one_hot(df, coded, categories)
        n = len(out.columns) - len(df.columns) + len(coded)
        return out.toDF(*[f"category_{i}" for i in range(n)], *out.columns[n:])

    training = encoded(training)
    training = training.where(~features.any_missing(training, FEATURES))
    columns = [c for c in training.columns if c not in ("passenger_id", "survived")]
    scaler = saved(features.scaler_params(spark, features.fit_scaler(training, "minmax", columns)), "scaler")
    components = saved(features.pca(features.apply_scaler(training, scaler), columns, 2)[1], "components")
    prepared = features.apply_scaler(encoded(new), scaler)
    return features.apply_pca(prepared, components).select("passenger_id", "Col_1", "Col_2", "survived")


def feature_engineering_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feature-engineering session on the uploaded dataset: keep complete rows of
    the model columns, drop categorical columns with more than five values, encode
    the rest as dummies, standardise, reduce to two components, balance the classes
    by undersampling, and add the milestones reached (encoding, scaling, PCA) to the
    project's milestone log."""
    df = _t(spark, data_dir, "passengers").select(
        "passenger_id", "survived", "pclass", "sex", "age", "sib_sp", "parch", "fare", "embarked"
    )
    df = filters.drop_null_rows(df)
    df, _ = filters.drop_high_cardinality(df, 5, spare=["survived"])
    cats = [c for c in ("sex", "embarked") if c in df.columns]
    df = features.encode_dummies(df, cats)
    numeric = [c for c in df.columns if c not in ("passenger_id", "survived")]
    df = features.scale(df, "standard", target="survived", cols=numeric)
    reduced, params = features.pca(df, numeric, 2, "survived", keep=["passenger_id"])
    path = work_dir(spark, "feature_engineering")
    reduced.write.parquet(f"{path}/reduced")
    balanced = sampling.undersample(spark.read.parquet(f"{path}/reduced"), "survived", "passenger_id", 42).drop("passenger_id")
    reached = [(SESSION_PROJECT, 2, "dummies"), (SESSION_PROJECT, 3, "standard"), (SESSION_PROJECT, 4, "2")]
    milestones = spark.createDataFrame(reached, "project_id long, project_action_id int, input string")
    history = _t(spark, data_dir, "project_actions").where(F.col("project_id") == SESSION_PROJECT)
    history.unionByName(milestones.withColumn("current_datetime", F.localtimestamp())).write.parquet(f"{path}/milestones")
    features.save_params(params, f"{path}/pca")
    return balanced


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (tables as views under their names).


def _num(c: str) -> str:
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


ENCODE_ORDINAL_SQL = """
SELECT p.passenger_id, CAST(d.code AS DOUBLE) AS embarked
FROM passengers p LEFT JOIN (
  SELECT embarked, dense_rank() OVER (ORDER BY embarked) - 1 AS code
  FROM (SELECT DISTINCT embarked FROM passengers WHERE embarked IS NOT NULL)) d ON p.embarked = d.embarked"""
_MODULES = ("DP", "EDA", "FE", "INIT")
ENCODE_DUMMIES_SQL = (
    "SELECT "
    + ", ".join(f"CAST(coalesce(module_name = '{m}', false) AS INTEGER) AS module_name_{m}" for m in _MODULES)
    + ", module_id, description FROM modules"
)
ENCODE_ONE_HOT_SQL = (
    "SELECT project_id, module_id, "
    + ", ".join(
        f"CASE WHEN module_name = '{m}' AND '{m}' IN (SELECT module_name FROM modules) THEN 1.0 ELSE 0.0 END "
        f"AS module_name_{m}"
        for m in _MODULES
    )
    + " FROM project_reports"
)
_SCALED_FEATURES = ["passenger_id", "pclass", "age", "sib_sp", "parch", "fare"]


def _scaled_sql(expr) -> str:
    cols = []
    for c in SCALED:
        cols.append("survived" if c == "survived" else f"{expr(c)} AS {c}")
    return "SELECT " + ", ".join(cols) + " FROM passengers"


SCALE_MINMAX_SQL = _scaled_sql(
    lambda c: f"({_num(c)} - (SELECT min({_num(c)}) FROM passengers)) / coalesce(NULLIF((SELECT max({_num(c)}) - "
    f"min({_num(c)}) FROM passengers), 0), 1)"
)
SCALE_STANDARD_SQL = _scaled_sql(
    lambda c: f"({_num(c)} - (SELECT avg({_num(c)}) FROM passengers)) / coalesce(NULLIF((SELECT stddev_pop({_num(c)}) "
    "FROM passengers), 0), 1)"
)
SCALE_ROBUST_SQL = _scaled_sql(
    lambda c: f"({_num(c)} - (SELECT quantile_cont({_num(c)}, 0.5) FROM passengers)) / coalesce(NULLIF((SELECT "
    f"quantile_cont({_num(c)}, 0.75) - quantile_cont({_num(c)}, 0.25) FROM passengers), 0), 1)"
)
FIT_AND_APPLY_TRANSFORMS_SQL = f"""
SELECT p.passenger_id,
  ({_num('age')} - s.ma) / coalesce(NULLIF(s.sa, 0), 1) AS age_scaled,
  ({_num('fare')} - s.mf) / coalesce(NULLIF(s.sf, 0), 1) AS fare_scaled,
  CAST(d.code AS DOUBLE) AS embarked_code
FROM passengers p
CROSS JOIN (SELECT avg({_num('age')}) AS ma, stddev_pop({_num('age')}) AS sa,
                   avg({_num('fare')}) AS mf, stddev_pop({_num('fare')}) AS sf FROM passengers) s
LEFT JOIN (SELECT embarked, dense_rank() OVER (ORDER BY embarked) - 1 AS code
           FROM (SELECT DISTINCT embarked FROM passengers WHERE embarked IS NOT NULL)) d ON p.embarked = d.embarked"""
