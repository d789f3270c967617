"""Feature engineering: imputation, encoding, scaling and principal components.

Each transform has two steps. *Fit* is one aggregate that yields a small parameter
table (a mean per column, a category dictionary, a scaler's centre and scale, PCA's
means and loadings). *Apply* is a single projection with those parameters as
literals, fused into whole-stage code generation. Parameter tables can be saved as
Parquet and applied later to other tables (:func:`save_params`,
:func:`apply_fitted`)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.core import field_type, is_missing, numeric_columns, present, qcol, require_columns, with_position
from tabloom.operators.outliers import fit_moments, fit_quantiles
from tabloom.operators.profile import modes


# ---------------------------------------------------------------------------
# Imputation


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing values of numeric ``cols`` become the column mean (as doubles)."""
    require_columns(df, cols)
    moments = fit_moments(df, cols)
    return df.withColumns(
        {c: F.coalesce(present(df, c).cast("double"), F.lit(moments[c][0]).cast("double")) for c in cols}
    )


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing values become the linearly interpolated median of the column."""
    require_columns(df, cols)
    med = fit_quantiles(df, cols, [0.5])
    return df.withColumns(
        {c: F.coalesce(present(df, c).cast("double"), F.lit(med[c][0.5]).cast("double")) for c in cols}
    )


def impute_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Missing values become ``value``: a number, a new category label or an existing
    one. Empty strings are values, not missing."""
    require_columns(df, [col])
    dtype = field_type(df, col)
    return df.withColumn(col, F.coalesce(present(df, col), F.lit(value).cast(dtype)))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing values become the most frequent value, the smallest on ties."""
    require_columns(df, cols)
    found = {r["column_name"]: r["mode"] for r in modes(df, cols).collect()}
    out = {}
    for c in cols:
        dtype = field_type(df, c)
        fill = F.lit(found.get(c))
        if isinstance(dtype, T.TimestampNTZType):
            fill = F.to_timestamp_ntz(fill, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif isinstance(dtype, T.TimestampType):
            fill = F.to_timestamp(fill, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            fill = fill.cast(dtype)
        out[c] = F.coalesce(present(df, c), fill)
    return df.withColumns(out)


# ---------------------------------------------------------------------------
# Category dictionaries and encoders


def fit_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, category, code)``: each column's distinct non-null values as
    stored, sorted by code point, coded 0.0, 1.0, ..."""
    require_columns(df, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("category")) for c in cols])
    distinct = df.select(F.inline(pairs)).where(F.col("category").isNotNull()).distinct()
    placed = with_position(distinct, ["category"], "code", by=["column_name"])
    return placed.withColumn("code", (F.col("code") - 1).cast("double"))


def category_codes(params: DataFrame, col: str) -> list[tuple[str, float]]:
    rows = params.where(F.col("column_name") == col).select("category", "code").orderBy("code").collect()
    return [(r["category"], r["code"]) for r in rows]


def _lookup(df: DataFrame, col: str, params: DataFrame, out_name: str) -> DataFrame:
    """Replace ``col`` by its code; unknown values and NULL give NULL. Spark broadcasts the
    dictionary if it is small."""
    table = params.where(F.col("column_name") == col).select(
        F.col("category").alias("_cat"), F.col("code").alias("_code")
    )
    joined = df.join(table, qcol(col).cast("string") == F.col("_cat"), "left")
    return joined.withColumn(out_name, F.col("_code")).drop("_cat", "_code")


def encode_ordinal(df: DataFrame, cols: Sequence[str], params: DataFrame | None = None) -> DataFrame:
    """Each category replaced by its 0-based position among the sorted categories, as
    a double; NULL stays NULL."""
    params = params if params is not None else fit_categories(df, cols)
    out = df
    for c in cols:
        out = _lookup(out, c, params, c)
    return out


def encode_dummies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One 0/1 integer column ``<col>_<category>`` per category (sorted), none dropped;
    the source columns are replaced and the dummies come first. Boolean columns pass
    through unchanged."""
    require_columns(df, cols)
    todo = [c for c in cols if not isinstance(field_type(df, c), T.BooleanType)]
    params = fit_categories(df, todo) if todo else None
    dummies = []
    for c in todo:
        for cat, _ in category_codes(params, c):
            dummies.append(F.coalesce(qcol(c).cast("string") == F.lit(cat), F.lit(False)).cast("int").alias(f"{c}_{cat}"))
    rest = [qcol(c) for c in df.columns if c not in todo]
    return df.select(*dummies, *rest)


def encode_one_hot(df: DataFrame, cols: Sequence[str], params: DataFrame) -> DataFrame:
    """Fitted one-hot columns ``<col>_<category>`` as 1.0/0.0 from a saved dictionary;
    a value not in the dictionary (or NULL) gives zeros. Replaces the source columns
    and puts the encoded columns first."""
    require_columns(df, cols)
    encoded = []
    for c in cols:
        for cat, _ in category_codes(params, c):
            encoded.append(
                F.coalesce(qcol(c).cast("string") == F.lit(cat), F.lit(False)).cast("double").alias(f"{c}_{cat}")
            )
    rest = [qcol(c) for c in df.columns if c not in cols]
    return df.select(*encoded, *rest)


# ---------------------------------------------------------------------------
# Scalers


def fit_scaler(df: DataFrame, kind: str, cols: Sequence[str]) -> list[tuple[str, str, float | None, float | None]]:
    """``[(kind, column, centre, scale)]`` for ``minmax``, ``standard`` or ``robust``.
    A zero scale becomes 1 (minmax then maps a constant column to 0)."""
    require_columns(df, cols)
    out = []
    if kind == "minmax":
        row = df.agg(
            *[F.min(present(df, c).cast("double")).alias(f"mn{i}") for i, c in enumerate(cols)],
            *[F.max(present(df, c).cast("double")).alias(f"mx{i}") for i, c in enumerate(cols)],
        ).first()
        for i, c in enumerate(cols):
            lo, hi = row[f"mn{i}"], row[f"mx{i}"]
            scale = None if lo is None else (hi - lo) or 1.0
            out.append((kind, c, lo, scale))
    elif kind == "standard":
        m = fit_moments(df, cols)
        for c in cols:
            mean, std, _ = m[c]
            out.append((kind, c, mean, None if mean is None else (std or 1.0)))
    elif kind == "robust":
        q = fit_quantiles(df, cols, [0.25, 0.5, 0.75])
        for c in cols:
            q1, med, q3 = q[c][0.25], q[c][0.5], q[c][0.75]
            out.append((kind, c, med, None if med is None else ((q3 - q1) or 1.0)))
    else:
        raise ValueError("kind must be minmax, standard or robust")
    return out


def scaler_params(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "kind string, column_name string, center double, scale double")


def _scaled(df: DataFrame, c: str, center, scale) -> Column:
    if center is None or scale is None:
        return F.lit(None).cast("double")
    return (present(df, c).cast("double") - F.lit(float(center))) / F.lit(float(scale))


def scale(df: DataFrame, kind: str, target: str | None = None, cols: Sequence[str] | None = None) -> DataFrame:
    """Scale every numeric column except ``target`` in place: ``minmax`` to [0, 1],
    ``standard`` to mean 0 and population deviation 1, ``robust`` by median and
    interquartile range. Missing values stay NULL."""
    cols = list(cols) if cols is not None else numeric_columns(df, exclude=[target] if target else [])
    params = fit_scaler(df, kind, cols)
    return df.withColumns({c: _scaled(df, c, center, sc) for _, c, center, sc in params})


def scale_minmax(df: DataFrame, target: str | None = None) -> DataFrame:
    return scale(df, "minmax", target)


def scale_standard(df: DataFrame, target: str | None = None) -> DataFrame:
    return scale(df, "standard", target)


def scale_robust(df: DataFrame, target: str | None = None) -> DataFrame:
    return scale(df, "robust", target)


# ---------------------------------------------------------------------------
# Principal components


def any_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    """True where any of ``cols`` is NULL or NaN."""
    out = F.lit(False)
    for c in cols:
        out = out | is_missing(df, c)
    return out


def fit_pca(df: DataFrame, features: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and the top ``k`` unit eigenvectors (as rows) of the features' covariance
    matrix over complete rows, each signed so its largest-magnitude entry is
    positive. One aggregate gives the means, a second the sums of centred products."""
    require_columns(df, features)
    d = len(features)
    complete = df.where(~any_missing(df, features))
    vals = [present(df, c).cast("double") for c in features]
    first = complete.agg(F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)]).first()
    means = np.array([first[f"m{i}"] or 0.0 for i in range(d)])
    centred = complete.select(*[(v - F.lit(float(m))).alias(f"x{i}") for i, (v, m) in enumerate(zip(vals, means))])
    row = centred.agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (row[f"c{i}_{j}"] or 0.0) / max(1, first["n"] - 1)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:k]
    comps = v[:, order].T
    for r in range(comps.shape[0]):
        if comps[r, np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    return means, comps


def pca(
    df: DataFrame, features: Sequence[str], k: int, target: str | None = None, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Centred projections ``Col_1 .. Col_k`` of the complete rows on the top k
    components, with ``target`` and the columns in ``keep`` alongside; also returns the
    fitted parameters as a table ``(component, column_name, mean, loading)``."""
    means, comps = fit_pca(df, features, k)
    rows = [(r + 1, c, float(means[i]), float(comp[i])) for r, comp in enumerate(comps) for i, c in enumerate(features)]
    params = df.sparkSession.createDataFrame(rows, "component int, column_name string, mean double, loading double")
    complete = df.where(~any_missing(df, features))
    others = [qcol(c) for c in [*([target] if target else []), *keep]]
    return complete.select(*_projections(df, rows), *others), params


def _projections(df: DataFrame, rows: Sequence[tuple]) -> list[Column]:
    """``Col_1``, ``Col_2`` ... from (component, column_name, mean, loading)."""
    sums: dict[int, Column] = {}
    for component, c, mean, loading in sorted(rows):
        part = (present(df, c).cast("double") - F.lit(mean)) * F.lit(loading)
        sums[component] = sums[component] + part if component in sums else part
    return [total.alias(f"Col_{k}") for k, total in sums.items()]


def apply_pca(df: DataFrame, params: DataFrame) -> DataFrame:
    """``df`` with its projections on saved components; NULL where a feature is missing."""
    rows = [tuple(r) for r in params.select("component", "column_name", "mean", "loading").collect()]
    return df.select("*", *_projections(df, rows))


# ---------------------------------------------------------------------------
# Saved parameters


def save_params(params: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a parameter table as Parquet (one small file)."""
    params.coalesce(1).write.mode(mode).parquet(path)


def load_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def apply_scaler(df: DataFrame, params: DataFrame, suffix: str = "") -> DataFrame:
    """Apply saved scaler rows ``(kind, column_name, center, scale)`` as one projection."""
    rows = params.collect()
    return df.withColumns({r["column_name"] + suffix: _scaled(df, r["column_name"], r["center"], r["scale"]) for r in rows})


def apply_fitted(
    df: DataFrame,
    scaler: DataFrame | None = None,
    categories: DataFrame | None = None,
    suffix_scaled: str = "_scaled",
    suffix_code: str = "_code",
) -> DataFrame:
    """Transform a table with reloaded parameters: scaled copies ``<col>_scaled`` and
    ordinal codes ``<col>_code``."""
    out = df
    if scaler is not None:
        out = apply_scaler(out, scaler, suffix_scaled)
    if categories is not None:
        for c in [r["column_name"] for r in categories.select("column_name").distinct().collect()]:
            out = _lookup(out, c, categories, c + suffix_code)
    return out
