"""Correlation and covariance matrices over pairwise-complete rows, in long form
``(col_a, col_b, value)``.

Pearson and covariance are one aggregate over the table, whatever the number of
pairs. Spearman and Kendall work on one table of counted values per column, which also
counts the rows where the other columns are present, so no column is sorted once for
each of its pairs. Kendall's tau-b counts concordant and discordant pairs exactly
without visiting all pairs: see :func:`corr_kendall`."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, numeric_columns, present, require_columns, work_dir

#: Most value ranges per column.
MAX_RANGES = 256


def _pairs(cols: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]


def pair_moments(df: DataFrame, cols: Sequence[str]) -> dict[tuple[int, int], tuple[int, float, float, float]]:
    """``{(i, j): (n, sxx, syy, sxy)}`` for every pair ``i <= j`` of ``cols`` over the
    rows where both values are present: the count and the centred sums of squares
    and products.

    Two passes of plain sums (means first, then centred sums with the means as
    literals) keep the sums numerically stable and compile into one generated loop
    per pass; the results are parameter-sized."""
    vals = [present(df, c).cast("double") for c in cols]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    first = []
    for i, j in pairs:
        both = vals[i].isNotNull() & vals[j].isNotNull()
        first += [
            F.count_if(both).alias(f"n{i}_{j}"),
            F.sum(F.when(both, vals[i])).alias(f"x{i}_{j}"),
            F.sum(F.when(both, vals[j])).alias(f"y{i}_{j}"),
            # Rounding can give a constant column a sum of squares above 0.
            (F.min(F.when(both, vals[i])) < F.max(F.when(both, vals[i]))).alias(f"v{i}_{j}"),
            (F.min(F.when(both, vals[j])) < F.max(F.when(both, vals[j]))).alias(f"w{i}_{j}"),
        ]
    r1 = df.agg(*first).first()
    means = {}
    for i, j in pairs:
        n = r1[f"n{i}_{j}"]
        means[(i, j)] = (n, (r1[f"x{i}_{j}"] or 0.0) / n if n else 0.0, (r1[f"y{i}_{j}"] or 0.0) / n if n else 0.0)
    second = []
    for i, j in pairs:
        _, mx, my = means[(i, j)]
        both = vals[i].isNotNull() & vals[j].isNotNull()
        dx = F.when(both, vals[i] - F.lit(mx))
        dy = F.when(both, vals[j] - F.lit(my))
        second += [
            F.sum(dx * dx).alias(f"a{i}_{j}"),
            F.sum(dy * dy).alias(f"b{i}_{j}"),
            F.sum(dx * dy).alias(f"c{i}_{j}"),
        ]
    r2 = df.agg(*second).first()
    out = {}
    for i, j in pairs:
        varies, other_varies = r1[f"v{i}_{j}"], r1[f"w{i}_{j}"]
        sxx, syy, sxy = (r2[f"{k}{i}_{j}"] or 0.0 for k in "abc")
        out[(i, j)] = (means[(i, j)][0], sxx * bool(varies), syy * bool(other_varies), sxy * bool(varies and other_varies))
    return out


def _matrix(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    """All ordered pairs ``(col_a, col_b, value)`` from ``value(i, j)`` with i <= j."""
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            rows.append((a, b, value(min(i, j), max(i, j))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, value double")


def corr_pearson(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over the rows where
    both are present; NULL for fewer than two rows or a constant column; the
    diagonal is 1 where defined."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols)
    m = pair_moments(df, cols)

    def value(i, j):
        n, sxx, syy, sxy = m[(i, j)]
        if n < 2 or sxx <= 0 or syy <= 0:
            return None
        return 1.0 if i == j else sxy / math.sqrt(sxx * syy)

    return _matrix(df, cols, value)


def covariance(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Sample covariance (divisor n - 1) of every ordered pair over the rows where
    both are present; NULL for fewer than two rows."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols)
    m = pair_moments(df, cols)

    def value(i, j):
        n, sxx, _, sxy = m[(i, j)]
        if n < 2:
            return None
        return sxx / (n - 1) if i == j else sxy / (n - 1)

    return _matrix(df, cols, value)


def high_correlation(df: DataFrame, threshold: float, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns whose absolute Pearson correlation with some earlier column (table
    order) is strictly above ``threshold``, each once."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    m = corr_pearson(df, cols)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "name string, ord int")
    a = order.withColumnRenamed("name", "col_a").withColumnRenamed("ord", "ord_a")
    b = order.withColumnRenamed("name", "col_b").withColumnRenamed("ord", "ord_b")
    lower = m.join(a, "col_a").join(b, "col_b").where((F.col("ord_a") < F.col("ord_b")) & (F.abs("value") > threshold))
    return lower.select(F.col("col_b").alias("column_name")).distinct()


def _ranged_columns(df: DataFrame, cols: Sequence[str], ranges: int) -> DataFrame:
    """The columns as doubles ``v0``, ``v1``, ... (NULL where missing), each with the number of the value
    range that it lies in: ``r0``, ``r1``, ... Equal values share a range. Written once, then scanned."""
    rows = df.select(*[present(df, c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    if ranges > 1:
        probs = [k / ranges for k in range(1, ranges)]
        found = rows.agg(*[F.percentile_approx(v, probs, 20 * ranges + 1000) for v in rows.columns]).first()
        bounds = [F.lit(b or []).cast("array<double>") for b in found]
    else:
        bounds = [F.lit([]).cast("array<double>") for _ in cols]

    def number(i: int) -> Column:
        return F.size(F.filter(bounds[i], lambda b: b < F.col(f"v{i}"))).alias(f"r{i}")

    return cut_lineage(rows.select("*", *[number(i) for i in range(len(cols))]), df.sparkSession, "ranged-columns")


def _pair_long(rows: DataFrame, n: int) -> DataFrame:
    """``(pair, x, y, rx, ry)`` for every unordered column pair and every row where both
    values are present."""
    parts = {"x": "v{0}", "y": "v{1}", "rx": "r{0}", "ry": "r{1}"}
    structs = [F.struct(F.lit(f"{i}:{j}").alias("pair"), *[F.col(c.format(i, j)).alias(k) for k, c in parts.items()]) for i, j in _pairs(range(n))]
    return rows.select(F.inline(F.array(*structs))).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _counted(rows: DataFrame, n: int) -> tuple[DataFrame, list[str]]:
    """``(col, rng, value, ...)``: for each value of each column its rows, and for each column that has
    gaps the rows where it is present too. Also the name of the count that each partner needs."""
    full = rows.agg(F.count(F.lit(1)), *[F.count(f"v{j}") for j in range(n)]).first()
    beside = [f"n{j}" if full[j + 1] < full[0] else "n" for j in range(n)]
    flags = [F.col(f"v{b[1:]}").isNotNull().alias(b) if b != "n" else F.lit(True).alias(b) for b in sorted({"n", *beside})]
    structs = [F.struct(F.lit(i).alias("col"), F.col(f"r{i}").alias("rng"), F.col(f"v{i}").alias("value"), *flags) for i in range(n)]
    stacked = rows.select(F.inline(F.array(*structs))).where("value is not null")
    return stacked.groupBy("col", "rng", "value").agg(*[F.count_if(b).alias(b) for b in sorted({"n", *beside})]), beside


def _long_to_matrix(spark, cols: Sequence[str], per_pair: DataFrame, diag: DataFrame) -> DataFrame:
    """``per_pair`` has ``(pair 'i:j', value)``; ``diag`` has ``(idx, value)``."""
    grid = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)], "i int, j int, col_a string, col_b string"
    )
    p = per_pair.select(
        F.split("pair", ":")[0].cast("int").alias("i"), F.split("pair", ":")[1].cast("int").alias("j"), "value"
    )
    both = p.unionByName(p.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")).unionByName(
        diag.select(F.col("idx").alias("i"), F.col("idx").alias("j"), "value")
    )
    return grid.join(both, ["i", "j"], "left").select("col_a", "col_b", F.col("value").cast("double").alias("value"))


def _ranked(rows: DataFrame, counted: DataFrame, beside: list[str], order: Sequence[int]) -> DataFrame:
    """``rows`` with the ranks of the columns ``order``: ``n_3`` is column 3's rank among all its values,
    ``n1_3`` its rank among the rows where column 1 is present too. Ties share their mean rank."""
    spark = rows.sparkSession
    counts = sorted({"n", *beside})
    earlier = Window.partitionBy("col").orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.groupBy("col", "rng").agg(*[F.sum(c).alias(c) for c in counts])
    before = before.select("col", "rng", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts])
    up_to = Window.partitionBy("col", "rng").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranks = counted.join(F.broadcast(before), ["col", "rng"]).select(
        "col", "value", *[(F.col(f"{c}_before") + F.sum(c).over(up_to) - (F.col(c) - 1) / 2.0).alias(c) for c in counts]
    )
    path = work_dir(spark, "value-ranks")
    ranks.write.partitionBy("col").parquet(path)
    ranked = rows.select(*[f"v{i}" for i in order])
    for i in order:
        # Read by itself, so that Spark sees its size: the ranks of few values are sent to all rows.
        own = spark.read.parquet(f"{path}/col={i}").select(F.col("value").alias("_value"), *[F.col(c).alias(f"{c}_{i}") for c in counts])
        ranked = ranked.join(own, F.col(f"v{i}") == F.col("_value"), "left").drop("_value", f"v{i}")
    return ranked


def corr_spearman(df: DataFrame, cols: Sequence[str] | None = None, rows_per_range: int = 1_000_000) -> DataFrame:
    """Spearman correlation: for each pair, the rows where both are present are
    ranked separately per column (ties averaged) and correlated with Pearson.

    A running count over a column's values gives its ranks beside every partner at once. The mean of
    ``n`` ranks is ``(n + 1) / 2`` and their squares follow from the sizes of the ties, so the rows only
    give one sum of products for each pair."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols)
    rows = _ranged_columns(df, cols, min(MAX_RANGES, -(-df.count() // rows_per_range)))
    counted, beside = _counted(rows, len(cols))
    counted = cut_lineage(counted, df.sparkSession, "counted-values")

    def cubes(c: str) -> Column:
        many = F.col(c).cast("decimal(12,0)")
        return F.sum((many * many * many - many).cast("decimal(38,0)")).alias(f"{c}_tied")

    counts = sorted({"n", *beside})
    per_col = counted.groupBy("col").agg(F.count(F.lit(1)).alias("values"), *[F.sum(c).alias(c) for c in counts], *[cubes(c) for c in counts])
    sums = {r["col"]: r for r in per_col.collect()}

    def squares(i: int, c: str) -> int:
        """12 times the centred sum of squares of the ranks; exactly 0 if they are all equal."""
        n = int(sums[i][c])
        return n**3 - n - int(sums[i][f"{c}_tied"])

    # Columns of many values first, while the rows that the joins move are narrow.
    order = sorted(sums, key=lambda i: -sums[i]["values"])
    products = {}
    for i, j in _pairs(cols):
        if i in sums and j in sums:
            mean = F.lit((int(sums[i][beside[j]]) + 1) / 2.0)
            products[i, j] = F.sum((F.col(f"{beside[j]}_{i}") - mean) * (F.col(f"{beside[i]}_{j}") - mean)).alias(f"{i}:{j}")
    found = _ranked(rows, counted, beside, order).agg(*products.values()).first() if products else None

    def value(i, j):
        if i == j:
            return 1.0 if i in sums and squares(i, "n") > 0 else None
        if (i, j) not in products:
            return None
        sxx, syy = squares(i, beside[j]), squares(j, beside[i])
        return 12 * found[f"{i}:{j}"] / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None

    return _matrix(df, cols, value)


# ---------------------------------------------------------------------------
# Kendall's tau-b


def _sign_sum(x: np.ndarray, y: np.ndarray) -> int:
    """``sum over i < j of sign(x_i - x_j) * sign(y_i - y_j)`` in O(m log m).

    With the rows sorted by (x, y): pairs not tied in either column number
    ``n0 - tx - ty + txy``; discordant pairs are the strict inversions of y in that
    order (ties in x sort y ascending, so they never count). The result is
    ``(n0 - tx - ty + txy) - 2 * discordant``."""
    m = len(x)
    if m < 2:
        return 0
    order = np.lexsort((y, x))
    xs, ys = x[order], y[order]

    def tied_pairs(*arrays):
        frame = pd.DataFrame({f"c{k}": a for k, a in enumerate(arrays)})
        sizes = frame.groupby(list(frame.columns), sort=False).size().to_numpy(dtype=np.int64)
        return int((sizes * (sizes - 1) // 2).sum())

    n0 = m * (m - 1) // 2
    tx, ty, txy = tied_pairs(xs), tied_pairs(ys), tied_pairs(xs, ys)
    # Strict inversions of y: count with a merge sort over dense ranks.
    ranks = np.unique(ys, return_inverse=True)[1].astype(np.int64)
    inversions = _count_inversions(ranks)
    return (n0 - tx - ty + txy) - 2 * inversions


def _count_inversions(a: np.ndarray) -> int:
    """Pairs i < j with a[i] > a[j], by a bottom-up merge sort whose every level is a
    few vectorised NumPy calls: blocks are told apart by adding an offset per block
    pair, so one ``searchsorted`` and one ``sort`` serve all blocks at once."""
    a = np.asarray(a, dtype=np.int64)
    n = len(a)
    if n < 2:
        return 0
    a = a - a.min()
    span = int(a.max()) + 1
    idx = np.arange(n, dtype=np.int64)
    total = 0
    width = 1
    while width < n:
        pair = idx // (2 * width)
        is_left = (idx % (2 * width)) < width
        key = a + pair * span
        left_keys, right_keys = key[is_left], key[~is_left]
        right_pair = pair[~is_left]
        left_counts = np.bincount(pair[is_left], minlength=int(pair[-1]) + 1)
        left_start = np.concatenate([[0], np.cumsum(left_counts)[:-1]])
        not_greater = np.searchsorted(left_keys, right_keys, side="right") - left_start[right_pair]
        total += int((left_counts[right_pair] - not_greater).sum())
        a = np.sort(key, kind="stable") - pair * span
        width *= 2
    return total


def _kendall_group(pdf: pd.DataFrame) -> pd.DataFrame:
    s = _sign_sum(pdf["x"].to_numpy(), pdf["y"].to_numpy())
    return pd.DataFrame({"pair": [pdf["pair"].iloc[0]], "grp": [pdf["grp"].iloc[0]], "s": [s]})


def _cross_sign_sum(grid: np.ndarray) -> int:
    """Concordant minus discordant pairs of rows lying in different x ranges and
    different y ranges, from the grid of cell counts alone."""
    k = grid.shape[0]
    prefix = np.zeros((k + 1, k + 1), dtype=np.int64)
    prefix[1:, 1:] = grid.cumsum(0).cumsum(1)
    below_left = prefix[:k, :k]
    rows_before = prefix[:k, k][:, None]
    below_right = rows_before - prefix[:k, 1 : k + 1]
    # Python integers: the number of pairs may exceed 64 bits.
    return int((grid.astype(object) * (below_left - below_right)).sum())


def corr_kendall(
    df: DataFrame, cols: Sequence[str] | None = None, ranges: int | None = None, rows_per_range: int = 2_000_000
) -> DataFrame:
    """Kendall's tau-b, ``(C - D) / sqrt((n0 - T1)(n0 - T2))``, over each pair's
    complete rows; exact, without visiting all pairs of rows.

    Each column of a pair is cut into value ranges (equal values share a range). The
    sum ``S = C - D`` splits into: pairs of rows in different x ranges *and*
    different y ranges, decided by range order alone and counted from the small grid
    of cell counts; plus pairs within one x range, plus pairs within one y range,
    minus pairs within one cell (counted twice). The within-range sums are computed
    per range by a merge-sort count in pandas, one range per task. A range or cell
    in which x or y takes a single value contributes nothing and is dropped before
    the shuffle, which keeps a hot value off the executors."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    require_columns(df, cols)
    spark = df.sparkSession
    if ranges is None:
        ranges = min(MAX_RANGES, -(-df.count() // rows_per_range))
    rows = _ranged_columns(df, cols, ranges)
    tagged = _pair_long(rows, len(cols))
    if ranges <= 1:
        # Small input: one exact merge-sort count per column pair.
        whole = tagged.select("pair", F.lit("all").alias("grp"), "x", "y").groupBy("pair", "grp").applyInPandas(
            _kendall_group, "pair string, grp string, s long"
        )
        totals = {r["pair"]: r["s"] for r in whole.collect()}
        return _kendall_matrix(df, cols, rows, totals)
    # Cell counts and spreads: at most (ranges + 1)^2 rows per column pair.
    cells = tagged.groupBy("pair", "rx", "ry").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("x_lo"),
        F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"),
        F.max("y").alias("y_hi"),
    ).toPandas()
    cross = {}
    for pair, g in cells.groupby("pair"):
        grid = np.zeros((ranges + 1, ranges + 1), dtype=np.int64)
        grid[g["rx"].to_numpy(), g["ry"].to_numpy()] = g["n"].to_numpy()
        cross[pair] = _cross_sign_sum(grid)

    def busy(key: list[str], lo: str, hi: str) -> list[tuple]:
        spread = cells.groupby(["pair"] + key).agg(lo=(lo, "min"), hi=(hi, "max"), n=("n", "sum")).reset_index()
        keep = spread[(spread["lo"] < spread["hi"]) & (spread["n"] > 1)]
        return [tuple(r) for r in keep[["pair"] + key].itertuples(index=False)]

    def sums(key: list[str], wanted: list[tuple]) -> dict:
        if not wanted:
            return {}
        groups = spark.createDataFrame(wanted, ", ".join(["pair string"] + [f"{k} int" for k in key]))
        within = tagged.join(F.broadcast(groups), ["pair"] + key, "left_semi")
        grp = F.concat_ws(",", *[F.col(k).cast("string") for k in key])
        out = within.select("pair", grp.alias("grp"), "x", "y").groupBy("pair", "grp").applyInPandas(
            _kendall_group, "pair string, grp string, s long"
        )
        return {r["pair"]: int(r["s"]) for r in out.groupBy("pair").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()}

    # Ranges and cells where both columns vary; a single-valued one adds zero.
    sx = sums(["rx"], busy(["rx"], "x_lo", "x_hi"))
    sy = sums(["ry"], busy(["ry"], "y_lo", "y_hi"))
    cell_keys = [
        (r.pair, r.rx, r.ry)
        for r in cells.itertuples(index=False)
        if r.x_lo < r.x_hi and r.y_lo < r.y_hi and r.n > 1
    ]
    sc = sums(["rx", "ry"], cell_keys)
    totals = {
        pair: cross.get(pair, 0) + sx.get(pair, 0) + sy.get(pair, 0) - sc.get(pair, 0)
        for pair in set(cross) | set(sx) | set(sy)
    }
    return _kendall_matrix(df, cols, rows, totals)


def _kendall_matrix(df: DataFrame, cols: Sequence[str], rows: DataFrame, totals: dict) -> DataFrame:
    """tau-b per pair from the sums ``C - D`` and the tie counts."""
    spark = df.sparkSession
    counted, beside = _counted(rows, len(cols))
    counts = sorted({"n", *beside})

    def tied(c: str) -> Column:
        many = F.col(c).cast("decimal(19,0)")
        return F.sum((many * (many - 1)).cast("decimal(38,0)")).alias(f"{c}_tied")

    sums = {r["col"]: r for r in counted.groupBy("col").agg(*[F.sum(c).alias(c) for c in counts], *[tied(c) for c in counts]).collect()}
    out = []
    for i, j in _pairs(cols):
        if i not in sums or j not in sums:
            continue
        n = int(sums[i][beside[j]])
        n0 = n * (n - 1) // 2
        den = (n0 - int(sums[i][f"{beside[j]}_tied"]) // 2) * (n0 - int(sums[j][f"{beside[i]}_tied"]) // 2)
        out.append((f"{i}:{j}", totals.get(f"{i}:{j}", 0) / math.sqrt(den) if n >= 2 and den > 0 else None))
    per_pair = spark.createDataFrame(out, "pair string, value double")
    vals = [present(df, c).cast("double") for c in cols]
    var_row = df.agg(*[F.var_samp(v).alias(f"v{i}") for i, v in enumerate(vals)]).first()
    diag = spark.createDataFrame(
        [(i, 1.0 if (var_row[f"v{i}"] or 0) > 0 else None) for i in range(len(cols))], "idx int, value double"
    )
    return _long_to_matrix(spark, cols, per_pair, diag)


__all__ = [
    "corr_pearson",
    "corr_spearman",
    "corr_kendall",
    "covariance",
    "high_correlation",
]
