"""Exact k-nearest-neighbour search for imputation and SMOTE, over any number of features.

1. Candidates are reduced per distinct feature vector: rows sharing a vector sit at the
   same distance from any query, so only the few with the smallest keys can be chosen.
2. A bounded sample decides where space is halved, again and again, until a leaf holds about
   ``LEAF_ROWS`` candidates. Each leaf has the box that its candidates span.
3. A query first searches the leaf it falls into. The k-th distance found there is a bound:
   only leaves whose box lies nearer can hold anything better, and these are searched next.

Ties in distance are broken by the smaller key, then by the remaining values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, present, qcol, require_columns, seeded_hash, with_position

SALTS = 64
#: Most candidates in a leaf, about, and the most levels of halving (the tree is sent to all tasks).
LEAF_ROWS, MAX_LEVELS = 2_000, 14
#: Levels beyond those that even halves would need: a value that many rows share makes uneven ones.
SPARE_LEVELS = 2
#: Sampled vectors for each leaf.
SAMPLE_PER_LEAF = 16
#: Queries that one task holds against a leaf; more are dealt to several tasks.
LEAF_QUERIES = 20_000
#: Distances computed at a time: few enough to stay in a processor's cache.
BLOCK = 100_000


class LeafTree:
    """A complete binary tree over feature vectors; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.inner = 2**levels - 1
        # A node that isn't halved passes everything on to its second child.
        self.axis, self.cut = np.zeros(self.inner, np.int64), np.full(self.inner, -np.inf)
        todo = [(0, sample)] if self.inner else []
        while todo:
            node, rows = todo.pop()
            if len(rows) <= SAMPLE_PER_LEAF:
                continue
            # If half of the rows share the smallest value, they part from the others.
            above = np.where(rows > rows.min(axis=0), rows, np.inf).min(axis=0)
            cuts = np.maximum(np.median(rows, axis=0), above)
            below = np.mean(rows < cuts, axis=0)
            worth = np.ptp(rows, axis=0) * np.minimum(below, 1 - below)
            axis = int(np.argmax(worth))
            if not worth[axis]:
                continue
            self.axis[node], self.cut[node] = axis, cuts[axis]
            below = rows[:, axis] < cuts[axis]
            if 2 * node + 1 < self.inner:
                todo += [(2 * node + 1, rows[below]), (2 * node + 2, rows[~below])]

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.axis[node]] >= self.cut[node])
        return node - self.inner

    def set_boxes(self, leaves: Sequence[int], low: np.ndarray, high: np.ndarray) -> None:
        """Tell the tree what its leaves span; the others are empty."""
        self.low = np.full((2 * self.inner + 1, low.shape[1]), np.inf)
        self.high = -self.low
        at = np.array(leaves, np.int64) + self.inner
        self.low[at], self.high[at] = low, high
        for node in range(self.inner - 1, -1, -1):
            self.low[node] = np.minimum(self.low[2 * node + 1], self.low[2 * node + 2])
            self.high[node] = np.maximum(self.high[2 * node + 1], self.high[2 * node + 2])

    def within(self, rows: np.ndarray, bound: np.ndarray) -> list[np.ndarray]:
        """For each row the leaves that may hold a point at a squared distance of ``bound`` or less."""
        row, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for level in range(self.levels + 1):
            gap = np.maximum(np.maximum(self.low[node] - rows[row], rows[row] - self.high[node]), 0)
            # Rounding must not hide a point on the edge of a box.
            near = np.isfinite(gap).all(axis=1) & ((gap**2).sum(axis=1) * (1 - 1e-9) <= bound[row])
            row, node = row[near], node[near]
            if level < self.levels:
                row, node = np.repeat(row, 2), np.repeat(2 * node + 1, 2) + np.tile([0, 1], len(node))
        by = np.argsort(row, kind="stable")
        return np.split(node[by] - self.inner, np.searchsorted(row[by], np.arange(1, len(rows))))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))


def reduce_candidates(cands: DataFrame, key: str, keep: int, by: Sequence[str] = (), tie: Sequence[str] = ()) -> DataFrame:
    """At most ``keep`` rows per (group, feature vector ``_f``): those with the smallest key.
    A hot vector is first cut by a salt, so that no task ranks all of its rows."""
    # The hash comes first because numbers sort much faster than arrays.
    part = [F.xxhash64("_f"), *[qcol(b) for b in by], F.col("_f")]
    order = [qcol(key)] + [qcol(t) for t in tie]
    salt = F.pmod(F.xxhash64(qcol(key)), F.lit(SALTS))
    for keys in ([*part, salt], part):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        cands = cands.withColumn("_rn", place).where(F.col("_rn") <= keep).drop("_rn")
    return cands


def _search_leaf(k: int, order: Sequence[str], schema: list[str]):
    def search(queries: pa.Table, cands: pa.Table) -> pa.Table:
        cands = cands.sort_by([(c, "ascending") for c in order])
        q, f = _matrix(queries["_q"].to_pandas()), _matrix(cands["_f"].to_pandas())
        who, which, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(f):
            # A feature with one value in the whole leaf adds nothing to any distance.
            varied = (q != f[0]).any(axis=0) | (f != f[0]).any(axis=0)
            q, f = q[:, varied], f[:, varied]
        step = max(1, BLOCK // max(1, len(f)))
        for a in range(0, len(q) if len(f) else 0, step):
            d2 = np.zeros((len(q[a : a + step]), len(f)))
            for x, y in zip(q[a : a + step].T, f.T):
                gap = x[:, None] - y
                gap *= gap
                d2 += gap
            last = np.partition(d2, min(k, len(f)) - 1, axis=1)[:, min(k, len(f)) - 1]
            row, col = np.nonzero(d2 <= last[:, None])
            by = np.lexsort([col, d2[row, col], row])
            row, col = row[by], col[by]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            who.append(row[first] + a)
            which.append(col[first])
            far.append(d2[row[first], col[first]])
        who, which = np.concatenate(who), np.concatenate(which)
        found = {"_q": queries["_q"].take(who), "_d2": pa.array(np.concatenate(far))}
        return pa.table({c: found[c] if c in found else cands[c].take(which) for c in schema})

    return search


def _search(visits: DataFrame, cands: DataFrame, k: int, by: list[str], order: list[str]) -> DataFrame:
    """The ``k`` nearest candidates in each leaf that a query visits (``_leaf``)."""
    group = [*by, "_leaf"]
    parts = visits.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / LEAF_QUERIES).alias("_parts"))
    dealt = visits.join(parts, group).withColumn("_part", F.pmod(F.xxhash64("_q"), "_parts"))
    held = cands.join(parts, group).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    schema = cands.drop("_leaf").withColumns({"_q": F.col("_f"), "_d2": F.lit(0.0)}).schema
    group.append("_part")
    # Small in bytes but long to search: a fixed number keeps Spark from merging partitions.
    parts = int(cands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt, held = (side.repartition(parts, *group) for side in (dealt.select(*group, "_q"), held))
    pairs = dealt.groupBy(*group).cogroup(held.groupBy(*group))
    return pairs.applyInArrow(_search_leaf(k, order, schema.names), schema)


def nearest(queries: DataFrame, cands: DataFrame, k: int, key: str, by: Sequence[str] = (), tie: Sequence[str] = ()) -> DataFrame:
    """For each distinct query vector (``_q``, an array of doubles, plus ``by``), its ``k``
    nearest candidates (``_f``, ``key``, ``tie`` and others; same ``by`` group) with
    ``_rank`` 1..k and squared distance ``_d2``. All vectors have the same length; ``by``
    and ``key`` are never NULL."""
    spark = cands.sparkSession
    by, order = list(by), [key, *tie]
    # The reduced candidates feed both searches: computed once, read back as a scan.
    cands = cut_lineage(cands, spark, "neighbour-candidates")
    n, size = cands.agg(F.count(F.lit(1)), F.max(F.size("_f"))).first()
    if not n:
        return cands.withColumns({"_q": F.col("_f"), "_d2": F.lit(0.0), "_rank": F.lit(0)})
    levels = min(MAX_LEVELS, int(np.ceil(np.log2(n / LEAF_ROWS))) + SPARE_LEVELS) if n > LEAF_ROWS else 0
    share = min(1.0, SAMPLE_PER_LEAF * min(1 / LEAF_ROWS, 2**MAX_LEVELS / n))
    drawn = cands.where(F.pmod(F.xxhash64("_f", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)) if levels else cands.limit(0)
    tree = LeafTree(np.array(sorted(r["_f"] for r in drawn.select("_f").collect()), float).reshape(-1, size), levels)

    leaf_of = F.pandas_udf(lambda v: pd.Series(tree.leaf(_matrix(v))), "long")
    cands = cut_lineage(cands.withColumn("_leaf", leaf_of("_f")), spark, "neighbour-leaves")
    spans = cands.groupBy("_leaf").agg(*[f(F.col("_f")[i]) for f in (F.min, F.max) for i in range(size)]).collect()
    boxes = np.array([r[1:] for r in spans], float)
    tree.set_boxes([r["_leaf"] for r in spans], boxes[:, :size], boxes[:, size:])

    asked = queries.select(*by, "_q").distinct()
    own = cut_lineage(_search(asked.withColumn("_leaf", leaf_of("_q")), cands, k, by, order), spark, "own-leaf")
    reached = own.groupBy(*by, "_q").agg(F.when(F.count(F.lit(1)) >= k, F.max("_d2")).alias("_reach"))
    within = F.pandas_udf(lambda v, reach: pd.Series(tree.within(_matrix(v), reach.fillna(np.inf).to_numpy())), "array<long>")
    more = asked.join(reached, [*by, "_q"], "left").withColumn("_home", leaf_of("_q")).withColumn("_leaf", F.explode(within("_q", "_reach")))
    found = own.unionByName(_search(more.where("_leaf <> _home").select(*by, "_q", "_leaf"), cands, k, by, order))
    rank = F.row_number().over(Window.partitionBy(F.xxhash64("_q"), *by, "_q").orderBy("_d2", *[qcol(c) for c in order]))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= k)


def _vector(df: DataFrame, features: Sequence[str]) -> Column:
    """The features as one array of doubles; NULL if one is missing. Adding 0.0 makes
    a negative zero a plain one."""
    values = F.array(*[present(df, c).cast("double") + F.lit(0.0) for c in features])
    return F.when(F.forall(values, lambda x: x.isNotNull()), values)


def impute_knn(df: DataFrame, col: str, key: str, features: Sequence[str] = (), k: int = 3) -> DataFrame:
    """Fill missing ``col`` with the mean of ``col`` over the ``k`` nearest rows that
    have a value (Euclidean distance over ``features``, ties by smaller key),
    rounded to a whole number half to even. Rows with a value keep it unrounded.
    Without features, or for a row missing a feature, the gap gets the rounded
    column mean."""
    require_columns(df, [col, key, *features])
    v = present(df, col).cast("double")
    mean = df.agg(F.avg(v)).first()[0]
    fallback = F.lit(None).cast("double") if mean is None else F.lit(float(round(mean)))
    if not features:
        return df.withColumn(col, F.coalesce(v, fallback))
    rows = df.withColumn("_q", _vector(df, features))
    cands = rows.where(v.isNotNull() & F.col("_q").isNotNull()).select(F.col("_q").alias("_f"), qcol(key).alias("_key"), v.alias("_value"))
    cands = reduce_candidates(cands.where("_key is not null"), "_key", k, tie=["_value"])
    found = nearest(rows.where(v.isNull() & F.col("_q").isNotNull()), cands, k, "_key", tie=["_value"])
    fills = found.groupBy("_q").agg(F.bround(F.avg("_value"), 0).alias("_fill"))
    # Rows that have a value need no partner and stay where they are.
    filled = rows.where(v.isNull()).join(fills, "_q", "left")
    filled = filled.select(*[F.coalesce("_fill", fallback).alias(c) if c == col else qcol(c) for c in df.columns])
    return df.where(v.isNotNull()).withColumn(col, v).unionByName(filled)


def synthetic_rows(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """New rows that grow each class of ``rows`` (``_class``, ``_key``, ``_f``: an array of doubles; none of
    them missing) to the size of the largest: (_class, _f) with ``x + u (n - x)`` for a row x drawn from the class, n one of x's
    ``k`` nearest other rows of the class, and ``u`` in [0, 1), all drawn from seeded hashes.
    A class of one row has no other row to move towards: its draws repeat that row."""
    spark = rows.sparkSession
    sizes = {r[0]: r[1] for r in rows.groupBy("_class").count().collect()}
    grow = sorted((c, max(sizes.values()) - s) for c, s in sizes.items() if s < max(sizes.values()))
    if not grow:
        return rows.select("_class", "_f").limit(0)
    # Draw ids 0 .. total - 1; class i owns ids [start_i, start_i + g_i).
    starts = np.cumsum([0] + [g for _, g in grow]).tolist()
    labels = F.array(*[F.lit(c).cast(rows.schema["_class"].dataType) for c, _ in grow])
    counts = F.array(*[F.lit(sizes[c]).cast("long") for c, _ in grow])
    idx = F.size(F.filter(F.lit(starts[:-1]).cast("array<long>"), lambda b: b <= F.col("id")))
    draws = spark.range(starts[-1]).select(F.col("id").alias("_draw"), F.element_at(labels, idx).alias("_class"), F.element_at(counts, idx).alias("_size"))

    def chance(what: str) -> Column:
        return seeded_hash(seed, F.col("_class"), F.col("_draw"), F.lit(what))

    draws = draws.withColumn("_pos", F.pmod(chance("x"), F.col("_size")) + 1)
    small = rows.where(F.col("_class").isin([c for c, _ in grow]))
    positioned = with_position(small, ["_key", "_f"], name="_pos", by=["_class"])
    base = cut_lineage(draws.join(positioned, ["_class", "_pos"]).select("_class", "_draw", "_key", F.col("_f").alias("_q")), spark, "drawn-rows")
    cands = reduce_candidates(small.select("_class", "_key", "_f"), "_key", k + 1, by=["_class"])
    near = nearest(base, cands, k + 1, "_key", by=["_class"]).groupBy("_class", "_q").agg(F.sort_array(F.collect_list(F.struct("_rank", "_key", "_d2", "_f"))).alias("_near"))
    # The drawn row itself goes once; a copy of it may remain.
    itself = F.transform("_near", lambda n: (n["_key"] == F.col("_key")) & (n["_d2"] == 0))
    at = F.array_position(itself, True).cast("int")
    picked = base.join(near, ["_class", "_q"]).withColumn("_at", F.when(at > 0, at).otherwise(k + 1))
    picked = picked.withColumn("_near", F.filter("_near", lambda n, i: i + 1 != F.col("_at")))
    other = F.get("_near", F.pmod(chance("n"), F.greatest(F.size("_near"), F.lit(1))).cast("int"))["_f"]
    moved = F.zip_with("_q", F.coalesce(other, "_q"), lambda x, n: x + F.col("_u") * (n - x))
    return picked.withColumn("_u", chance("u").cast("double") / float(2**52)).select("_class", moved.alias("_f"))


def smote(df: DataFrame, features: Sequence[str], target: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every complete row (features as doubles, target) plus synthetic rows that grow
    each class to the size of the largest, as :func:`synthetic_rows` makes them."""
    require_columns(df, [target, key, *features])
    rows = df.select(qcol(target).alias("_class"), qcol(key).alias("_key"), _vector(df, features).alias("_f"))
    rows = rows.where("_class is not null and _key is not null and _f is not null")
    both = rows.select("_class", "_f").unionByName(synthetic_rows(rows, k, seed))
    return both.select(*[F.col("_f")[i].alias(c) for i, c in enumerate(features)], F.col("_class").alias(target))
