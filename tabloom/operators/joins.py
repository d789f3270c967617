"""Equi-joins: key merges with pandas-style suffixes, the merge-join component's
modes, semi joins and joins by row position.

All are declared with the DataFrame API, so Catalyst and adaptive execution choose
broadcast, shuffled hash or sort-merge joins from the sizes they observe, and split
skewed keys (``spark.sql.adaptive.skewJoin.enabled``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.core import qcol, require_columns, with_position


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def merge(
    left: DataFrame,
    right: DataFrame,
    left_on: str | Sequence[str],
    right_on: str | Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_keys_match: bool = True,
) -> DataFrame:
    """Inner join on key columns. Two NULL keys count as equal. A key with the same
    name on both sides appears once; other clashing names get ``suffixes``. Columns:
    the left ones, then the right ones without the shared keys."""
    lk, rk = _as_list(left_on), _as_list(right_on)
    require_columns(left, lk)
    require_columns(right, rk)
    shared = {a for a, b in zip(lk, rk) if a == b}
    l2 = left.select(*[qcol(c).alias(f"_l_{i}") for i, c in enumerate(left.columns)])
    r2 = right.select(*[qcol(c).alias(f"_r_{i}") for i, c in enumerate(right.columns)])
    cond = None
    for a, b in zip(lk, rk):
        la, rb = F.col(f"_l_{left.columns.index(a)}"), F.col(f"_r_{right.columns.index(b)}")
        c = la.eqNullSafe(rb) if null_keys_match else la == rb
        cond = c if cond is None else cond & c
    joined = l2.join(r2, cond, "inner")
    right_names = [c for c in right.columns if c not in shared]
    out = []
    for i, c in enumerate(left.columns):
        name = c + suffixes[0] if (c in right_names and c not in shared) else c
        if c in shared:
            name = c
        out.append(F.col(f"_l_{i}").alias(name))
    for i, c in enumerate(right.columns):
        if c in shared:
            continue
        name = c + suffixes[1] if c in left.columns else c
        out.append(F.col(f"_r_{i}").alias(name))
    return joined.select(*out)


def _merge_join(source: DataFrame, target: DataFrame, s_key: str, t_key: str, how: str) -> DataFrame:
    require_columns(source, [s_key])
    require_columns(target, [t_key])
    s = source.select(*[qcol(c).alias(f"_s_{i}") for i, c in enumerate(source.columns)])
    t = target.select(*[qcol(c).alias(f"_t_{i}") for i, c in enumerate(target.columns)])
    sk = F.col(f"_s_{source.columns.index(s_key)}")
    tk = F.col(f"_t_{target.columns.index(t_key)}")
    joined = t.join(s, tk == sk, how)
    out = []
    for i, c in enumerate(target.columns):
        col = F.col(f"_t_{i}")
        if c == t_key and how == "full":
            col = F.coalesce(tk, sk)
        out.append(col.alias(c))
    taken = set(target.columns)
    for i, c in enumerate(source.columns):
        if c == s_key:
            continue
        name = c if c not in taken else f"{c}_source"
        out.append(F.col(f"_s_{i}").alias(name))
    return joined.select(*out)


def merge_join_inner(source: DataFrame, target: DataFrame, s_key: str, t_key: str) -> DataFrame:
    """Target rows paired with each matching source row (equal non-NULL keys); target
    columns, then source columns without its key."""
    return _merge_join(source, target, s_key, t_key, "inner")


def merge_join_half_outer(source: DataFrame, target: DataFrame, s_key: str, t_key: str) -> DataFrame:
    """As the inner mode, but every target row appears at least once."""
    return _merge_join(source, target, s_key, t_key, "left")


def merge_join_full_outer(source: DataFrame, target: DataFrame, s_key: str, t_key: str) -> DataFrame:
    """As the half-outer mode, plus unmatched source rows; the key is the target's
    when present, else the source's."""
    return _merge_join(source, target, s_key, t_key, "full")


def semi_join(source: DataFrame, target: DataFrame, s_key: str, t_key: str) -> DataFrame:
    """Target rows whose key occurs in the source, each as often as in the target."""
    require_columns(source, [s_key])
    require_columns(target, [t_key])
    keys = source.select(qcol(s_key).alias("_semi_key"))
    return target.join(keys, qcol(t_key) == F.col("_semi_key"), "left_semi")


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
    suffix: str = "_",
) -> DataFrame:
    """Row i of ``left`` with row i of ``right`` (positions in the given unique orders);
    every left row stays, right columns are NULL past the right table's end, and
    clashing right names get ``suffix``."""
    lp = with_position(left, list(left_order), name="_lpos")
    rp = with_position(right, list(right_order), name="_rpos")
    r2 = rp.select(
        F.col("_rpos"),
        *[qcol(c).alias(c + suffix if c in left.columns else c) for c in right.columns],
    )
    joined = lp.join(r2, F.col("_lpos") == F.col("_rpos"), "left")
    return joined.select(*[qcol(c) for c in left.columns], *[qcol(c + suffix if c in left.columns else c) for c in right.columns])
