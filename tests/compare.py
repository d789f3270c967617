"""Comparing a Spark result with an expected table as multisets of rows, with a
tolerance for floating-point values."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "modules projects project_reports project_actions dataset_files file_changes passengers "
    "customer supplier part orders lineitem events documents embeddings pages benchmark labels conversations"
).split()


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and getattr(v, "ndim", 0):
        return tuple(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.10g}"))
        else:
            out.append((2, str(v)))
    return out


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def rows_of(df: pd.DataFrame) -> list[tuple]:
    recs = []
    for rec in df.itertuples(index=False):
        recs.append(tuple(None if _missing(v) else _norm(v) for v in rec))
    return sorted(recs, key=_key)


def same_value(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns), f"columns {list(got.columns)} != {list(want.columns)}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = rows_of(got), rows_of(want)
    for i, (a, b) in enumerate(zip(g, w)):
        ok = all(same_value(x, y, rel) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n got  {a}\n want {b}"
