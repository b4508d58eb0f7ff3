"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

RAW = [
    "msf_v2", "dsf_v2", "stksecurityinfohist", "funda", "ccmxpf_linktable", "msf", "msenames",
    "msedelist", "ff_monthly_raw", "ff_daily_raw", "q_factors_raw", "macro_raw",
]


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "date") and callable(v.date) and not isinstance(v, str):
        try:
            return v.date()
        except TypeError:
            return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(values, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in values]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(df: DataFrame, sql: str, folder: str, rel: float = 1e-7) -> int:
    """Assert the Spark rows equal the DuckDB rows as multisets (floats within ``rel``)."""
    cols = df.columns
    ours = _rows([r.asDict() for r in df.collect()], cols)
    ref = duckdb_frame(sql, folder)
    assert list(ref.columns) == cols, (list(ref.columns), cols)
    theirs = _rows(ref.astype(object).where(ref.notna(), None).to_dict("records"), cols)
    assert len(ours) == len(theirs), f"row count {len(ours)} != {len(theirs)}"
    ours.sort(key=_key)
    theirs.sort(key=_key)
    for a, b in zip(ours, theirs):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
    return len(ours)
