"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in sorted(os.listdir(data_dir)):
        path = os.path.join(data_dir, file)
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def assert_matches(spark_df, sql: str, data_dir: str, key: list[str] | None = None, rel: float = 1e-6) -> int:
    """Row-by-row equality after sorting by key (or all columns); returns the row count."""
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, row)) for row in res.fetchall()]
    cols = list(spark_df.columns)
    assert set(names) >= set(cols), f"oracle lacks columns {set(cols) - set(names)}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    order = key or cols

    def sort_key(r):
        return tuple((_norm(r[k]) is None, str(_norm(r[k])) if not isinstance(_norm(r[k]), (int, float)) else _norm(r[k])) for k in order)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for c in cols:
            assert _close(g[c], w[c], rel), f"column {c}: {g[c]!r} != {w[c]!r} in row {g}"
    return len(got)
