"""Run reference SQL in DuckDB over the same Parquet tables and compare with a job."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("restaurants", "openings", "forecasts", "embeddings", "orders", "customer", "nation", "region")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    """Sort key: nulls first, integers exactly, floats to 6 significant digits."""

    def k(v):
        if v is None:
            return (0, 0, "")
        if isinstance(v, bool):
            return (1, int(v), "")
        if isinstance(v, int):
            return (1, v, "")
        if isinstance(v, float):
            return (1, float(f"{v:.6e}"), "")
        return (2, 0, str(v))

    return tuple(k(v) for v in row)


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    pdf = pdf[list(cols)].astype(object)
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b) if not isinstance(a, type(b)) else a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> list[str]:
    """Differences between the job's rows and the SQL's rows (empty when equal)."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    cols = list(got.columns)
    problems = []
    if sorted(cols) != sorted(want.columns):
        return [f"columns differ: {cols} vs {list(want.columns)}"]
    g, w = rows_of(got, cols), rows_of(want, cols)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} vs {len(w)}")
    for a, b in zip(g, w):
        if not all(close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
