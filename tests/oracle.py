"""Runs a job's SQL statement in DuckDB and compares it with the Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["houses", "galleries", "museums", "dealers", "earnings", "artists", "artworks",
          "auctions", "bid_data", "loans", "ownership", "provenance",
          "bidders", "valuations", "valuation_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "date") and type(v).__name__ == "datetime" and v.hour == v.minute == v.second == 0:
        pass
    return v


def same_value(a, b, rel: float = 1e-6, abs_tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def compare(spark_df, expected: pd.DataFrame, key: list[str] | None, rel: float = 1e-6):
    """Assert equal rows; ``key`` orders both sides (None keeps the Spark order)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        expected = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (x, y) in enumerate(zip(got[c].tolist(), expected[c].tolist())):
            if not same_value(x, y, rel):
                bad.append((c, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]
