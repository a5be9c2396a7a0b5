"""Comparing a DataFrame with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def bag(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def sql_bag(con, sql: str, cols) -> Counter:
    rel = con.sql(sql)
    have = rel.columns
    missing = [c for c in cols if c not in have]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [have.index(c) for c in cols]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def diff_message(got: Counter, want: Counter, cols, show: int = 5) -> str:
    lines = [f"spark={sum(got.values())} sql={sum(want.values())} columns={list(cols)}"]
    lines += [f"spark only: {r}" for r in list((got - want).elements())[:show]]
    lines += [f"sql only:   {r}" for r in list((want - got).elements())[:show]]
    return "\n".join(lines)
