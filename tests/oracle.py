"""Compare a Spark result with the same question answered by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import decimal

import duckdb


def duck_frame(sql: str, tables_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of(df, columns=None, places=9):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def duck_rows(sql, tables_dir, columns, places=9):
    rows, names = duck_frame(sql, tables_dir)
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in rows), key=repr)


def assert_same(df, sql, tables_dir, columns=None, places=9):
    cols = columns or df.columns
    got = rows_of(df, cols, places)
    want = duck_rows(sql, tables_dir, cols, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
