"""Helpers that run a job in Spark and its SQL statement in DuckDB."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(_plain(v) for v in r) for r in rows]


def spark_rows(df):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_plain(d[c]) for c in df.columns))
    return out


def _plain(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v
