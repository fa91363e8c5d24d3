"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("employee_extract", "timesheet_extract", "extract_files")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, 6):.6f}")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, f"{v:.6f}") if False else (1, str(v))
    if isinstance(v, dt.datetime):
        return (1, v.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x) for x in v]))
    return (1, str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, folder: str, sql: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    cols, expected = duckdb_rows(folder, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = normalise(spark_rows(df))
    want = normalise(expected)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    only_spark = sorted(gs - ws)[:3]
    only_sql = sorted(ws - gs)[:3]
    return f"rows {len(got)} vs {len(want)}; only spark {only_spark}; only sql {only_sql}"
