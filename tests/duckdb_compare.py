"""Compare a query's DataFrame with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "exchange_codes",
    "tick_arrivals",
    "bar_arrivals",
    "tick_store",
    "bar_store",
    "series_deletes",
    "load_requests",
    "trading_calendar",
)


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sorted(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(df, folder: str, sql: str) -> list[str]:
    """Empty when the DataFrame and the statement agree on columns and rows, in any order."""
    columns, expected = duckdb_result(folder, sql)
    if list(df.columns) != columns:
        return [f"columns {list(df.columns)} != {columns}"]
    got, want = _sorted(df.collect()), _sorted(expected)
    problems = []
    if len(got) != len(want):
        problems.append(f"{len(got)} rows != {len(want)} rows")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:3]
    extra = [r for r in got if r not in want_set][:3]
    if missing:
        problems.append(f"missing {missing}")
    if extra:
        problems.append(f"unexpected {extra}")
    return problems
