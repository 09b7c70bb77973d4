"""Compare a Spark result with checking SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("call_facts", "base_sheet_rows", "inbound_sheet_rows", "outbound_sheet_rows", "sheet_headers",
               "report_requests")


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, sql: str, tables: str) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, tables)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
