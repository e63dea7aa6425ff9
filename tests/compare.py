"""Compare Spark results with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{tables_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", round(v, 9))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """Assert that a DataFrame and a SQL query return the same multiset of rows
    (the same sequence when ``ordered``), and the same column names."""
    got = rows_of_spark(df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert list(df.columns) == names, (df.columns, names)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, (i, g, w)
