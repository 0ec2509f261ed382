"""Comparing Spark results with DuckDB running SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """A folder of tables under the test data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_over(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        name = os.path.basename(file)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def canon(value):
    """A comparable form of a cell: money to cents, doubles to 6 significant digits, dates as text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    pdf = df.collect()
    return list(df.columns), [tuple(canon(v) for v in r) for r in pdf]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(canon(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs oracle {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"row differs:\n spark  {a}\n oracle {b}"


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y
