"""Run reference SQL with DuckDB over the raw tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "fct_transactions",
    "fct_monthly_targets",
    "dim_products",
    "dim_distributors",
    "dim_salespersons",
    "dim_date",
    "workbook_files",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, oracle_rows, rel: float = 1e-9) -> None:
    a = normalise(spark_rows)
    b = normalise(oracle_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not True and v is not False:
                assert math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {u} vs {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
