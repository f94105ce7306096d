"""Compare a query's result with its result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from pathlib import Path

import duckdb

from marquee import plans

SQL_DIR = Path(plans.__file__).parent


def result_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def queries_with_sql() -> list[str]:
    return sorted(Path(p).stem for p in glob.glob(str(SQL_DIR / "*.sql")))


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{base}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalized(rel.fetchall())


def assert_same(df, con, sql: str, context: str = "") -> None:
    cols, want = sql_rows(con, sql)
    assert cols == df.columns, f"{context}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{context}: {len(got)} rows vs {len(want)} expected\n  unexpected: {extra}\n  missing: {missing}")
