"""Compare a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from tally.sources.tables import SCHEMAS

TABLES = sorted(SCHEMAS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}") if digits < 15 else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalized(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def differences(spark_df, con, sql: str, digits: int = 10) -> str | None:
    """None when both give the same multiset of rows and the same column names, else a description."""
    cols, expected = duck_rows(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    got = normalized(spark_rows(spark_df), digits)
    want = normalized(expected, digits)
    if got == want:
        return None
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return f"{sum(got.values())} vs {sum(want.values())} rows; only in spark {extra}; only in duckdb {missing}"
