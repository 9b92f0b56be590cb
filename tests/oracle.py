"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("acidentes", "linhas_csv", "entregas", "orders")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data folder's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(scale_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(df, con, sql: str) -> str | None:
    """None when the two results hold the same rows and columns, else a description."""
    cols, expected = sql_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = spark_rows(df)
    if got == expected:
        return None
    missing = list((expected - got).items())[:3]
    extra = list((got - expected).items())[:3]
    return (
        f"{sum(got.values())} rows vs {sum(expected.values())}; "
        f"missing {missing}; unexpected {extra}"
    )
