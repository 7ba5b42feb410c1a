"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con


def rows_of_duckdb(con, sql: str, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = set(columns) - set(names)
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in cur.fetchall())


def assert_same_rows(spark_rows: Counter, sql_rows: Counter) -> None:
    if spark_rows == sql_rows:
        return
    only_spark = list((spark_rows - sql_rows).elements())[:5]
    only_sql = list((sql_rows - spark_rows).elements())[:5]
    raise AssertionError(
        f"rows differ: {sum(spark_rows.values())} from Spark, {sum(sql_rows.values())} from SQL\n"
        f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
    )
