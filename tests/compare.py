"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("report_uploads", "sheet_head_rows", "start_issues", "end_issues", "worklog_entries", "upload_periods")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in filter(lambda t: os.path.exists(f"{base_dir}/{t}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(spark_df, con, sql: str) -> None:
    cols = spark_df.columns
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
