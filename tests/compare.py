"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_views(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql, allow_empty=False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if not allow_empty:
        assert sum(want.values()) > 0, "reference result is empty; the comparison would prove nothing"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
