"""Comparison of a Spark result with a DuckDB statement over the same tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("recharge_log", "province_dim", "offset_ledger", "kpi_store", "wordcount", "wordcount_edits")


def duckdb_rows(tables_dir: str, sql: str, views: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (views or {}).items():
        con.register(name, df)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if hasattr(v, "as_tuple"):
        return round(float(v), 4)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, views: dict | None = None) -> None:
    """The Spark result and the SQL result hold the same rows, as multisets."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(tables_dir, sql, views)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    left = as_bag(s_cols, s_rows, s_cols)
    right = as_bag(d_cols, d_rows, s_cols)
    only_spark = left - right
    only_sql = right - left
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}"
    )
