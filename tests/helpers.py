"""Helpers to compare Spark results with DuckDB references and with each other."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "related_videos",
    "videos",
    "categories",
    "user_urls",
    "resolved_urls",
    "channel_snapshots",
    "channel_relations",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 10):
    """Rows only in a, rows only in b (multiset semantics), each up to ``limit``."""
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)


def assert_same_rows(spark_df, con, sql: str):
    """The Spark result and the DuckDB statement give the same columns and rows."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    a, b, na, nb = multiset_diff(srows, drows)
    assert na == 0 and nb == 0, f"{na} rows only in Spark, e.g. {a}; {nb} rows only in DuckDB, e.g. {b}"
    return len(srows)
