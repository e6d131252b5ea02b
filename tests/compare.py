"""Compare a Spark result with a DuckDB statement over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["card_holders", "card_accounts", "bank_cards", "txn_feed", "blacklist_feed", "terminal_snapshots"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    con.close()
    return cols, rows


def assert_matches_sql(df, sql: str, data_dir: str, allow_empty: bool = False):
    spark_cols = df.columns
    spark_rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    duck_cols, rows = duck_rows(sql, data_dir)
    duck_rows_n = [tuple(_norm(x) for x in r) for r in rows]
    assert spark_cols == duck_cols, (spark_cols, duck_cols)
    a, b = Counter(spark_rows), Counter(duck_rows_n)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"{len(spark_rows)} vs {len(duck_rows_n)} rows; only spark: {only_spark}; "
                             f"only sql: {only_duck}")
    if not allow_empty:
        assert spark_rows, "empty result"
