"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "reviews",
    "review_pages",
    "sentiment",
    "sentiment_staged",
    "topic_scores",
    "needs",
    "complaints",
    "markets",
    "topic_labels",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _exact(v):
    if isinstance(v, float):
        return None if not math.isnan(v) else "NaN"
    return _norm(v)


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(_norm(v))) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return _norm(a) == _norm(b)


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Equal multisets of rows, floating values compared with a relative tolerance."""
    if len(got) != len(expected):
        return False
    a = sorted(got, key=_sort_key)
    b = sorted(expected, key=_sort_key)
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """(same, message): same columns in order and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalise(got), normalise(expected)
    if a == b or same_rows(got, expected):
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
