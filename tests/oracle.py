"""Compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "receipt_facts",
    "pos_lines",
    "product_dictionary",
    "catalog_updates",
    "word_vectors",
    "kmeans_centers",
    "user_factors",
    "item_factors",
    "checkout_events",
]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset().total_seconds() == 0 else v
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(df: DataFrame, sql: str, folder: str, digits: int = 6, rel: float = 1e-9) -> int:
    """Same columns and the same multiset of rows; floats equal within ``rel``."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    raw_a = [tuple(_norm(v, 15) for v in r) for r in s_rows]
    raw_b = [tuple(_norm(v, 15) for v in r) for r in d_rows]
    a = sorted(raw_a, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    b = sorted(raw_b, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"first difference: spark {x} duckdb {y}"
    return len(a)
