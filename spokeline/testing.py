"""Helpers to compare a job's result with reference SQL run on DuckDB."""

from __future__ import annotations

import math
from collections import Counter

from spokeline.plans.retail import TABLES


def duckdb_rows(sql: str, base_path: str, tables=(*TABLES, "order_stores")) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_path}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, list, list]:
    """Compare two row lists as multisets; returns (equal, only_left, only_right)."""
    a = Counter(tuple(_norm(x) for x in r) for r in left)
    b = Counter(tuple(_norm(x) for x in r) for r in right)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return not only_a and not only_b, only_a[:10], only_b[:10]
