"""Comparing a Spark result with a DuckDB result, row multisets with float tolerance."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ("action_log", "event_log", "app_catalog", "application", "package_map",
          "tagged_text", "item_vectors", "word_vectors", "serving_lists")


def duck_connect(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def _rows(rows, digits: int) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def compare_frames(spark_df, duck_result, digits: int = 6) -> str | None:
    """None when both hold the same rows (columns by position); else a short description.

    Doubles are compared after rounding to ``digits`` places; a value sitting
    on a rounding boundary is retried with one digit less before it counts.
    """
    s_cols = spark_df.columns
    d_cols = [c[0] for c in duck_result.description]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_rows = duck_result.fetchall()
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    for dg in (digits, digits - 1):
        a, b = _rows(s_rows, dg), _rows(d_rows, dg)
        if a == b:
            return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return f"{sum((a - b).values())} rows differ; spark only {only_s}; sql only {only_d}"
