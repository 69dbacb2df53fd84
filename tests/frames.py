"""Comparing a Spark result with rows from DuckDB or a direct computation.

Rows are compared as multisets. Nested values (arrays, structs, dicts) become
tuples; doubles compare with a relative tolerance, since different engines may
sum in a different order.
"""

from __future__ import annotations

import math

import duckdb

INPUT_TABLES = ("page_file", "action_log", "word_query", "edge_text", "vector_text", "seeding_run")


def plain(v):
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if hasattr(v, "is_finite") and not isinstance(v, float):   # Decimal
        return float(v)
    return v


def _sort_key(v):
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    if isinstance(v, float):
        return (1, "" if math.isnan(v) else float(f"{v:.6g}"))
    if v is None:
        return (0, "")
    return (2, str(type(v)), v)


def close(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, want, rel=1e-9, columns=None):
    g = sorted((plain(r) for r in got), key=_sort_key)
    w = sorted((plain(r) for r in want), key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert close(a, b, rel), f"row {a!r} != {b!r}" + (f" ({columns})" if columns else "")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con
