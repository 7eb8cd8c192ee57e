"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import duckdb

TABLES = ("follow_edges", "edge_lines", "weighted_links", "employees", "departments",
          "measurements", "points", "centroids")


@dataclass
class Result:
    columns: list[str]
    rows: list[tuple]


def duck(tables_dir: str, sql: str) -> Result:
    """Run ``sql`` with every table of ``tables_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def norm(v, digits):
    """A comparable form: floats rounded, NaN as a marker, nested rows and arrays as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def close(a, b, rel: float = 1e-9) -> bool:
    """Equal, with floats compared to a relative tolerance (nested values included)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def spark_rows(sdf, digits: int = 12) -> list[tuple]:
    return [tuple(norm(v, digits) for v in r) for r in sdf.collect()]


def assert_same_rows(sdf, expected: Result, digits: int = 6, ordered: bool = False):
    """Same columns and the same rows (as a multiset unless ``ordered``); floats agree to a
    relative 1e-9 and rows are paired after sorting on values rounded to ``digits`` places."""
    assert list(sdf.columns) == list(expected.columns), (sdf.columns, expected.columns)
    got = spark_rows(sdf)
    want = [tuple(norm(v, 12) for v in r) for r in expected.rows]
    if not ordered:
        def key(r):
            return repr(norm(r, digits))
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(a, b) for a, b in zip(got, want) if not close(a, b)]
    assert not bad, bad[:5]
