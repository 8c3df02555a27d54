"""Order-insensitive comparison of result rows with a floating-point tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from funnelcast.sources.tables import SCHEMAS, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in filter(lambda name: os.path.exists(table_path(root, name)), SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0)
                   if not isinstance(v, (dt.date, dt.datetime)) else (False, "", v.isoformat()))
    return tuple((a, b, str(c)) for a, b, c in out)


def same_rows(got: list[tuple], want: list[tuple], rel=1e-9, abs_tol=1e-9) -> str | None:
    """None when the two row multisets agree, else a short description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return f"width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
