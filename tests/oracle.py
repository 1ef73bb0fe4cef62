"""Run an independent SQL statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from salesloom.sources.schemas import SCHEMAS


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Rows of ``sql`` with each raw table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def frame_rows(df, rows: list[tuple] | None = None) -> list[tuple]:
    return [tuple(r) for r in (df.collect() if rows is None else rows)]


def _norm(v):
    if isinstance(v, float):
        # Sums of doubles depend on their order in the last of some 16 digits.
        return None if math.isnan(v) else float(f"{round(v, 9):.13g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def normalized(rows, ordered: bool):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, label: str = ""):
    a, e = normalized(actual, ordered), normalized(expected, ordered)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{label}: row {i} differs\n  got      {x}\n  expected {y}"
