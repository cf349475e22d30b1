"""Helpers shared by the tests: folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["listings", "campuses", "app_users", "applications", "form_submissions", "room_updates", "signups",
          "removals", "response_bodies"]


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _canon(x)) for k, x in v.items())) if _is_map(v) else \
            tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _is_map(d: dict) -> bool:
    return getattr(d, "_is_map", False)


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 4))
        if isinstance(v, (int, bool)):
            return (1, float(v))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        row = []
        for f, v in zip(df.schema.fields, r):
            if v is not None and f.dataType.typeName() == "map":
                v = tuple(sorted((str(k), _canon(x)) for k, x in v.items()))
            else:
                v = _canon(v)
            row.append(v)
        out.append(tuple(row))
    return out


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [c.lower() for c in columns], (names, columns)
    types = [str(t) for t in rel.types]
    out = []
    for r in rel.fetchall():
        row = []
        for t, v in zip(types, r):
            if v is not None and t.startswith("MAP"):
                v = tuple(sorted((str(k), _canon(x)) for k, x in v.items()))
            else:
                v = _canon(v)
            row.append(v)
        out.append(tuple(row))
    return out


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for a, b in zip(g, w):
        assert _close(a, b), f"row differs:\n got  {a}\n want {b}"
