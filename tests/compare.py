"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

FLOAT_TOLERANCE = 1e-9


def duck(root: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", int(v)) if v == v.to_integral_value() else ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == int(v) and abs(v) < 2**53:
            return ("n", int(v))
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v).hex())
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(norm(x) for x in v))
    return ("s", str(v))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] in ("f", "n") and b[0] in ("f", "n"):
        x, y = float(a[1]), float(b[1])
        return abs(x - y) <= FLOAT_TOLERANCE * max(1.0, abs(x), abs(y))
    if a[0] == b[0] and a[0] in ("l", "m") and len(a[1]) == len(b[1]):
        if a[0] == "m":
            return all(ka == kb and _close(va, vb) for (ka, va), (kb, vb) in zip(a[1], b[1]))
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def _sort_key(row):
    return json.dumps(row, default=str)


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got_rows, exp_rows, ordered: bool = False):
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    if not ordered:
        got_rows = sorted(got_rows, key=_sort_key)
        exp_rows = sorted(exp_rows, key=_sort_key)
    bad = [(g, e) for g, e in zip(got_rows, exp_rows) if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, root: str, tables, sql: str, ordered: bool = False):
    con = duck(root, tables)
    exp = [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    exp_cols = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in exp_cols], (df.columns, exp_cols)
    assert_same_rows(rows_of(df), exp, ordered=ordered)
