"""Keyed, tolerant comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if a == b:
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, key: list[str], tol: float = 1e-9) -> int:
    """Assert the Spark result and the SQL result hold the same rows, matched by ``key``."""
    cols, ref = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    got = [r.asDict() for r in spark_df.collect()]
    want = [dict(zip(cols, r)) for r in ref]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"

    def k(row):
        return tuple(str(_norm(row[c])) for c in key)

    gm = {k(r): r for r in got}
    wm = {k(r): r for r in want}
    assert len(gm) == len(got), "key is not unique in the result"
    assert set(gm) == set(wm), f"keys differ: {sorted(set(gm) ^ set(wm))[:5]}"
    bad = []
    for kk, w in wm.items():
        g = gm[kk]
        for c in cols:
            if not _close(_norm(g[c]), _norm(w[c]), tol):
                bad.append((kk, c, g[c], w[c]))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:3]}"
    return len(got)
