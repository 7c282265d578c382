"""Row comparison between a Spark DataFrame and a DuckDB result."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from decimal import Decimal

TABLE_NAMES = (
    "standard_catalog", "threshold_changes", "trading_parties", "party_spids",
    "mps_facts", "ops_facts", "api_measures", "rectification_plans", "review_actions",
    "vacancy_snapshots", "meter_read_snapshots", "submission_lines",
)


def duckdb_connection(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path) or glob.glob(f"{path}/*.parquet"):
            src = path if os.path.isfile(path) else f"{path}/*.parquet"
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}')")
    return con


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((v is None, f"{v:.6g}"))
        else:
            out.append((v is None, str(v)))
    return tuple(out)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, expected, check_columns=True):
    cols, rows = expected
    got_cols = df.columns
    if check_columns:
        assert list(got_cols) == list(cols), f"columns differ: {got_cols} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row {i} differs:\n spark {g}\n sql   {e}")
