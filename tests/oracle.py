"""Compare a Spark result with SQL run by DuckDB over the same tables."""

import math
import os

import duckdb

TABLES = ["subscribers", "score_log", "model_runs", "run_metrics", "tuning_trials",
          "risk_bands", "cost_scenarios", "customer"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def _raw(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_raw(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def rows_of(records, columns, digits):
    """Rows as tuples, sorted by their values rounded to ``digits + 3`` places."""
    rows = [tuple(_raw(r[c]) for c in columns) for r in records]
    return sorted(rows, key=lambda row: repr(tuple(_norm(v, digits + 3) for v in row)))


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql, base_dir, digits=6, columns=None):
    columns = columns or df.columns
    got = rows_of([r.asDict(recursive=True) for r in df.collect()], columns, digits)
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = rows_of([dict(zip(names, r)) for r in res.fetchall()], columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    tol = 10.0 ** -digits
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
