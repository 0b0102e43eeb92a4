"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime, timezone

import duckdb


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(got_cols, got_rows, exp_cols, exp_rows):
    assert list(got_cols) == list(exp_cols), (got_cols, exp_cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    g = sorted((tuple(_canon(v) for v in r) for r in got_rows), key=_sort_key)
    e = sorted((tuple(_canon(v) for v in r) for r in exp_rows), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(got_cols, a, b):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\n exp {b}"


def assert_matches_sql(df, sql: str, data_dir: str):
    exp_cols, exp_rows = duck(sql, data_dir)
    rows = df.collect()
    assert_rows_equal(df.columns, [tuple(r) for r in rows], exp_cols, exp_rows)
