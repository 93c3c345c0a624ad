"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as Python values, so null and NaN stay distinct; doubles
are compared with a relative tolerance because sums depend on row order.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("readings", "devices", "sites", "metric_limits", "heartbeats",
               "gateway_batches", "probe_samples")


def duck_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((2, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_rows_equal(cols, got, exp_cols, exp) -> None:
    assert list(cols) == list(exp_cols), (list(cols), list(exp_cols))
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in exp], key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        if not all(_same(x, y) for x, y in zip(g, e)):
            raise AssertionError(f"row {i} differs:\n got {g}\n exp {e}")


def assert_same(spark_df, tables: str, sql: str) -> None:
    exp_cols, exp = duck_rows(tables, sql)
    assert_rows_equal(spark_df.columns, [tuple(r) for r in spark_df.collect()],
                      exp_cols, exp)
