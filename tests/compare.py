"""Row comparison between a Spark result and a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str, tables: tuple[str, ...]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if v is None:
        return ("null", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(actual, expected, max_report: int = 5) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} vs {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    key = lambda r: tuple(_norm(v) for v in r)
    a_sorted = sorted(a_rows, key=key)
    e_sorted = sorted(e_rows, key=key)
    bad = [
        (x, y)
        for x, y in zip(a_sorted, e_sorted)
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))
    ]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
