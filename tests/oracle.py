"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("access_lines", "legacy_lines", "access_records", "log_files")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "seq" and b[0] == "seq" or a[0] == "map" and b[0] == "map":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    if a[0] == "f" and b[0] == "v" or a[0] == "v" and b[0] == "f":
        return abs(float(a[1]) - float(b[1])) <= rel * max(1.0, abs(float(a[1])))
    return a == b


def _key(row):
    return tuple(repr(x) if x[0] != "f" else repr(("f", round(x[1], 6))) for x in row)


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9):
    """Spark rows equal DuckDB rows, ignoring order; doubles within ``rel``."""
    cols, drows = duck_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=_key)
    drows.sort(key=_key)
    for s, d in zip(srows, drows):
        assert len(s) == len(d) and all(_close(x, y, rel) for x, y in zip(s, d)), (s, d)
