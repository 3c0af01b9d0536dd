"""Estimates stay within their stated bounds; ranks match a brute force."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np

from logspan.operators import approx, graph, sessions
from tests.oracle import duck_rows


def _records(spark, data_root, scale="sf0.01"):
    return spark.read.parquet(f"{data_root}/{scale}/access_records.parquet")


def test_distinct_estimates_within_five_percent(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        recs = _records(spark, data_root, scale)
        _, exact = duck_rows(tables, "SELECT request_date, count(DISTINCT host) FROM access_records"
                                     " GROUP BY 1")
        exact = dict(exact)
        est = {r["request_date"]: r["hosts_estimate"]
               for r in approx.approx_unique_hosts_daily(recs).collect()}
        assert set(est) == set(exact)
        assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
        _, ((paths,),) = duck_rows(tables, "SELECT count(DISTINCT path) FROM access_records")
        got = approx.approx_unique_paths(recs).collect()[0]["paths_estimate"]
        assert abs(got - paths) <= 0.05 * paths


def test_size_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    _, rows = duck_rows(tables, "SELECT size FROM access_records WHERE size IS NOT NULL"
                                " ORDER BY size")
    sizes = [r[0] for r in rows]
    n = len(sizes)
    got = approx.approx_size_quantiles(_records(spark, data_root)).collect()
    assert [r["p"] for r in got] == [0.25, 0.5, 0.75, 0.99]
    for r in got:
        positions = [k + 1 for k, s in enumerate(sizes) if s == r["size"]]
        assert positions and min(abs(k - r["p"] * n) for k in positions) <= 0.01 * n


def test_approx_top_paths_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    _, rows = duck_rows(tables, "SELECT path, count(*) FROM access_records WHERE method = 'GET'"
                                " GROUP BY path")
    true = dict(rows)
    g = sum(true.values())
    c = sorted(true.values(), reverse=True)[9]
    # Few counters force the summary to drop and subtract, as on large input.
    got = approx.approx_top_get_paths(_records(spark, data_root), 10, counters=1000).collect()
    est = {r["path"]: r["requests_estimate"] for r in got}
    assert len(est) == len(got) <= 10
    assert all(abs(est[p] - true[p]) <= 0.001 * g for p in est)
    assert all(p in est for p, v in true.items() if v > c + 0.002 * g)
    assert not any(true[p] < c - 0.002 * g for p in est)


def _brute_force_rank(rows, gap=1800, damping=0.85):
    rows = sorted(rows)
    paths = sorted({p for _, _, p in rows})
    idx = {p: i for i, p in enumerate(paths)}
    m = len(paths)
    weight: dict[tuple[int, int], int] = {}
    for (h1, t1, p1), (h2, t2, p2) in zip(rows, rows[1:]):
        if h1 == h2 and p1 != p2 and t2 - t1 <= gap:
            key = (idx[p1], idx[p2])
            weight[key] = weight.get(key, 0) + 1
    out = np.zeros(m)
    for (a, _), w in weight.items():
        out[a] += w
    r = np.full(m, 1.0 / m)
    for _ in range(2000):
        inc = np.zeros(m)
        for (a, b), w in weight.items():
            inc[b] += r[a] * w / out[a]
        nr = (1 - damping) / m + damping * (inc + r[out == 0].sum() / m)
        if np.abs(nr - r).max() < 1e-16:
            r = nr
            break
        r = nr
    return {p: r[idx[p]] for p in paths}


def test_transition_rank_matches_brute_force(spark):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Made-up visits: a hot host walking a cycle, others with gaps, ties,
    # repeated rows, a dangling page and a page reached only once.
    rows = []
    for i in range(120):
        rows.append(("hot", base + dt.timedelta(seconds=37 * i), f"/p{i % 5}"))
    rows += [("a", base, "/p1"), ("a", base, "/p0"), ("a", base + dt.timedelta(minutes=31), "/p2"),
             ("b", base, "/x"), ("b", base + dt.timedelta(minutes=5), "/x"),
             ("b", base + dt.timedelta(minutes=6), "/leaf"),
             ("c", base, "/p3"), ("c", base, "/p3"), ("c", base + dt.timedelta(seconds=59), "/p4"),
             ("c", base + dt.timedelta(seconds=61), "/only")]
    df = spark.createDataFrame(
        [(h, t, "GET", p) for h, t, p in rows] + [("d", base, "POST", "/post-only")],
        "host string, timestamp timestamp, method string, path string")
    got = {r["path"]: r["rank"] for r in graph.path_transition_rank(df).collect()}
    epoch = dt.datetime(1970, 1, 1)
    want = _brute_force_rank([(h, (t - epoch).total_seconds(), p) for h, t, p in rows])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[p] - want[p]) <= 1e-6 * want[p] for p in want)


def test_sessions_of_a_hot_host_match_sql(spark):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    # One host with a long chain of requests 29 minutes apart (one visit),
    # then a 31-minute silence, plus sparse other hosts.
    t = base
    for i in range(200):
        rows.append(("hot", t, f"/p{i % 7}"))
        t += dt.timedelta(minutes=29 if i < 150 else 1)
    rows.append(("hot", t + dt.timedelta(minutes=31), "/late"))
    rows += [("x", base, "/a"), ("x", base, "/a"), ("x", base + dt.timedelta(minutes=30), "/b"),
             ("y", base + dt.timedelta(hours=5), "/c")]
    df = spark.createDataFrame(
        [(h, ts, ts.date(), "GET", p, 0) for h, ts, p in rows],
        "host string, timestamp timestamp, request_date date, method string, path string,"
        " utc_offset_seconds int")
    got = sorted((r["host"], r["session_start"], r["session_end"], r["requests"],
                  r["distinct_paths"]) for r in sessions.host_sessions(df).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE access_records (host VARCHAR, \"timestamp\" TIMESTAMP, "
                "path VARCHAR)")
    con.executemany("INSERT INTO access_records VALUES (?, ?, ?)", rows)
    want = sorted(con.execute(sessions.HOST_SESSIONS_SQL).fetchall())
    assert got == [tuple(w) for w in want]
