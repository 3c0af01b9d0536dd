"""Shared routes, cache sizes, templates of malformed lines and restated daily figures."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from logspan.operators import caching, parse, routes, templates
from logspan.plans import restate
from logspan.sources.tables import read_access_lines, read_access_records

from .oracle import assert_same, duck_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _shared_routes(requests, min_visits, gap=1800):
    """Every route, by looking at all parts of all visits.  ``requests``: (host, timestamp, method, path)."""
    visits, last = [], {}
    for host, at, method, path in sorted(requests, key=lambda r: (r[0], r[1], r[3])):
        if host not in last or (at - last[host]).total_seconds() > gap:
            visits.append([])
        last[host] = at
        if method == "GET" and visits[-1][-1:] != [path]:
            visits[-1].append(path)
    counts, kept = collections.Counter(), {}
    length = 2
    # Longer parts cannot be in more visits, so the search ends with the first length that has none.
    while length == 2 or kept[length - 1]:
        parts = collections.Counter(p for v in visits for p in {tuple(v[i:i + length]) for i in range(len(v) - length + 1)})
        kept[length] = {p: n for p, n in parts.items() if n >= min_visits}
        counts.update(kept[length])
        length += 1
    inner = {(part, n) for p, n in counts.items() for part in (p[1:], p[:-1])}
    return {p: n for p, n in counts.items() if (p, n) not in inner}


def _found(routes_found):
    rows = routes_found.collect()
    found = {tuple(r["paths"]): r["visits"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_shared_routes_equal_a_search_through_all_parts(spark):
    rng = random.Random(8)
    at, requests = START, []
    for _ in range(500):
        at += dt.timedelta(seconds=rng.choice([0, 0, 20, 70, 400, 1900]))
        # One host makes most requests; the empty path is a path.
        requests.append((rng.choice(["proxy"] * 6 + ["a", "b", "c"]), at, rng.choice(["GET"] * 9 + ["get"]), rng.choice(["", "/", "/a", "/A"])))
    tour = [f"/tour/{i}" for i in range(9)]
    requests += [(f"guest{n}", START + dt.timedelta(minutes=i), "GET", p) for n in range(3) for i, p in enumerate(tour)]
    requests += requests[:40]
    records = spark.createDataFrame(requests, "host string, timestamp timestamp, method string, path string")
    expected = _shared_routes(requests, 3)
    assert expected[tuple(tour)] == 3 and len(expected) > 10
    assert _found(routes.frequent_routes(routes.visit_steps(records), 3, block=4)) == expected
    assert _found(routes.frequent_routes(routes.visit_steps(records.limit(0)))) == {}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_shared_routes_of_stored_requests(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    _, requests = duck_rows(path, 'SELECT host, "timestamp", method, path FROM access_records')
    found = _found(routes.frequent_routes(routes.visit_steps(read_access_records(spark, path)), 2))
    assert found == _shared_routes(requests, 2)


def test_smaller_values_before_each_value():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 8, 100):
        values = rng.integers(0, 20, size)
        assert caching.smaller_before(values).tolist() == [int((values[:i] < v).sum()) for i, v in enumerate(values)]


@pytest.mark.parametrize("tables, block", [("sf0.01", 700), ("odd", 50), ("odd", caching.BLOCK)])
def test_cache_hits_equal_counting_the_paths_between(spark, data_root, tables, block):
    path = f"{data_root}/{tables}"
    assert_same(caching.cache_hit_curve(read_access_records(spark, path), block), path, caching.CACHE_HIT_CURVE_SQL)


def test_cache_of_few_requests(spark):
    def curve(paths, method="GET"):
        rows = [(START + dt.timedelta(seconds=i), method, p) for i, p in enumerate(paths)]
        records = spark.createDataFrame(rows, "timestamp timestamp, method string, path string")
        return sorted(map(tuple, caching.cache_hit_curve(records).collect()))

    assert curve("abaa") == [(1, 1, 0.25), (2, 2, 0.5)]
    assert curve("a") == [(1, 0, 0.0)]
    assert curve("ab", method="get") == []


def test_templates_leave_out_what_varies(spark):
    # Made-up lines: a month written in full, and a writer's own messages.
    hosts = ["".join(p) for p in itertools.product("abcde", repeat=2)]
    values = [f'{h} - - [0{i % 9}/February/2026:10:00:{i} -0500] "GET /{h[::-1]} HTTP/1.0" 200 {i}' for i, h in enumerate(hosts)]
    values += ["worker 7 restarted", "  worker\t12 restarted", "", 'x - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.0" 200 1']
    lines = spark.createDataFrame([("f", START, v) for v in values], "log_file string, received_at timestamp, value string")
    found = {r["template"]: r["lines"] for r in templates.malformed_line_templates(lines).collect()}
    assert found == {
        '<*> - - [<n>/February/<n>:<n>:<n>:<n> <n>] "GET <*> HTTP/<n>.<n>" <n> <n>': 25, "worker <n> restarted": 2}
    assert templates.malformed_line_templates(lines.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_malformed_line_has_one_template(spark, data_root, tables):
    lines = read_access_lines(spark, f"{data_root}/{tables}")
    rows = templates.malformed_line_templates(lines).collect()
    assert len({r["template"] for r in rows}) == len(rows)
    assert sum(r["lines"] for r in rows) == parse.parse_quality(lines).first()["malformed_lines"]


def test_restated_figures_survive_a_stop_and_repeated_runs(spark, sf_dir, scratch_dir, monkeypatch):
    some_days = F.col("received_at").between("2026-03-01", "2026-03-05")
    lines = read_access_lines(spark, sf_dir).where(some_days)
    # Some lines arrive again two days later.
    again = lines.where("line_no % 5 = 0").withColumn("received_at", F.col("received_at") + F.expr("interval 2 days"))
    lines.unionByName(again).write.parquet(f"{scratch_dir}/access_lines.parquet")
    lines, target = read_access_lines(spark, scratch_dir), os.path.join(scratch_dir, "report")

    def history():
        return restate.read_state(spark, target, restate.HISTORY).select(
            "run_date", "request_date", "new_requests", "requests", "hosts")

    publish, runs = restate._publish, []

    def stop_in_third_run(*args):
        runs.append(args)
        if len(runs) == 3:
            raise RuntimeError("stopped")
        publish(*args)

    monkeypatch.setattr(restate, "_publish", stop_in_third_run)
    with pytest.raises(RuntimeError, match="stopped"):
        restate.restate_received_days(lines, target)
    restate.restate_received_days(lines, target)
    assert_same(history(), scratch_dir, restate.RESTATE_DAILY_REPORT_SQL)
    restate.restate_day(restate.valid_lines(lines), target, dt.date(2026, 3, 2))
    assert_same(history(), scratch_dir, restate.RESTATE_DAILY_REPORT_SQL)

    current = restate.read_state(spark, target, restate.REPORT).select("request_date", "requests", "hosts")
    assert_same(current, scratch_dir, f"""
        SELECT request_date, max(requests) AS requests, max(hosts) AS hosts
        FROM ({restate.RESTATE_DAILY_REPORT_SQL}) GROUP BY request_date""")


def test_a_block_of_requests_needs_little_memory():
    previous = np.random.default_rng(5).permutation(caching.BLOCK)
    tracemalloc.start()
    try:
        caching.smaller_before(previous)
        assert tracemalloc.get_traced_memory()[1] < 40 * 2**20
    finally:
        tracemalloc.stop()
