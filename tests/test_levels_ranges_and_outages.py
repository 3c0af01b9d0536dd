"""Level shifts, distinct hosts of date ranges and visits cut off by outages."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from logspan.operators import gaps, levels
from logspan.plans import lines, records

from .oracle import assert_same


def _total(values, starts, price):
    """Cost of one way to cut, and what decides between equal ones."""
    bounds = [*starts, len(values)]
    spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:]))
    noise = np.mean(np.diff(values) ** 2) / 2
    return spread + price * np.log(len(values)) * noise * len(starts)


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(6)
    for trial in range(30):
        n = int(rng.integers(2, 13))
        values = np.repeat(rng.integers(0, 30, 4), 4)[:n] + rng.integers(0, 3, n) * 0.5
        found = levels.best_cuts(values, 2, 1.0)
        ways = [[0]] + [
            [0, *cuts] for k in range(1, n // 2) for cuts in itertools.combinations(range(2, n - 1), k)
            if min(np.diff([0, *cuts, n])) >= 2
        ]
        ways = ways if n >= 4 else [[0]]
        cheapest = min(_total(values, w, 1.0) for w in ways)
        equal = [w for w in ways if _total(values, w, 1.0) <= cheapest + 1e-7]
        assert found == min(equal, key=lambda w: (len(w), w))


def _requests(spark, counts):
    """One request table with the given number of requests in each hour from a Monday on."""
    first = dt.datetime(2026, 3, 2)
    rows = [(first + dt.timedelta(hours=h), n) for h, n in enumerate(counts) if n]
    hours = spark.createDataFrame(rows, "timestamp timestamp, n int")
    return hours.select(F.explode(F.sequence(F.lit(1), "n")), "timestamp").select(
        "timestamp", F.to_date("timestamp").alias("request_date"), F.lit(0).alias("utc_offset_seconds"))


def test_a_planted_shift_is_found_and_a_weekly_rhythm_is_not(spark):
    # A made-up rhythm: busy by day, silent at night.
    week = [(h % 24 > 6) * (10 + h % 5) for h in range(168)]
    flat = levels.traffic_level_shifts(_requests(spark, week * 3)).collect()
    assert [(r["hours"], r["level"]) for r in flat] == [(3 * 168 - 7, 0.0)]
    rng = random.Random(1)
    busy = [n + rng.randrange(2) for n in week * 3] + [n + 20 + rng.randrange(2) for n in week]
    busy[0] = 1
    found = sorted(map(tuple, levels.traffic_level_shifts(_requests(spark, busy)).collect()))
    assert [(str(r[0]), r[1]) for r in found] == [("2026-03-02", 0), ("2026-03-23", 0)]
    assert found[1][4] - found[0][4] == pytest.approx(20, abs=1)
    assert sum(r[3] for r in found) == sum(busy)
    assert levels.traffic_level_shifts(_requests(spark, [1]).limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_hosts_of_ranges_are_within_five_percent(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    found = {(r["last_date"], r["days"]): r["hosts_estimate"] for r in records.unique_hosts_by_range(spark, path).collect()}
    exact = duckdb.sql(f"""
        WITH r AS (FROM read_parquet('{path}/access_records.parquet')), d AS (SELECT DISTINCT request_date AS last FROM r)
        SELECT last, days, count(DISTINCT host) FROM d, (SELECT unnest([7, 28]) AS days) JOIN r
          ON request_date BETWEEN last - days::INTEGER + 1 AND last GROUP BY ALL""").fetchall()
    assert found.keys() == {(last, days) for last, days, _ in exact}
    assert all(abs(found[last, days] - n) <= 0.05 * n for last, days, n in exact)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_visits_cut_off_equal_all_pairs(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    assert_same(lines.outage_interrupted_visits(spark, path), path, gaps.OUTAGE_INTERRUPTED_VISITS_SQL)
