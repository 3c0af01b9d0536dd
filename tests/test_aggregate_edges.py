"""Aggregates on small hand-built request tables, including degenerate ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from logspan.operators import ranking, sizes, timeseries, traffic
from logspan.schema import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def records(spark, rows):
    """rows: (host, day offset, method, path, status, size)."""
    data = [(h, T0 + dt.timedelta(days=d), (T0 + dt.timedelta(days=d)).date(), m, p,
             "HTTP/1.0", s, z, 0) for h, d, m, p, s, z in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_quartiles_interpolate_and_cap(spark):
    df = records(spark, [("a", 0, "GET", "/", 200, z) for z in (1, 2, 4, 10)]
                 + [("a", 0, "GET", "/", 304, None)])
    p = sizes.size_profile(df).collect()[0]
    assert (p["count"], p["min"], p["max"]) == (4, 1, 10)
    assert p["mean"] == pytest.approx(4.25)
    assert p["stddev"] == pytest.approx(np.std([1, 2, 4, 10], ddof=1))
    assert (p["q25"], p["q50"], p["q75"]) == pytest.approx((1.75, 3.0, 5.5))
    capped = sorted(r["capped_size"] for r in sizes.capped_sizes(df).collect())
    assert capped == pytest.approx([1, 2, 4, 9.82])
    hist = sorted(sizes.size_histogram(df).collect(), key=lambda r: r["bin"])
    assert len(hist) == 40 and sum(r["requests"] for r in hist) == 4
    counts, edges = np.histogram(np.minimum([1, 2, 4, 10], 9.82), bins=40, range=(1, 9.82))
    assert [r["requests"] for r in hist] == list(counts)
    assert hist[0]["lower"] == pytest.approx(edges[0])


def test_degenerate_sizes(spark):
    one = records(spark, [("a", 0, "GET", "/", 200, 7)])
    p = sizes.size_profile(one).collect()[0]
    assert p["count"] == 1 and p["stddev"] is None and p["q50"] == 7.0
    same = records(spark, [("a", 0, "GET", "/", 200, 5), ("b", 0, "GET", "/", 200, 5)])
    hist = {r["bin"]: r for r in sizes.size_histogram(same).collect()}
    assert hist[20]["requests"] == 2 and hist[0]["lower"] == pytest.approx(4.5)
    assert hist[39]["upper"] == pytest.approx(5.5)
    unknown = records(spark, [("a", 0, "HEAD", "/", 200, None)])
    s = sizes.size_stats(unknown).collect()[0]
    assert (s["minimum"], s["maximum"], s["average"]) == (None, None, None)
    assert sizes.size_histogram(unknown).count() == 0
    assert sizes.capped_sizes(unknown).count() == 0
    p = sizes.size_profile(unknown).collect()[0]
    assert p["count"] == 0 and p["mean"] is None and p["q25"] is None


def test_counts_ties_and_empty_rankings(spark):
    df = records(spark, [("a", 5, "POST", "/x", 204, 1), ("b", 5, "POST", "/y", 304, 1),
                         ("c", 2, "POST", "/z", 204, 1), ("d", 2, "POST", "/z", 204, 1)])
    assert ranking.top_get_paths(df).count() == 0
    s = traffic.success_counts(df).collect()[0]
    assert (s["successful_responses"], s["non_200_responses"]) == (0, 4)
    best = ranking.busiest_day(df).collect()
    assert [(r["request_date"], r["requests"]) for r in best] == [
        ((T0 + dt.timedelta(days=2)).date(), 2)]
    empty = df.limit(0)
    assert ranking.busiest_day(empty).count() == 0
    assert traffic.total_records(empty).collect()[0][0] == 0
    with pytest.raises(ValueError):
        ranking.busiest_days(df, 0)


def test_every_status_is_listed_and_repeats_count(spark):
    rows = [("a", 0, "GET", "/", 100 + 7 * i, 1) for i in range(25)]
    rows += [rows[0], rows[0]]
    df = records(spark, rows)
    counts = {r["status"]: r["requests"] for r in traffic.status_counts(df).collect()}
    assert len(counts) == 25 and counts[100] == 3
    classes = {r["status_class"]: r["requests"] for r in traffic.status_class_counts(df).collect()}
    assert sum(classes.values()) == 27


def test_weekly_window_counts_missing_days_as_zero(spark):
    df = records(spark, [("a", d, "GET", "/", 200, 1) for d in (0, 0, 3, 9, 10)])
    rows = {r["request_date"]: (r["requests"], r["week_requests"])
            for r in timeseries.rolling_weekly_requests(df).collect()}

    def day(n):
        return (T0 + dt.timedelta(days=n)).date()

    assert rows[day(3)] == (1, 3) and rows[day(9)] == (1, 2) and rows[day(10)] == (1, 2)
    z = {r["request_date"]: r for r in timeseries.traffic_zscore_days(df).collect()}
    assert set(z) == {day(9), day(10)}
    assert z[day(9)]["baseline_mean"] == pytest.approx(1 / 7)
    assert z[day(9)]["baseline_stddev"] == pytest.approx(np.std([0, 0, 1, 0, 0, 0, 0], ddof=1))
