"""Heuristic outputs: bot scores, clusters, rate anomalies and the forecast."""

from __future__ import annotations

import datetime as dt

from logspan.operators import timeseries
from logspan.schema import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _records(spark, rows):
    """rows: (host, instant, method, path, status, size); made up for the test."""
    return spark.createDataFrame(
        [(h, t, t.date(), m, p, "HTTP/1.0", s, z, 0) for h, t, m, p, s, z in rows],
        RECORD_SCHEMA)


def _sample(spark):
    rows = []
    # A crawler: asks for robots.txt, uses HEAD, active every hour.
    for i in range(96):
        t = T0 + dt.timedelta(minutes=15 * i)
        rows.append(("crawler", t, "HEAD" if i % 2 else "GET",
                     "/robots.txt" if i % 8 == 0 else f"/page{i}", 200, 100))
    # A reader: daytime pages with their images and style sheets.
    for i in range(40):
        t = T0 + dt.timedelta(hours=9, minutes=3 * i)
        rows.append(("reader", t, "GET", "/article.html", 200, 5000))
        rows.append(("reader", t, "GET", "/img/photo.jpg", 200, 20000))
        rows.append(("reader", t, "GET", "/static/site.css", 304, None))
    # A steady host with one burst minute.
    for i in range(60):
        rows.append(("steady", T0 + dt.timedelta(minutes=i, seconds=7), "GET", "/api", 200, 10))
    for j in range(50):
        rows.append(("steady", T0 + dt.timedelta(minutes=30, seconds=j), "GET", "/api", 200, 10))
    return _records(spark, rows)


def test_forecast_covers_the_next_week(spark):
    rows = []
    for day in range(14):
        for hour in (9, 10, 11):
            for k in range(hour):
                rows.append(("h", T0 + dt.timedelta(days=day, hours=hour, minutes=k), "GET",
                             "/", 200, 1))
    df = _records(spark, rows)
    out = timeseries.request_volume_forecast(df).collect()
    assert len(out) == 7 * 24
    last = (T0 + dt.timedelta(days=13)).date()
    assert {r["forecast_date"] for r in out} == {last + dt.timedelta(days=d) for d in range(1, 8)}
    by_hour = {}
    for r in out:
        by_hour.setdefault(r["hour"], set()).add(round(r["requests_forecast"], 6))
    assert by_hour[10] == {10.0} and by_hour[3] == {0.0}
