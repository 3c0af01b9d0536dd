"""Inputs at the edge of what is legal: results must be right, not merely present."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from logspan.operators import approx, delivery, export, sessions, sizes, timeseries, traffic
from logspan.operators.parse import parse_access_lines, valid_records, with_record
from logspan.plans import incremental, lines as line_jobs
from logspan.schema import RECORD_SCHEMA
from logspan.sources import sinks
from logspan.streaming.ingest import ExactlyOnceWriter, read_records_table

START = dt.datetime(2027, 5, 3, tzinfo=dt.timezone.utc)


def _records(spark, rows):
    """Records from (host, seconds after START, path, status, size)."""
    return spark.createDataFrame(
        [(host, START + dt.timedelta(seconds=s), (START + dt.timedelta(seconds=s)).date(),
          "GET", path, "HTTP/1.1", status, size, 0) for host, s, path, status, size in rows],
        RECORD_SCHEMA)


def _text(request="GET /x HTTP/1.1", end=" 200 5"):
    return f'198.51.100.4 - - [03/May/2027:09:30:00 +0000] "{request}"{end}'


@pytest.mark.parametrize("line, path", [
    (_text("GET" + " " * 100_000 + "x"), ""),
    (_text("GET /x" + " " * 100_000 + "HTTP/1.1"), "/x"),
    (_text("GET " + 'a"' * 50_000 + " HTTP/1.1"), 'a"' * 50_000),
    ('198.51.100.4 - - [03/May/2027:09:30:00 +0000] "GET' + " " * 100_000, None),
    (_text(end=" 200 " + "1_" * 50_000 + "1"), None),
    (_text(end=" " * 100_000 + "200"), None),
])
def test_very_long_lines_parse_in_one_pass(spark, line, path):
    df = with_record(spark.createDataFrame([("x",), (line,)], "value string")).orderBy(F.length("value"))
    df.collect()
    began = time.monotonic()
    record = df.collect()[1]["record"]
    assert time.monotonic() - began < 5
    assert (record and record["path"]) == path


def test_histogram_counts_capped_values(spark):
    records = _records(spark, [("h", i, "/", 200, 5) for i in range(300)] + [("h", 0, "/", 200, 1000)])
    filled = {r["bin"]: r["requests"] for r in sizes.size_histogram(records).collect() if r["requests"]}
    assert filled == {20: 301}


def test_scores_of_days_with_very_many_requests(spark, monkeypatch):
    days = spark.range(9).select(
        F.date_add(F.lit(START.date()), F.col("id").cast("int")).alias("request_date"),
        (F.lit(5_000_000_000) + F.col("id") % 2).alias("requests"))
    monkeypatch.setattr(timeseries, "daily_requests", lambda records: days)
    rows = timeseries.traffic_zscore_days(days).orderBy("request_date").collect()
    assert [round(r["baseline_stddev"], 3) for r in rows] == [0.535, 0.535]


def test_estimates_count_the_empty_path(spark):
    records = _records(spark, [("h", i, path, 200, 1) for i, path in enumerate(["", "/a", "/b", ""])])
    assert approx.approx_unique_paths(records).first()[0] == 3
    assert [tuple(r) for r in approx.approx_top_get_paths(records, 1).collect()] == [("", 2)]


def test_smallest_offset_is_a_violation(spark):
    records = _records(spark, [("h", 0, "/", 200, 1)]).withColumn("utc_offset_seconds", F.lit(-2**31))
    assert "offset" in {r["rule"] for r in export.validate_access_records(records).collect()}


def test_flat_traffic_has_a_flat_forecast(spark):
    records = _records(spark, [("h", 3600 * h, "/", 200, 1) for h in range(240) for _ in range(2)])
    assert {round(r["requests_forecast"], 9) for r in timeseries.request_volume_forecast(records).collect()} == {2.0}


def test_visits_with_a_gap_of_seconds(spark):
    records = _records(spark, [("h", s, "/", 200, 1) for s in (0, 4, 10, 15, 21)])
    rows = sessions.host_sessions(records, gap_seconds=5).orderBy("session_start").collect()
    assert [r["requests"] for r in rows] == [2, 2, 1]


def test_sections_of_paths(spark):
    paths = ["/img/a/b.gif", "/img", "/search?q=a/b", "/", "", "/img?x"]
    rows = traffic.path_prefix_traffic(_records(spark, [
        ("h", i, path, 404 if i == 0 else 200, None if path == "/" else 10) for i, path in enumerate(paths)])).collect()
    assert {r["section"]: (r["requests"], r["total_bytes"], round(r["error_share"], 3)) for r in rows} == {
        "/img": (3, 30, 0.333), "/search": (1, 10, 0.0), "/": (1, None, 0.0), "": (1, 10, 0.0)}


def test_files_that_came_late_as_a_whole(spark):
    hour = dt.timedelta(hours=1)
    lines = spark.createDataFrame(
        [("a", 1, START + hour, "x"), ("a", 1, START + 9 * hour, "x"), ("b", 1, START + 2 * hour, ""), ("open", 1, START, "")],
        "log_file string, line_no bigint, received_at timestamp, value string")
    manifest = spark.createDataFrame([("a", START), ("b", START), ("open", None)], "log_file string, closed_at timestamp")
    rows = delivery.late_file_report(lines, manifest).orderBy("log_file").collect()
    assert [(r["log_file"], r["lines"], r["delay_seconds"], r["late"]) for r in rows] == [("a", 1, 3600, False), ("b", 1, 7200, True)]


LINES = "log_file string, line_no bigint, received_at timestamp, value string"


@pytest.mark.parametrize("values", [[], ["not a line"], [_text()]])
def test_tables_without_lines_of_a_kind(spark, scratch_dir, values):
    lines = spark.createDataFrame([("007", i, START, v) for i, v in enumerate(values)], LINES)
    valid = sum(v == _text() for v in values)
    records, quarantine = line_jobs.split_valid_and_quarantine(lines, os.path.join(scratch_dir, "split"))
    assert (spark.read.parquet(records).count(), spark.read.parquet(quarantine).count()) == (valid, len(values) - valid)
    by_date = os.path.join(scratch_dir, "by-date")
    sinks.write_records_by_date(valid_records(parse_access_lines(lines)), by_date)
    assert sinks.read_records(spark, by_date).count() == valid
    merged = os.path.join(scratch_dir, "merged")
    ExactlyOnceWriter(merged)(lines, 0)
    assert [r["log_file"] for r in read_records_table(spark, merged).collect()] == ["007"] * valid
    loaded = os.path.join(scratch_dir, "loaded")
    manifest = spark.createDataFrame([("007", START)], "log_file string, closed_at timestamp")
    incremental.load_ready_files(lines, manifest, loaded)
    assert [r["log_file"] for r in incremental.read_ingested(spark, loaded).collect()] == ["007"] * valid
