"""Sources, sinks, the summary report and the whole batch job."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from logspan.operators.parse import parse_access_lines, valid_records
from logspan.operators.report import summary_report
from logspan.plans.jobs import analyse_log_files, run_log_analysis
from logspan.sources import sinks


def _line(host, day, method, path, status, size):
    return f'{host} - - [{day}/Nov/2027:07:15:00 +0000] "{method} {path} HTTP/1.1" {status} {size}'


# Made-up traffic of a small shop.
SUMMARY_LINES = [
    _line("shop-1", "08", "GET", "/cart", 200, 40),
    _line("shop-2", "08", "GET", "/cart", 503, 7),
    _line("shop-1", "09", "GET", "/help?q=tea", 200, "-"),
    _line("shop-3", "09", "GET", "/cart", 200, 1000),
    _line("shop-3", "09", "PUT", "/cart", 201, 13),
    "collector restarted",
    "\t",
]


def _lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_summary_report_fields(spark):
    row = summary_report(_lines_df(spark, SUMMARY_LINES), top_n=5).collect()[0]
    assert row["total_records"] == 5 and row["malformed_lines"] == 1
    assert [(p["path"], p["requests"]) for p in row["top_get_paths"]] == [
        ("/cart", 3), ("/help?q=tea", 1)]
    assert (row["busiest_day"]["date"], row["busiest_day"]["requests"]) == ("2027-11-09", 3)
    assert row["status_counts"] == {200: 3, 201: 1, 503: 1}
    assert (row["successful_responses"], row["non_200_responses"]) == (3, 2)
    sizes = row["response_size_bytes"]
    assert (sizes["minimum"], sizes["maximum"], sizes["average"]) == (7, 1000, 265.0)


def test_summary_averages_the_largest_sizes(spark):
    largest = 2**63 - 1
    lines = [_line("shop-1", "08", "GET", "/dump", 200, largest)] * 3
    sizes = summary_report(_lines_df(spark, lines)).collect()[0]["response_size_bytes"]
    assert (sizes["maximum"], sizes["average"]) == (largest, float(largest))


def test_summary_order_of_equals_and_no_records(spark):
    values = [_line("n", day, "GET", path, 302, 1) for day, path in (
        ("21", "/tea"), ("20", "/jam"), ("21", "/jam"), ("20", "/tea"), ("22", "/Tea"))]
    row = summary_report(_lines_df(spark, values), top_n=2).collect()[0]
    assert [p["path"] for p in row["top_get_paths"]] == ["/jam", "/tea"]
    assert row["busiest_day"]["date"] == "2027-11-20"
    assert (row["successful_responses"], row["non_200_responses"]) == (0, 5)
    [none] = summary_report(_lines_df(spark, ["  ", "?", "!"])).collect()
    assert (none["total_records"], none["malformed_lines"]) == (0, 2)
    assert none["top_get_paths"] == [] and none["status_counts"] == {}
    assert none["busiest_day"] is None and none["response_size_bytes"]["average"] is None
    with pytest.raises(ValueError):
        summary_report(_lines_df(spark, SUMMARY_LINES), top_n=0)


def test_summary_json_keeps_nulls_and_refuses_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    values = [_line("a", "01", "GET", "/a", 200, "-")]
    sinks.write_summary_json(summary_report(_lines_df(spark, values)), path)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    doc = json.loads(open(os.path.join(path, files[0]), encoding="utf-8").read())
    assert list(doc) == ["total_records", "malformed_lines", "top_get_paths", "busiest_day",
                         "status_counts", "successful_responses", "non_200_responses",
                         "response_size_bytes"]
    assert doc["response_size_bytes"] == {"minimum": None, "maximum": None, "average": None}
    back = sinks.read_summary_json(spark, path).collect()[0]
    assert back["status_counts"] == {200: 1}
    other = os.path.join(scratch_dir, "refused")
    with pytest.raises(ValueError):
        sinks.write_summary_json(summary_report(_lines_df(spark, ["junk"])), other)
    assert not os.path.exists(other)


def test_records_round_trip_and_replace(spark, data_root, scratch_dir):
    recs = spark.read.parquet(f"{data_root}/odd/access_records.parquet")
    path = os.path.join(scratch_dir, "records")
    sinks.write_records(recs.limit(10), path)
    sinks.write_records(recs, path)
    back = sinks.read_records(spark, path)
    assert back.exceptAll(recs).count() == 0 and recs.exceptAll(back).count() == 0


def test_records_by_date_partitions_and_replaces(spark, data_root, scratch_dir):
    recs = spark.read.parquet(f"{data_root}/sf0.01/access_records.parquet")
    path = os.path.join(scratch_dir, "by-date")
    sinks.write_records_by_date(recs, path)
    one_day = recs.agg(F.min("request_date")).collect()[0][0]
    sinks.write_records_by_date(recs.filter(F.col("request_date") == one_day), path)
    folders = [d for d in os.listdir(path) if d.startswith("request_date=")]
    assert folders == [f"request_date={one_day.isoformat()}"]
    back = sinks.read_records(spark, path)
    assert back.columns[2] == "request_date"
    assert back.count() == recs.filter(F.col("request_date") == one_day).count()


def test_batch_job_counts_and_stores_records(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "access.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(SUMMARY_LINES) + "\n")
    out = os.path.join(scratch_dir, "out")
    result = analyse_log_files(spark, folder, out, top_n=3)
    assert (result.valid_lines, result.malformed_lines) == (5, 1)
    assert result.records.count() == 5
    [stored] = spark.read.parquet(out + "-report").collect()
    assert (stored["valid_records"], stored["malformed_records"]) == (5, 1)
    assert [tuple(r) for r in stored["top_get_paths"]] == [("/cart", 3), ("/help?q=tea", 1)]
    assert [r["path"] for r in result.top_get_paths.collect()] == ["/cart", "/help?q=tea"]
    assert [tuple(r) for r in result.status_counts.collect()] == [(200, 3), (201, 1), (503, 1)]
    with pytest.raises(ValueError):
        run_log_analysis(_lines_df(spark, SUMMARY_LINES), out, top_n=-1)
