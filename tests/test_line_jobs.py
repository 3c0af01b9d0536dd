"""Jobs over raw line tables agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from logspan.operators import delivery, export, parse, sessions
from logspan.plans import lines as jobs
from logspan.plans import records as record_jobs
from tests.oracle import assert_same

CASES = [
    ("read_log_lines", jobs.read_log_lines, parse.READ_LOG_LINES_SQL),
    ("drop_blank_lines", jobs.drop_blank_lines, parse.DROP_BLANK_LINES_SQL),
    ("parse_access_lines", jobs.parse_access_lines, parse.PARSE_ACCESS_LINES_SQL),
    ("decode_latin1_lines", jobs.decode_latin1_lines, parse.DECODE_LATIN1_LINES_SQL),
    ("valid_records", jobs.valid_records, parse.VALID_RECORDS_SQL),
    ("parse_quality", jobs.parse_quality, parse.PARSE_QUALITY_SQL),
    ("parse_quality_by_file", jobs.parse_quality_by_file, parse.PARSE_QUALITY_BY_FILE_SQL),
    ("quarantine_malformed_lines", jobs.quarantine_malformed_lines,
     parse.QUARANTINE_MALFORMED_LINES_SQL),
    ("dedup_redelivered_lines", jobs.dedup_redelivered_lines,
     delivery.DEDUP_REDELIVERED_LINES_SQL),
    ("late_arrivals", jobs.late_arrivals, delivery.LATE_ARRIVALS_SQL),
    ("requests_by_server", jobs.requests_by_server, delivery.REQUESTS_BY_SERVER_SQL),
    ("check_manifest_coverage", jobs.check_manifest_coverage,
     delivery.CHECK_MANIFEST_COVERAGE_SQL),
    ("validate_access_records", jobs.validate_access_records,
     export.VALIDATE_ACCESS_RECORDS_SQL),
    ("clean_access_records", jobs.clean_access_records, export.CLEAN_ACCESS_RECORDS_SQL),
    ("export_records", jobs.export_records, export.EXPORT_RECORDS_SQL),
    ("preview_records", jobs.preview_records, export.PREVIEW_RECORDS_SQL),
    ("write_records", jobs.write_records, "SELECT * FROM access_records"),
    ("write_records_by_date", jobs.write_records_by_date, parse.VALID_RECORDS_SQL),
    ("host_sessions", record_jobs.host_sessions, sessions.HOST_SESSIONS_SQL),
    ("daily_sessions", record_jobs.daily_sessions, sessions.DAILY_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_job_matches_sql(spark, data_root, scale, name, job, sql):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_quality_laws(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    q = jobs.parse_quality(spark, tables_dir).collect()[0]
    assert q["non_blank_lines"] == q["valid_lines"] + q["malformed_lines"]
    rows = jobs.parse_quality_by_file(spark, tables_dir).collect()
    assert all(r["blank_lines"] + r["valid_lines"] + r["malformed_lines"] == r["lines"]
               for r in rows)
    total = spark.read.parquet(f"{tables_dir}/access_lines.parquet").count()
    assert sum(r["lines"] for r in rows) == total


def test_decoded_latin1_keeps_every_byte(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    decoded = jobs.decode_latin1_lines(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/legacy_lines.parquet")
    by_key = {(r["log_file"], r["line_no"]): r["raw"] for r in raw.collect()}
    rows = decoded.collect()
    assert rows
    for r in rows:
        assert r["value"].encode("latin-1") == bytes(by_key[(r["log_file"], r["line_no"])])
    assert any(r["valid"] for r in rows)


def test_paths_differing_in_one_byte_stay_distinct(spark):
    base = b'192.0.2.7 - - [15/Jul/2027:16:41:07 -0400] "GET /caf%s HTTP/1.0" 200 5'
    df = spark.createDataFrame(
        [("f", 1, base % b"\xe9"), ("f", 2, base % b"\xe8"), ("f", 3, b"\xef\xbb\xbf" + base % b"e")],
        "log_file string, line_no long, raw binary")
    rows = {r["line_no"]: r for r in parse.decode_latin1_lines(df).collect()}
    assert rows[1]["path"] == "/caf\xe9" and rows[2]["path"] == "/caf\xe8"
    # A leading UTF-8 byte-order mark stays as three characters (and is no
    # whitespace), so the host token absorbs it.
    assert rows[3]["value"].startswith("\xef\xbb\xbf") and rows[3]["host"].startswith("\xef")


def test_split_writes_records_and_quarantine_once(spark, data_root, scratch_dir):
    tables_dir = f"{data_root}/odd"
    lines = spark.read.parquet(f"{tables_dir}/access_lines.parquet")
    records_path, quarantine_path = jobs.split_valid_and_quarantine(
        lines, f"{scratch_dir}/split")
    stored = spark.read.parquet(records_path).select(*parse.RECORD_COLUMNS_SQL.replace(
        '"', "").replace(" ", "").split(","))
    assert_same(stored, tables_dir, parse.VALID_RECORDS_SQL)
    q = spark.read.parquet(quarantine_path).select("log_file", "line_no", "received_at", "value")
    assert_same(q, tables_dir, parse.QUARANTINE_MALFORMED_LINES_SQL)
