"""Missing lines, silences, visits, retention, pseudonyms and repaired lines."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from logspan.operators import gaps, hosts, malformed, visits
from logspan.plans import consolidate
from logspan.plans import lines as line_jobs
from logspan.plans import records as record_jobs
from tests.oracle import assert_same

CASES = [
    ("entry_exit_paths", record_jobs.entry_exit_paths, visits.ENTRY_EXIT_PATHS_SQL),
    ("peak_concurrent_visits", record_jobs.peak_concurrent_visits, visits.PEAK_CONCURRENT_VISITS_SQL),
    ("weekly_host_retention", record_jobs.weekly_host_retention, hosts.WEEKLY_HOST_RETENTION_SQL),
    ("missing_file_lines", line_jobs.missing_file_lines, gaps.MISSING_FILE_LINES_SQL),
    ("server_silences", line_jobs.server_silences, gaps.SERVER_SILENCES_SQL),
    ("malformed_line_reasons", line_jobs.malformed_line_reasons, malformed.MALFORMED_LINE_REASONS_SQL),
    ("recover_combined_lines", consolidate.recover_combined_lines, malformed.RECOVER_COMBINED_LINES_SQL),
    ("consolidate_server_logs", consolidate.consolidate_server_logs, consolidate.CONSOLIDATE_SERVER_LOGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_missing_numbers_as_ranges(spark, monkeypatch):
    monkeypatch.setattr(gaps, "NUMBERS_PER_RANGE", 4)
    rows = [("a", n) for n in (2, 3, 3, 7)] + [("b", 1), ("c", 0), ("d", 13)]
    found = gaps.missing_file_lines(spark.createDataFrame(rows, "log_file string, line_no long")).collect()
    found = {r["log_file"]: (r["last_line_no"], r["missing_lines"], [tuple(x) for x in r["missing_ranges"]]) for r in found}
    assert found == {"a": (7, 4, [(1, 1), (4, 6)]), "b": (1, 0, []), "d": (13, 12, [(1, 12)])}


def test_reasons_and_repairs_of_malformed_lines(spark):
    # Made-up lines: quotes inside an agent, an odd last token, a bad time.
    head = "h - - [02/Feb/2027:03:04:05 +0000]"
    texts = [
        f'{head} "GET /a HTTP/1.0" 200 7 "-" "x \\" 200 5 "', f'{head} "GET /a HTTP/1.0" 200 7x"',
        'h - - [02/Feb/2027:24:04:05 +0000] "GET /a HTTP/1.0" 200 1.5', "prose", f'{head} "GET /a HTTP/1.0" 200 7 "-"',
        f'{head} "GET /a HTTP/1.0" 200 7',
    ]
    lines = spark.createDataFrame([("f", i, None, t) for i, t in enumerate(texts)],
                                  "log_file string, line_no long, received_at timestamp, value string")
    reasons = {r["reason"]: (r["lines"], r["first_line_no"]) for r in malformed.malformed_line_reasons(lines).collect()}
    assert reasons == {"layout": (3, 0), "size": (1, 1), "time": (1, 2)}
    found = {r["line_no"]: r for r in malformed.reread_malformed_lines(lines).collect()}
    assert [n for n, r in sorted(found.items()) if r["host"]] == [0] and set(found) == {0, 1, 2, 3, 4}
    assert (found[0]["size"], found[0]["referrer"], found[0]["user_agent"]) == (7, None, 'x \\" 200 5 ')


def test_pseudonyms_are_keyed_hashes(spark, data_root):
    records = spark.read.parquet(f"{data_root}/odd/access_records.parquet")
    exported = hosts.pseudonymize_hosts(records, "made-up secret")
    ids = {r[0] for r in exported.select("host_id").distinct().collect()}
    names = {r[0] for r in records.select("host").distinct().collect()}
    assert ids == {hmac.new(b"made-up secret", n.encode(), hashlib.sha256).hexdigest() for n in names}
    assert exported.count() == records.count() and "host" not in exported.columns
    with pytest.raises(ValueError):
        hosts.pseudonymize_hosts(records, "")


def test_bot_paths_are_ranked(spark, data_root):
    rows = record_jobs.bot_paths(spark, f"{data_root}/sf0.01").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["requests"] >= b["requests"] >= b["bots"] for a, b in zip(rows, rows[1:]))
