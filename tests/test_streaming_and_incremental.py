"""Streaming ingest and incremental loads: exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time

from pyspark.sql import functions as F

from logspan.plans import incremental
from logspan.streaming import closing, jobs
from logspan.streaming.ingest import ExactlyOnceWriter, line_stream, read_records_table

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _line(host, minute, status=200, path="/a"):
    stamp = (T0 + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{host} - - [{stamp} +0000] "GET {path} HTTP/1.0" {status} 10'


def _arrivals():
    """Made-up deliveries: (file, line_no, received_at, text), in arrival order.

    Includes a redelivered line (same key and text) in a later batch, a blank
    line, a malformed line, and a line that arrives 20 minutes late.
    """
    rows = []
    for i in range(30):
        rows.append(("s1/a.log", i + 1, T0 + dt.timedelta(minutes=i, seconds=5),
                     _line(f"h{i % 4}", i, 500 if i % 3 == 0 else 200)))
    rows.append(("s1/a.log", 31, T0 + dt.timedelta(minutes=31), "   "))
    rows.append(("s1/a.log", 32, T0 + dt.timedelta(minutes=32), "broken text"))
    rows.append(("s2/b.log", 1, T0 + dt.timedelta(minutes=33), _line("late", 2)))
    rows.append(("s1/a.log", 5, T0 + dt.timedelta(minutes=4, seconds=5), _line("h0", 4, 200)))
    return rows


def _stage(spark, rows, landing, groups):
    """Write ``rows`` as one file per group, with increasing modification times."""
    os.makedirs(landing, exist_ok=True)
    size = (len(rows) + groups - 1) // groups
    stamp = time.time() - 1000
    for g in range(groups):
        part = rows[g * size:(g + 1) * size]
        if not part:
            continue
        out = os.path.join(landing, f"batch-{g:03d}")
        spark.createDataFrame(part, "log_file string, line_no long, received_at timestamp,"
                                    " value string").coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.rename(os.path.join(out, f), os.path.join(landing, f"part-{g:03d}.parquet"))
                os.utime(os.path.join(landing, f"part-{g:03d}.parquet"),
                         (stamp + g, stamp + g))


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_gives_same_tables(spark, scratch_dir):
    rows = _arrivals()
    full_in, full_out = os.path.join(scratch_dir, "full-in"), os.path.join(scratch_dir, "full")
    _stage(spark, rows, full_in, 5)
    jobs.run_ingest(line_stream(spark, full_in), full_out, os.path.join(scratch_dir, "ck1"))

    # Same arrivals, stopped after the first two files and started again.
    part_in, part_out = os.path.join(scratch_dir, "part-in"), os.path.join(scratch_dir, "part")
    staged = os.path.join(scratch_dir, "staged")
    _stage(spark, rows, staged, 5)
    os.makedirs(part_in)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(part_in, f))
    ck = os.path.join(scratch_dir, "ck2")
    jobs.run_ingest(line_stream(spark, part_in), part_out, ck)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(part_in, f))
    jobs.run_ingest(line_stream(spark, part_in), part_out, ck)

    for reader in (jobs.ingested_records, jobs.daily_requests, jobs.status_counts,
                   jobs.parse_quality_by_file, jobs.new_hosts, jobs.minute_counts,
                   jobs.quarantined_lines):
        assert _collect(reader(spark, full_out)) == _collect(reader(spark, part_out))

    records = jobs.ingested_records(spark, full_out)
    assert records.count() == 31
    assert records.select("log_file", "line_no").distinct().count() == 31
    quality = {r["log_file"]: r for r in jobs.parse_quality_by_file(spark, full_out).collect()}
    assert (quality["s1/a.log"]["blank_lines"], quality["s1/a.log"]["malformed_lines"]) == (1, 1)
    minutes = {r["window_start"]: r["requests"] for r in jobs.minute_counts(spark, full_out)
               .collect()}
    # The late line (request at minute 2, arriving at minute 33) is past the
    # 10-minute lateness and counts in no window; minute 2 keeps its own line.
    assert minutes[T0 + dt.timedelta(minutes=2)] == 1
    assert sum(minutes.values()) == 30


def test_quarantine_counts_follow_the_stream(spark, scratch_dir):
    rows = _arrivals()
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    rows.append(("s1/a.log", 7, T0 + dt.timedelta(minutes=40), "earlier number, later arrival"))
    _stage(spark, rows[:6] + rows[7:], landing, 3)
    jobs.run_ingest(line_stream(spark, landing), out, os.path.join(scratch_dir, "ck"))
    assert _collect(jobs.quarantine_by_file(spark, out)) == [("s1/a.log", 2, 7, "earlier number, later arrival")]
    assert jobs.quarantine_by_file(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    rows = _arrivals()
    df = spark.createDataFrame(rows, "log_file string, line_no long, received_at timestamp,"
                                     " value string")
    out = os.path.join(scratch_dir, "merged")
    writer = ExactlyOnceWriter(out)
    writer(df.limit(10), 0)
    writer(df, 1)
    first = _collect(read_records_table(spark, out))
    writer(df, 1)
    writer(df, 2)
    assert _collect(read_records_table(spark, out)) == first
    assert len(first) == 31


def test_independent_steps_of_a_batch_run_side_by_side(spark, scratch_dir):
    df = spark.createDataFrame(_arrivals(), "log_file string, line_no long, received_at timestamp, value string")
    both, seen = threading.Barrier(2, timeout=60), []

    def step(stored, output, batch_id):
        both.wait()
        seen.append((stored.count(), batch_id))

    ExactlyOnceWriter(os.path.join(scratch_dir, "out"), None, step, step)(df, 3)
    assert seen == [(33, 3)] * 2


def test_a_batch_of_many_log_files_writes_few_files(spark, scratch_dir):
    rows = [(f"s{i}/a.log", 1, T0, _line(f"h{i}", i % 60)) for i in range(200)]
    df = spark.createDataFrame(rows, "log_file string, line_no long, received_at timestamp, value string")
    out = os.path.join(scratch_dir, "out")
    ExactlyOnceWriter(out, jobs.DELTA_TABLES, closing.close_windows)(df, 0)
    assert read_records_table(spark, out).count() == 200
    assert spark.read.parquet(os.path.join(out, "lines")).where("batch_id = 0").count() == 200
    written = [f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert len(written) <= 40


def test_later_batches_compile_little_new_code(spark, scratch_dir):
    compiled = spark.sparkContext._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    writer = ExactlyOnceWriter(os.path.join(scratch_dir, "out"), jobs.DELTA_TABLES, closing.close_windows, closing.report_new_hosts)
    counts = []
    for i in range(5):
        rows = [(f"s{i}/a.log", n + 1, T0 + dt.timedelta(hours=i), _line(f"h{n}", 60 * i + n)) for n in range(20)]
        before = compiled.getCount()
        writer(spark.createDataFrame(rows, "log_file string, line_no long, received_at timestamp, value string"), i)
        counts.append(compiled.getCount() - before)
    # Spark keeps 100 compiled classes; a batch that needs about as many finds none of them again.
    assert max(counts[3:]) < 70, counts


def test_incremental_load_resumes_without_loss_or_duplicates(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{tables}/access_lines.parquet")
    manifest = spark.read.parquet(f"{tables}/log_files.parquet")
    one_shot = os.path.join(scratch_dir, "one")
    assert incremental.load_ready_files(lines, manifest, one_shot) > 0
    assert incremental.load_ready_files(lines, manifest, one_shot) == 0
    want = _collect(incremental.read_ingested(spark, one_shot))

    # A first run sees half of the closed files; its record of loaded files
    # is then lost, as if the run stopped before finishing.
    resumed = os.path.join(scratch_dir, "resumed")
    names = sorted(r[0] for r in manifest.filter(F.col("closed_at").isNotNull())
                   .select("log_file").collect())
    early = manifest.filter(F.col("log_file").isin(names[: len(names) // 2]))
    incremental.load_ready_files(lines, early, resumed)
    loaded = os.path.join(resumed, incremental.LOADED)
    for f in os.listdir(loaded):
        if f.endswith(".parquet"):
            os.remove(os.path.join(loaded, f))
    incremental.load_ready_files(lines, manifest, resumed)
    assert _collect(incremental.read_ingested(spark, resumed)) == want
    open_files = {r[0] for r in manifest.filter(F.col("closed_at").isNull()).collect()}
    assert not open_files & {r[0] for r in incremental.read_ingested(spark, resumed)
                             .select("log_file").distinct().collect()}
