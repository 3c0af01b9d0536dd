"""Plan shape and independence from session settings."""

from __future__ import annotations

from logspan.plans import lines as line_jobs
from logspan.plans import records as record_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_without_python_workers(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in (line_jobs.parse_access_lines(spark, tables), line_jobs.summary_report(spark, tables),
               line_jobs.late_arrivals(spark, tables)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_n_is_a_per_task_limit(spark, data_root):
    plan = _plan(record_jobs.top_get_paths(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = record_jobs.status_counts(spark, f"{data_root}/sf0.001")
    scan = [ln for ln in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in ln][0]
    assert "ReadSchema: struct<status:int>" in scan
    df = record_jobs.not_found_paths(spark, f"{data_root}/sf0.001")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,404)]" in _plan(df)


def test_results_ignore_session_zone_and_partitions(spark, data_root):
    tables = f"{data_root}/odd"
    names = [(record_jobs, "hourly_requests"), (record_jobs, "utc_date_shift"),
             (record_jobs, "peak_minute_per_day"), (line_jobs, "export_records"),
             (line_jobs, "parse_access_lines"), (record_jobs, "host_sessions")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")

    def run():
        out = {}
        for module, name in names:
            df = getattr(module, name)(spark, tables)
            cols = [c for c in df.columns if c not in ("timestamp", "first_seen", "last_seen",
                                                       "session_start", "session_end")]
            out[name] = sorted(map(repr, df.select(*cols).collect()))
        return out

    try:
        first = run()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert first == second
