"""Jobs over the raw line tables, as functions of ``(spark, tables_dir)``.

Jobs that write output put it under a fresh folder in the shared checkpoint folder and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.operators import delivery, export, gaps, malformed, parse, report, templates
from logspan.schema import RECORD_COLUMNS
from logspan.session import materialize, work_path
from logspan.sources import sinks
from logspan.sources.tables import (
    ACCESS_LINES,
    read_access_lines,
    read_access_records,
    read_legacy_lines,
    read_log_files,
    read_log_lines as read_lines_table,
    table_path,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_access_lines(spark, tables_dir)


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_table(spark, table_path(tables_dir, ACCESS_LINES))


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.drop_blank_lines(read_access_lines(spark, tables_dir))


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_access_lines(_lines(spark, tables_dir)).select(
        "log_file", "line_no", "value", "valid", *RECORD_COLUMNS)


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.valid_records(parse.parse_access_lines(_lines(spark, tables_dir)))


def parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_quality(_lines(spark, tables_dir))


def parse_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_quality_by_file(_lines(spark, tables_dir))


def decode_latin1_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.decode_latin1_lines(read_legacy_lines(spark, tables_dir)).select(
        "log_file", "line_no", "value", "valid", *RECORD_COLUMNS)


def dedup_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.dedup_redelivered_lines(read_access_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, limit_seconds: int = 3600) -> DataFrame:
    return delivery.late_arrivals(read_access_lines(spark, tables_dir), limit_seconds)


def requests_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.requests_by_server(_lines(spark, tables_dir), read_log_files(spark, tables_dir))


def check_manifest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.check_manifest_coverage(
        [read_access_lines(spark, tables_dir), read_legacy_lines(spark, tables_dir)],
        read_log_files(spark, tables_dir))


def summary_report(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    return report.summary_report(_lines(spark, tables_dir), top_n)


def split_valid_and_quarantine(lines: DataFrame, path: str) -> tuple[str, str]:
    """Write a record table and a quarantine table; return both paths.

    The records have log_file, line_no and the nine record columns, the
    quarantine log_file, line_no, received_at and the untouched text.  Lines
    are parsed once and saved; both tables are cut from that copy, and either
    may be empty.
    """
    parsed = parse.parse_access_lines(lines)
    parsed = materialize(parsed.withColumn("value", F.when(~F.col("valid"), F.col("value"))), "parsed")
    records, quarantine = f"{path}/records", f"{path}/quarantine"
    (parsed.filter("valid").select("log_file", "line_no", *RECORD_COLUMNS)
     .write.mode("overwrite").parquet(records))
    (parsed.filter("NOT valid").select("log_file", "line_no", "received_at", "value")
     .write.mode("overwrite").parquet(quarantine))
    return records, quarantine


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines into the record table and the quarantine; return the latter."""
    _, quarantine_path = split_valid_and_quarantine(
        _lines(spark, tables_dir), work_path(spark, "quarantine"))
    schema = "log_file string, line_no bigint, received_at timestamp, value string"
    return spark.read.schema(schema).parquet(quarantine_path)


def write_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "records")
    sinks.write_records(read_access_records(spark, tables_dir), path)
    return sinks.read_records(spark, path)


def write_records_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "records-by-date")
    records = parse.valid_records(parse.parse_access_lines(_lines(spark, tables_dir)))
    sinks.write_records_by_date(records, path)
    return sinks.read_records(spark, path)


def write_summary_json(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    path = work_path(spark, "summary-json")
    sinks.write_summary_json(report.summary_report(_lines(spark, tables_dir), top_n), path)
    return sinks.read_summary_json(spark, path)


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.export_records(read_access_records(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return export.preview_records(read_access_records(spark, tables_dir), n)


def validate_access_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.validate_access_records(read_access_records(spark, tables_dir))


def clean_access_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``access_records`` that break no grammar rule."""
    return export.clean_records(read_access_records(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str, limit_seconds: int = 3600) -> DataFrame:
    return delivery.late_file_report(
        read_access_lines(spark, tables_dir), read_log_files(spark, tables_dir), limit_seconds)


def missing_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.missing_file_lines(read_access_lines(spark, tables_dir))


def server_silences(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    return gaps.server_silences(
        read_access_lines(spark, tables_dir), read_legacy_lines(spark, tables_dir), gap_seconds)


def outage_interrupted_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.outage_interrupted_visits(read_access_lines(spark, tables_dir), read_legacy_lines(spark, tables_dir))


def malformed_line_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed.malformed_line_reasons(read_access_lines(spark, tables_dir))


def malformed_line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return templates.malformed_line_templates(read_access_lines(spark, tables_dir))
