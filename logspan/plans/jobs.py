"""Whole jobs: the batch analysis, the JSON summary command and the report.

These are the end-to-end runs a team schedules.  Each reads raw lines,
parses them once, writes its durable output through Spark's commit
protocol, and answers its questions from the written (columnar) output or
from small aggregates, never by re-parsing the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logspan.operators import export, parse, ranking, report, sizes, traffic
from logspan.schema import RECORD_COLUMNS
from logspan.session import materialize, work_path
from logspan.sources import sinks
from logspan.sources.snapshots import current_path, replace_table
from logspan.sources.tables import read_access_lines, read_legacy_lines
from logspan.sources.text import read_log_text, read_logs


@dataclass
class LogAnalysis:
    """Outcome of :func:`run_log_analysis`.

    ``records`` is the stored request table as read back, ``report`` the
    one-row report stored beside it; the other DataFrames are its sections.
    """

    records_path: str
    valid_lines: int
    malformed_lines: int
    records: DataFrame
    report: DataFrame
    top_get_paths: DataFrame
    busiest_days: DataFrame
    status_counts: DataFrame
    size_stats: DataFrame


def run_log_analysis(lines: DataFrame, output_path: str, top_n: int = 10) -> LogAnalysis:
    """Parse raw lines, store valid records as Parquet and report on them.

    Blank lines are dropped; valid and malformed lines are counted by an
    observation on the same pass that writes the records, so the text is
    read and parsed exactly once.  The report (top GET paths, ten busiest
    dates, every status, size range) reads the written Parquet and is stored
    in ``<output_path>-report``.
    """
    ranking.check_positive(top_n)
    spark = lines.sparkSession
    parsed = parse.parse_access_lines(lines)
    quality = Observation("parse_quality")
    observed = parsed.observe(
        quality,
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("malformed"),
    )
    sinks.write_records(parse.valid_records(observed), output_path)
    counts = quality.get
    records = sinks.read_records(spark, output_path)
    valid, malformed = int(counts.get("valid", 0)), int(counts.get("malformed", 0))
    report_path = output_path.rstrip("/") + "-report"
    rows = batch_report(records, valid, malformed, top_n)
    replace_table(rows, report_path)
    stored = spark.read.schema(rows.schema).parquet(current_path(spark, report_path))

    def section(name: str) -> DataFrame:
        return stored.select(F.posexplode(name).alias("_at", "_row")).orderBy("_at").select("_row.*")

    return LogAnalysis(
        records_path=output_path,
        valid_lines=valid,
        malformed_lines=malformed,
        records=records,
        report=stored,
        top_get_paths=section("top_get_paths"),
        busiest_days=section("busiest_days"),
        status_counts=section("status_counts"),
        size_stats=stored.select("response_size_bytes.*"),
    )


def batch_report(records: DataFrame, valid: int, malformed: int, top_n: int = 10) -> DataFrame:
    """One row: line counts, top GET paths, ten busiest dates, statuses and sizes."""
    def listed(rows: DataFrame, order: Column, *columns: str) -> Column:
        entry = F.struct(order.alias("_order"), F.struct(*columns).alias("_row"))
        return rows.agg(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["_row"])).scalar()

    size = sizes.size_stats(records)
    return size.select(
        F.lit(valid).cast("bigint").alias("valid_records"),
        F.lit(malformed).cast("bigint").alias("malformed_records"),
        listed(ranking.top_get_paths(records, top_n), F.col("rank"), "path", "requests").alias("top_get_paths"),
        listed(ranking.busiest_days(records, 10), F.col("rank"), "request_date", "requests").alias("busiest_days"),
        listed(traffic.status_counts(records), F.col("status"), "status", "requests").alias("status_counts"),
        F.struct("minimum", "maximum", "average").alias("response_size_bytes"),
    )


def analyse_log_files(spark: SparkSession, input_path: str, output_path: str,
                      top_n: int = 10, encoding: str = "utf-8") -> LogAnalysis:
    """:func:`run_log_analysis` over plain-text log files at ``input_path``."""
    return run_log_analysis(read_log_text(spark, input_path, encoding), output_path, top_n)


@dataclass
class LoadedFiles:
    """Outcome of :func:`load_log_files`: the stored records with their file and
    line number, and how many lines were malformed."""

    records: DataFrame
    malformed_lines: int


def load_log_files(spark: SparkSession, input_path: str, output_path: str, encoding: str = "latin-1") -> LoadedFiles:
    """Store the valid lines of log files of any bytes with their place in the file.

    Unlike :func:`analyse_log_files` this keeps ``log_file`` and ``line_no``, so
    each record can be traced to its line.  Fails if a file is missing.
    """
    quality = Observation("malformed_lines")
    parsed = read_logs(spark, input_path, encoding).observe(quality, F.count_if(~F.col("valid")).alias("malformed"))
    records = parsed.where("valid").select("log_file", "line_no", *RECORD_COLUMNS)
    replace_table(records, output_path)
    stored = spark.read.schema(records.schema).parquet(current_path(spark, output_path))
    return LoadedFiles(stored, int(quality.get.get("malformed") or 0))


def spark_log_analysis(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The batch analysis over the ``access_lines`` table; returns the records."""
    out = work_path(spark, "parsed-logs")
    result = run_log_analysis(read_access_lines(spark, tables_dir), out, top_n)
    return result.records


def batch_job_report(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The batch analysis over ``access_lines``; returns the report it stored."""
    lines = read_access_lines(spark, tables_dir)
    return run_log_analysis(lines, work_path(spark, "parsed-logs"), top_n).report


def summary_json_job(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """Decode Latin-1 byte lines, summarise them and write the JSON report.

    Fails before writing when no line is valid.  Returns the written
    report as read back.
    """
    ranking.check_positive(top_n)
    path = work_path(spark, "summary")
    lines = read_legacy_lines(spark, tables_dir)
    text = lines.select(F.decode(F.col("raw"), "ISO-8859-1").alias("value"))
    summary = report.summary_from_kinds(parse.with_kind(text), top_n)
    sinks.write_summary_json(summary, path)
    return sinks.read_summary_json(spark, path)


def notebook_report(spark: SparkSession, tables_dir: str, top_n: int = 10,
                    bins: int = 40, quantile: float = 0.99) -> DataFrame:
    """The exploratory report as one row of nested sections.

    Sections: ``preview`` (first five records in export form),
    ``summary`` (the one-row traffic report), ``top_paths`` and
    ``status_table`` (ranked tables), ``daily_series`` (requests per date,
    date order), ``size_description`` (count, mean, deviation, quartiles)
    and ``size_histogram`` (capped sizes in equal-width bins).  The lines
    are parsed once; the valid records are saved to the checkpoint folder
    and every section is a small aggregate of that copy.
    """
    lines = read_access_lines(spark, tables_dir)
    kinds = materialize(parse.with_kind(lines.select("value")).filter(F.col("kind") != "blank")
                        .select("kind", *RECORD_COLUMNS))
    records = kinds.filter(F.col("kind") == "valid").select(*RECORD_COLUMNS)

    def rows(df: DataFrame, order: list[str]) -> Column:
        """A small result as an array of row structs, sorted by ``order``."""
        cols = df.columns
        keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(order)]
        entry = F.struct(*keys, F.struct(*cols).alias("_row"))
        return df.agg(F.transform(F.sort_array(F.collect_list(entry)),
                                  lambda e: e["_row"])).scalar()

    preview = export.preview_records(records, 5)
    top = ranking.top_get_paths(records, top_n)
    status = traffic.status_counts(records)
    daily = traffic.daily_requests(records)
    histogram = sizes.size_histogram(records, bins, quantile)
    profile = sizes.size_profile(records)
    summary = report.summary_from_kinds(kinds, top_n)
    return summary.select(
        rows(preview, ["rank"]).alias("preview"),
        F.struct(*summary.columns).alias("summary"),
        rows(top, ["rank"]).alias("top_paths"),
        rows(status, ["status"]).alias("status_table"),
        rows(daily, ["request_date"]).alias("daily_series"),
        profile.select(F.struct(*profile.columns)).scalar().alias("size_description"),
        rows(histogram, ["bin"]).alias("size_histogram"),
    )
