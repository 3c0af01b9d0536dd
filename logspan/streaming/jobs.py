"""Streaming jobs over arriving log lines.

All running figures ride on the exactly-once ingest of
:mod:`logspan.streaming.ingest`: each micro-batch stores its newly seen
lines once and writes one small per-batch *delta* table that holds every
running figure, computed by a single grouping-sets aggregate; the current
figure is the combination of the deltas (sums, or minimums for first
sightings).  Because deltas are written per batch with overwrite,
restarts never change a figure, however late or often a line arrives.

Windows and visits are reported once, when no line can change them any more
(:mod:`logspan.streaming.closing`).
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.operators.ranking import check_positive, top_n
from logspan.session import path_exists
from logspan.streaming import closing
from logspan.streaming.ingest import (
    DELTAS,
    DeltaFn,
    read_delta_table,
    read_quarantine_table,
    read_records_table,
    start_ingest,
)

def _is_valid():
    return F.col("kind") == "valid"


# Grouping sets of the per-batch figures, over the key columns
# (request_date, status, get_path, log_file, host).
KEYS = ("request_date", "status", "get_path", "log_file", "host")
FIGURE_SETS = {
    "daily_requests": "request_date",
    "status_counts": "status",
    "get_path_counts": "get_path",
    "file_quality": "log_file",
    "new_hosts": "host",
}
FIGURES, MALFORMED = "figures", "malformed"
MALFORMED_SCHEMA = ("log_file string, malformed_lines bigint, "
                    "first struct<line_no: bigint, value: string>, batch_id bigint")


def _grouping_id(key: str) -> int:
    """grouping_id() of the set that keeps only ``key`` (bits for the others)."""
    return sum(1 << (len(KEYS) - 1 - i) for i, k in enumerate(KEYS) if k != key)


def batch_figures(kinds: DataFrame) -> DataFrame:
    """All running figures of one batch from a single grouping-sets aggregate."""
    valid = _is_valid()
    keyed = kinds.select(
        F.when(valid, F.col("request_date")).alias("request_date"),
        F.when(valid, F.col("status")).alias("status"),
        F.when(valid & (F.col("method") == "GET"), F.col("path")).alias("get_path"),
        "log_file",
        F.when(valid, F.col("host")).alias("host"),
        "kind", "received_at", "timestamp",
    )
    return keyed.groupingSets([[k] for k in KEYS], *KEYS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "valid").alias("valid_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        F.min(F.when(F.col("kind") == "valid", F.col("received_at"))).alias("first_received_at"),
        F.min(F.when(F.col("kind") == "valid", F.col("timestamp"))).alias("first_request"),
    )


def _malformed_by_file(kinds: DataFrame) -> DataFrame:
    return kinds.filter("kind = 'malformed'").groupBy("log_file").agg(
        F.count(F.lit(1)).alias("malformed_lines"), F.min(F.struct("line_no", "value")).alias("first"))


#: The tables each batch adds to: all figures, and malformed lines by file.
DELTA_TABLES: dict[str, DeltaFn] = {FIGURES: batch_figures, MALFORMED: _malformed_by_file}


def _figure(spark: SparkSession, output: str, name: str, out_key: str | None = None,
            sums: tuple[str, ...] = (), mins: tuple[str, ...] = ()) -> DataFrame:
    key = FIGURE_SETS[name]
    deltas = read_delta_table(spark, output, FIGURES).filter(
        (F.col("gid") == _grouping_id(key)) & F.col(key).isNotNull())
    aggs = [F.sum(c).cast("bigint").alias(c) for c in sums]
    aggs += [F.min(c).alias(c) for c in mins]
    return deltas.groupBy(F.col(key).alias(out_key or key)).agg(*aggs)


def run_ingest(lines: DataFrame, output: str, checkpoint: str,
               lateness_seconds: int = 600, timeout_seconds: float | None = None) -> None:
    """Run the ingest query over all available lines and wait for it."""
    close = partial(closing.close_windows, lateness_seconds=lateness_seconds)
    query = start_ingest(lines, output, checkpoint, DELTA_TABLES, (close, closing.report_new_hosts))
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def ingested_records(spark: SparkSession, output: str) -> DataFrame:
    return read_records_table(spark, output)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    return read_quarantine_table(spark, output)


def daily_requests(spark: SparkSession, output: str) -> DataFrame:
    return _figure(spark, output, "daily_requests", sums=("valid_lines",)) \
        .withColumnRenamed("valid_lines", "requests")


def status_counts(spark: SparkSession, output: str) -> DataFrame:
    return _figure(spark, output, "status_counts", sums=("valid_lines",)) \
        .withColumnRenamed("valid_lines", "requests")


def top_get_paths(spark: SparkSession, output: str, n: int = 10) -> DataFrame:
    check_positive(n)
    counts = _figure(spark, output, "get_path_counts", "path", sums=("valid_lines",)) \
        .withColumnRenamed("valid_lines", "requests")
    return top_n(counts, [F.desc("requests"), F.asc("path")], n)


def parse_quality_by_file(spark: SparkSession, output: str) -> DataFrame:
    return _figure(spark, output, "file_quality",
                   sums=("lines", "blank_lines", "valid_lines", "malformed_lines"))


def quarantine_by_file(spark: SparkSession, output: str) -> DataFrame:
    """Malformed lines of each file so far, with the first of them by number."""
    path = os.path.join(output, DELTAS, MALFORMED)
    deltas = (spark.read.schema(MALFORMED_SCHEMA).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], MALFORMED_SCHEMA))
    return deltas.groupBy("log_file").agg(
        F.sum("malformed_lines").alias("malformed_lines"), F.min("first").alias("first")
    ).select("log_file", "malformed_lines", F.col("first.line_no").alias("first_line_no"),
             F.col("first.value").alias("first_value"))


def new_hosts(spark: SparkSession, output: str) -> DataFrame:
    """Each host as reported when first seen, with the earliest request known by now."""
    earliest = _figure(spark, output, "new_hosts", mins=("first_request",))
    return closing.new_hosts(spark, output).drop("batch_id").join(earliest, "host")


def minute_counts(spark: SparkSession, output: str, open_too: bool = True) -> DataFrame:
    """Requests per minute.  ``open_too`` adds the minutes still open, as they stand."""
    return closing.windows(spark, output, closing.MINUTE, open_too).select("window_start", "requests")


def error_alerts(spark: SparkSession, output: str, share: float = 0.05,
                 minimum: int = 20, open_too: bool = True) -> DataFrame:
    """Five-minute windows whose server-error share exceeds ``share``."""
    errors = F.col("server_errors") / F.col("requests")
    return closing.windows(spark, output, closing.FIVE_MINUTES, open_too).filter(
        (F.col("requests") >= minimum) & (errors > share)).withColumn("error_share", errors)


def host_visits(spark: SparkSession, output: str, open_too: bool = True) -> DataFrame:
    """Each host's visits: host, session_start, session_end, requests."""
    return closing.visits(spark, output, open_too)


# DuckDB statements of the final stream results over the stored line table:
# each (log_file, line_no) taken once, at its earliest delivery.
def _first_parsed_sql() -> str:
    from logspan.operators.delivery import DEDUP_REDELIVERED_LINES_SQL
    from logspan.operators.parse import parsed_lines_sql

    return (f"WITH first AS ({DEDUP_REDELIVERED_LINES_SQL}), "
            f"p AS ({parsed_lines_sql('first')}) ")


STREAM_INGEST_RECORDS_SQL = _first_parsed_sql() + """
SELECT log_file, line_no, host, "timestamp", request_date, method, path, protocol, status,
       size, utc_offset_seconds
FROM p WHERE kind = 'valid'
"""

STREAM_DAILY_REQUESTS_SQL = _first_parsed_sql() + """
SELECT request_date, count(*)::BIGINT AS requests FROM p WHERE kind = 'valid'
GROUP BY request_date
"""

STREAM_STATUS_COUNTS_SQL = _first_parsed_sql() + """
SELECT status, count(*)::BIGINT AS requests FROM p WHERE kind = 'valid' GROUP BY status
"""

STREAM_TOP_GET_PATHS_SQL = _first_parsed_sql() + """
SELECT (row_number() OVER (ORDER BY requests DESC, path))::INTEGER AS rank, path, requests
FROM (SELECT path, count(*)::BIGINT AS requests FROM p
      WHERE kind = 'valid' AND method = 'GET' GROUP BY path)
ORDER BY requests DESC, path LIMIT 10
"""

STREAM_PARSE_QUALITY_BY_FILE_SQL = _first_parsed_sql() + """
SELECT log_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE kind = 'valid')::BIGINT AS valid_lines,
       count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines
FROM p GROUP BY log_file
"""

STREAM_QUARANTINE_BY_FILE_SQL = _first_parsed_sql() + """
SELECT log_file, count(*)::BIGINT AS malformed_lines, min(line_no)::BIGINT AS first_line_no,
       arg_min(value, line_no) AS first_value
FROM p WHERE kind = 'malformed' GROUP BY log_file
"""

STREAM_NEW_HOSTS_SQL = _first_parsed_sql() + """
SELECT host, min(received_at) AS first_received_at, min("timestamp") AS first_request
FROM p WHERE kind = 'valid' GROUP BY host
"""

STREAM_MINUTE_COUNTS_SQL = _first_parsed_sql() + """
SELECT to_timestamp(w) AS window_start, count(*)::BIGINT AS requests
FROM (SELECT (epoch("timestamp")::BIGINT // 60) * 60 AS w, received_at FROM p
      WHERE kind = 'valid')
WHERE epoch_us(received_at) <= (w + 60 + 600) * 1000000
GROUP BY w
"""

STREAM_ERROR_ALERTS_SQL = _first_parsed_sql() + """
SELECT to_timestamp(w) AS window_start, requests, server_errors,
       server_errors / requests AS error_share
FROM (
  SELECT w, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors
  FROM (SELECT (epoch("timestamp")::BIGINT // 300) * 300 AS w, received_at, status FROM p
        WHERE kind = 'valid')
  WHERE epoch_us(received_at) <= (w + 300 + 600) * 1000000
  GROUP BY w)
WHERE requests >= 20 AND server_errors / requests > 0.05
"""
