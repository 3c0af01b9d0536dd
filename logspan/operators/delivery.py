"""Delivery checks on raw line tables: copies, lateness and the manifest.

The collector delivers lines at least once, so one (log_file, line_no) may
arrive several times as identical rows.  Deduplication is one hash
aggregate keyed by (log_file, line_no); those keys are nearly unique, so
the shuffle is evenly spread whatever the host or path skew.  Per-file and
per-server counts are pre-aggregated before any join with the manifest, so
the join sees one row per file (or per file and date), not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.operators.parse import parse_access_lines, parsed_lines_sql, with_kind

KEY = ["log_file", "line_no"]


def dedup_redelivered_lines(lines: DataFrame, *parts: str) -> DataFrame:
    """One row per (log_file, line_no): the earliest copy, then smallest text.

    Blank and malformed lines stay; equal text at different line numbers
    stays, since those are separate requests.  ``parts`` names columns that
    tell parts of a file apart by line number; they are kept, and lines
    already dealt out by file and part are not shuffled again.
    """
    file, number = KEY
    best = lines.groupBy(file, *parts, number).agg(
        F.min(F.struct("received_at", "value")).alias("_first"))
    return best.select(*KEY, *parts, F.col("_first.received_at").alias("received_at"),
                       F.col("_first.value").alias("value"))


DEDUP_REDELIVERED_LINES_SQL = """
SELECT log_file, line_no, received_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY log_file, line_no
                               ORDER BY received_at, value) AS rn
  FROM access_lines)
WHERE rn = 1
"""


def late_arrivals(lines: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per log file: valid lines, lines later than the limit, worst delay.

    Each (log_file, line_no) counts once, at its earliest delivery.  The
    delay is the arrival instant minus the parsed request instant; the
    worst delay is in whole seconds rounded down and may be negative.
    """
    # Copies of a line are equal, so lines are parsed where they are read and
    # only their keys and two instants meet.
    parsed = parse_access_lines(lines).filter(F.col("valid"))
    first = parsed.groupBy(*KEY).agg(F.min("received_at").alias("received_at"),
                                     F.min("timestamp").alias("timestamp"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return first.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(delay_us > F.lit(int(limit_seconds) * 1_000_000)).alias("late_lines"),
        F.floor(F.max(delay_us) / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def requests_by_server(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Valid lines per (server, local date); unlisted files get server NULL.

    Lines are first counted per (log_file, request_date), which shrinks
    them to one row per file and day; only that table meets the manifest.
    """
    per_file = (parse_access_lines(lines.select("log_file", "value"))
                .filter(F.col("valid"))
                .groupBy("log_file", "request_date")
                .agg(F.count(F.lit(1)).alias("requests")))
    servers = manifest.select("log_file", "server")
    return (per_file.join(servers, "log_file", "left")
            .groupBy("server", "request_date")
            .agg(F.sum("requests").cast("bigint").alias("requests")))


def check_manifest_coverage(line_tables: list[DataFrame], manifest: DataFrame) -> DataFrame:
    """File names found on one side only: 'unlisted' lines or 'empty' entries."""
    counts = None
    for table in line_tables:
        part = table.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines"))
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("log_file").agg(F.sum("lines").cast("bigint").alias("lines"))
    listed = manifest.select("log_file", F.lit(True).alias("_listed")).distinct()
    both = counts.join(listed, "log_file", "full_outer")
    return both.filter(F.col("lines").isNull() | F.col("_listed").isNull()).select(
        "log_file",
        F.when(F.col("_listed").isNull(), F.lit("unlisted")).otherwise(F.lit("empty"))
        .alias("issue"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


CHECK_MANIFEST_COVERAGE_SQL = """
WITH c AS (
  SELECT log_file, count(*)::BIGINT AS lines FROM (
    SELECT log_file FROM access_lines UNION ALL SELECT log_file FROM legacy_lines)
  GROUP BY log_file),
m AS (SELECT DISTINCT log_file FROM log_files)
SELECT coalesce(c.log_file, m.log_file) AS log_file,
       CASE WHEN m.log_file IS NULL THEN 'unlisted' ELSE 'empty' END AS issue,
       coalesce(c.lines, 0)::BIGINT AS lines
FROM c FULL OUTER JOIN m ON c.log_file = m.log_file
WHERE c.log_file IS NULL OR m.log_file IS NULL
"""


LATE_ARRIVALS_SQL = f"""
WITH first AS ({DEDUP_REDELIVERED_LINES_SQL}),
p AS (SELECT * FROM ({parsed_lines_sql('first')}) WHERE kind = 'valid'),
d AS (SELECT log_file, epoch_us(received_at) - epoch_us("timestamp") AS delay_us FROM p)
SELECT log_file, count(*)::BIGINT AS valid_lines,
       count(*) FILTER (WHERE delay_us > 3600000000)::BIGINT AS late_lines,
       floor(max(delay_us) / 1000000.0)::BIGINT AS max_delay_seconds
FROM d GROUP BY log_file
"""

REQUESTS_BY_SERVER_SQL = f"""
SELECT m.server, p.request_date, count(*)::BIGINT AS requests
FROM ({parsed_lines_sql('access_lines')}) p LEFT JOIN log_files m ON p.log_file = m.log_file
WHERE p.kind = 'valid'
GROUP BY m.server, p.request_date
"""


def late_file_report(lines: DataFrame, manifest: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per closed file with lines: how long after its closing they arrived.

    ``late`` marks files of which not one line came within the limit.
    """
    arrived = lines.groupBy(*KEY).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    files = arrived.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"))
    closed = manifest.filter(F.col("closed_at").isNotNull()).select("log_file", "closed_at")
    delay_us = F.unix_micros("first_received_at") - F.unix_micros("closed_at")
    return files.join(closed, "log_file").select(
        "log_file", "lines", "closed_at", "first_received_at", "last_received_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
        (delay_us > limit_seconds * 1_000_000).alias("late"))


LATE_FILE_REPORT_SQL = """
SELECT l.log_file, count(DISTINCT line_no)::BIGINT AS lines, any_value(closed_at) AS closed_at,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       floor((epoch_us(min(received_at)) - epoch_us(any_value(closed_at))) / 1000000)::BIGINT
         AS delay_seconds,
       epoch_us(min(received_at)) - epoch_us(any_value(closed_at)) > 3600000000 AS late
FROM access_lines l JOIN log_files f ON f.log_file = l.log_file AND closed_at IS NOT NULL
GROUP BY l.log_file
"""
