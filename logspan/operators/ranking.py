"""Rankings: top-N reports over the request table.

A top-N is a counted aggregate followed by ``orderBy(...).limit(n)``, which
Spark plans as ``TakeOrderedAndProject``: each task keeps its own best ``n``
rows and only those reach the final merge, so nothing unbounded is sorted
in one place.  The 1-based ``rank`` is numbered after the limit, over at
most ``n`` rows.  Every ordering is total (ties broken by the key), so
results are deterministic; ties at the cut are not extended.

Per-group rankings (the top paths of each day) use a window with a
rank-limit filter, which Spark splits into a per-task partial limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspan.functions.localtime import local_minute_of_day, minute_text
from logspan.operators.traffic import (
    LOCAL_HOUR_SQL_EXPR,
    daily_requests,
    filter_method,
    hourly_requests,
    path_counts,
)
from logspan.schema import RECORD_COLUMNS


def check_positive(n: int, name: str = "N") -> int:
    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError(f"{name} must be a positive integer, got {n!r}")
    return n


def top_n(df: DataFrame, order: list[Column], n: int, rank_first: bool = True) -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order`` with a 1-based ``rank``."""
    check_positive(n)
    best = df.orderBy(*order).limit(n)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = [c for c in ranked.columns if c != "rank"]
    return ranked.select("rank", *cols) if rank_first else ranked.select(*cols, "rank")


def top_get_paths(records: DataFrame, n: int = 10) -> DataFrame:
    """Most requested GET paths: rank, path, requests."""
    return top_n(path_counts(records),
                 [F.desc("requests"), F.asc("path")], n)


TOP_GET_PATHS_SQL = """
SELECT (row_number() OVER (ORDER BY requests DESC, path))::INTEGER AS rank, path, requests
FROM (SELECT path, count(*)::BIGINT AS requests FROM access_records
      WHERE method = 'GET' GROUP BY path)
ORDER BY requests DESC, path LIMIT 10
"""


def top_hosts(records: DataFrame, n: int = 10) -> DataFrame:
    """Hosts with the most requests: rank, host, requests."""
    counts = records.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_n(counts, [F.desc("requests"), F.asc("host")], n)


TOP_HOSTS_SQL = """
SELECT (row_number() OVER (ORDER BY requests DESC, host))::INTEGER AS rank, host, requests
FROM (SELECT host, count(*)::BIGINT AS requests FROM access_records GROUP BY host)
ORDER BY requests DESC, host LIMIT 10
"""


def not_found_paths(records: DataFrame, n: int = 10) -> DataFrame:
    """Paths that most often answered 404 (all methods): rank, path, requests."""
    counts = (records.filter(F.col("status") == 404).groupBy("path")
              .agg(F.count(F.lit(1)).alias("requests")))
    return top_n(counts, [F.desc("requests"), F.asc("path")], n)


NOT_FOUND_PATHS_SQL = """
SELECT (row_number() OVER (ORDER BY requests DESC, path))::INTEGER AS rank, path, requests
FROM (SELECT path, count(*)::BIGINT AS requests FROM access_records
      WHERE status = 404 GROUP BY path)
ORDER BY requests DESC, path LIMIT 10
"""


def bytes_by_path(records: DataFrame, n: int = 10) -> DataFrame:
    """Paths by total bytes served: rank, path, total_bytes, requests."""
    totals = records.groupBy("path").agg(
        F.sum("size").alias("total_bytes"),
        F.count(F.lit(1)).alias("requests"),
    ).filter(F.col("total_bytes").isNotNull())
    return top_n(totals, [F.desc("total_bytes"), F.asc("path")], n)


BYTES_BY_PATH_SQL = """
SELECT (row_number() OVER (ORDER BY total_bytes DESC, path))::INTEGER AS rank,
       path, total_bytes, requests
FROM (SELECT path, sum(size)::BIGINT AS total_bytes, count(*)::BIGINT AS requests
      FROM access_records GROUP BY path HAVING count(size) > 0)
ORDER BY total_bytes DESC, path LIMIT 10
"""


def busiest_days(records: DataFrame, n: int = 10) -> DataFrame:
    """Local dates by request volume: rank, request_date, requests."""
    return top_n(daily_requests(records),
                 [F.desc("requests"), F.asc("request_date")], n)


BUSIEST_DAYS_SQL = """
SELECT (row_number() OVER (ORDER BY requests DESC, request_date))::INTEGER AS rank,
       request_date, requests
FROM (SELECT request_date, count(*)::BIGINT AS requests FROM access_records
      GROUP BY request_date)
ORDER BY requests DESC, request_date LIMIT 10
"""


def busiest_day(records: DataFrame) -> DataFrame:
    """The local date with most requests, earliest on ties; no row if empty."""
    return busiest_days(records, 1).select("request_date", "requests")


BUSIEST_DAY_SQL = """
SELECT request_date, count(*)::BIGINT AS requests FROM access_records
GROUP BY request_date ORDER BY requests DESC, request_date LIMIT 1
"""


def busiest_hours(records: DataFrame, n: int = 10) -> DataFrame:
    """Local (date, hour) pairs by volume: rank, request_date, hour, requests."""
    return top_n(hourly_requests(records),
                 [F.desc("requests"), F.asc("request_date"), F.asc("hour")], n)


BUSIEST_HOURS_SQL = f"""
SELECT (row_number() OVER (ORDER BY requests DESC, request_date, hour))::INTEGER AS rank,
       request_date, hour, requests
FROM (SELECT request_date, {LOCAL_HOUR_SQL_EXPR} AS hour, count(*)::BIGINT AS requests
      FROM access_records GROUP BY 1, 2)
ORDER BY requests DESC, request_date, hour LIMIT 10
"""

# Total order for listing individual requests: the row's own columns.
_RECORD_ORDER_TAIL = ["timestamp", "host", "path", "method", "protocol", "status",
                      "utc_offset_seconds"]


def largest_responses(records: DataFrame, n: int = 10) -> DataFrame:
    """Requests with the largest known sizes: rank and the nine columns."""
    known = records.filter(F.col("size").isNotNull())
    order = [F.desc("size")] + [F.asc(c) for c in _RECORD_ORDER_TAIL]
    return top_n(known.select(*RECORD_COLUMNS), order, n)


LARGEST_RESPONSES_SQL = """
SELECT (row_number() OVER (ORDER BY size DESC, "timestamp", host, path, method, protocol,
                           status, utc_offset_seconds))::INTEGER AS rank,
       host, "timestamp", request_date, method, path, protocol, status, size,
       utc_offset_seconds
FROM access_records WHERE size IS NOT NULL
ORDER BY size DESC, "timestamp", host, path, method, protocol, status, utc_offset_seconds
LIMIT 10
"""


def top_paths_by_day(records: DataFrame, n: int = 10) -> DataFrame:
    """Per local date, its top GET paths: request_date, rank, path, requests."""
    check_positive(n)
    counts = (filter_method(records).groupBy("request_date", "path")
              .agg(F.count(F.lit(1)).alias("requests")))
    in_day = Window.partitionBy("request_date").orderBy(F.desc("requests"), F.asc("path"))
    return (counts.withColumn("rank", F.row_number().over(in_day).cast("int"))
            .filter(F.col("rank") <= n)
            .select("request_date", "rank", "path", "requests"))


TOP_PATHS_BY_DAY_SQL = """
SELECT request_date, rank, path, requests FROM (
  SELECT request_date, path, requests,
         (row_number() OVER (PARTITION BY request_date
                             ORDER BY requests DESC, path))::INTEGER AS rank
  FROM (SELECT request_date, path, count(*)::BIGINT AS requests FROM access_records
        WHERE method = 'GET' GROUP BY request_date, path))
WHERE rank <= 10
"""


def peak_minute_per_day(records: DataFrame) -> DataFrame:
    """Per local date, the busiest local minute (earliest on ties) and its count.

    Two aggregates, no window: counts per (date, minute), then per date the
    minute whose (count, earliest) key is largest.
    """
    minute = local_minute_of_day(F.col("timestamp"), F.col("utc_offset_seconds"))
    per_minute = records.groupBy("request_date", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"))
    best = per_minute.groupBy("request_date").agg(
        F.max(F.struct(F.col("requests"), (-F.col("minute")).alias("neg_minute")))
        .alias("best"))
    return best.select(
        "request_date",
        minute_text(-F.col("best.neg_minute")).alias("peak_minute"),
        F.col("best.requests").alias("peak_requests"),
    )


PEAK_MINUTE_PER_DAY_SQL = """
SELECT request_date,
       lpad((minute // 60)::VARCHAR, 2, '0') || ':' || lpad((minute % 60)::VARCHAR, 2, '0')
         AS peak_minute,
       requests AS peak_requests
FROM (
  SELECT request_date, minute, requests,
         row_number() OVER (PARTITION BY request_date ORDER BY requests DESC, minute) AS rn
  FROM (SELECT request_date,
               ((((epoch("timestamp")::BIGINT + utc_offset_seconds) % 86400) + 86400)
                 % 86400 // 60)::INTEGER AS minute,
               count(*)::BIGINT AS requests
        FROM access_records GROUP BY 1, 2))
WHERE rn = 1
"""
