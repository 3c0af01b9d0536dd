"""Traffic counts over the request table.

Every function takes the request table (the nine record columns) and
returns a lazy DataFrame.  Grouped counts are hash aggregates with map-side
partial counting, so a hot key (one proxy host sending a tenth of all
requests, ``/index.html`` on top of the path list) collapses to one partial
row per task before the shuffle.  Dates are the ``request_date`` column, the
calendar date as written in each line, so no result depends on the session
time zone.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``access_records``; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.functions.localtime import local_hour, utc_date

GET = "GET"


def total_records(records: DataFrame) -> DataFrame:
    """One row: the number of request records, repeated rows included."""
    return records.agg(F.count(F.lit(1)).alias("total_records"))


TOTAL_RECORDS_SQL = """
SELECT count(*)::BIGINT AS total_records FROM access_records
"""


def filter_method(records: DataFrame, method: str = GET) -> DataFrame:
    """Rows whose method equals ``method`` exactly (case-sensitive)."""
    return records.filter(F.col("method") == F.lit(method))


def filter_get_requests(records: DataFrame) -> DataFrame:
    """GET requests only; ``get`` or ``GET `` do not match."""
    return filter_method(records, GET)


FILTER_GET_REQUESTS_SQL = """
SELECT host, "timestamp", request_date, method, path, protocol, status, size,
       utc_offset_seconds
FROM access_records WHERE method = 'GET'
"""


def path_counts(records: DataFrame, method: str = GET) -> DataFrame:
    """Requests per exact path among rows with the given method."""
    return (filter_method(records, method).groupBy("path")
            .agg(F.count(F.lit(1)).alias("requests")))


PATH_COUNTS_SQL = """
SELECT path, count(*)::BIGINT AS requests FROM access_records
WHERE method = 'GET' GROUP BY path
"""


def daily_requests(records: DataFrame) -> DataFrame:
    """Requests per local calendar date; dates without rows are absent."""
    return records.groupBy("request_date").agg(F.count(F.lit(1)).alias("requests"))


DAILY_REQUESTS_SQL = """
SELECT request_date, count(*)::BIGINT AS requests FROM access_records
GROUP BY request_date
"""


def status_counts(records: DataFrame) -> DataFrame:
    """Requests per status code, every code that occurs."""
    return records.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS requests FROM access_records GROUP BY status
"""


def success_counts(records: DataFrame) -> DataFrame:
    """One row: status exactly 200 against every other status."""
    return records.agg(
        F.count_if(F.col("status") == 200).alias("successful_responses"),
        F.count_if(F.col("status") != 200).alias("non_200_responses"),
    )


SUCCESS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 200)::BIGINT AS successful_responses,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS non_200_responses
FROM access_records
"""


def method_counts(records: DataFrame) -> DataFrame:
    """Requests per method token, case kept."""
    return records.groupBy("method").agg(F.count(F.lit(1)).alias("requests"))


METHOD_COUNTS_SQL = """
SELECT method, count(*)::BIGINT AS requests FROM access_records GROUP BY method
"""


def hourly_requests(records: DataFrame) -> DataFrame:
    """Requests per local date and local hour of day."""
    hour = local_hour(F.col("timestamp"), F.col("utc_offset_seconds"))
    return (records.groupBy("request_date", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests")))


# Local hour from epoch arithmetic, so DuckDB's time zone setting is unused.
LOCAL_HOUR_SQL_EXPR = (
    "(((epoch(\"timestamp\")::BIGINT + utc_offset_seconds) % 86400 + 86400) % 86400"
    " // 3600)::INTEGER"
)

HOURLY_REQUESTS_SQL = f"""
SELECT request_date, {LOCAL_HOUR_SQL_EXPR} AS hour, count(*)::BIGINT AS requests
FROM access_records GROUP BY 1, 2
"""


def status_by_day(records: DataFrame) -> DataFrame:
    """Requests per (local date, status)."""
    return (records.groupBy("request_date", "status")
            .agg(F.count(F.lit(1)).alias("requests")))


STATUS_BY_DAY_SQL = """
SELECT request_date, status, count(*)::BIGINT AS requests FROM access_records
GROUP BY request_date, status
"""


def status_class_counts(records: DataFrame) -> DataFrame:
    """Requests per status class, the hundreds digit (999 gives 9)."""
    cls = F.floor(F.col("status") / 100).cast("int")
    return records.groupBy(cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"))


STATUS_CLASS_COUNTS_SQL = """
SELECT (status // 100)::INTEGER AS status_class, count(*)::BIGINT AS requests
FROM access_records GROUP BY 1
"""


def unique_hosts_daily(records: DataFrame) -> DataFrame:
    """Per local date: all requests and the exact number of distinct hosts.

    Distinct counting is planned as a two-level aggregate (date, host) then
    date, so a hot host is reduced map-side before any shuffle.
    """
    return records.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
    )


UNIQUE_HOSTS_DAILY_SQL = """
SELECT request_date, count(*)::BIGINT AS requests,
       count(DISTINCT host)::BIGINT AS hosts
FROM access_records GROUP BY request_date
"""


def utc_date_shift(records: DataFrame) -> DataFrame:
    """Per local date: requests, and those whose UTC date differs."""
    shifted = utc_date(F.col("timestamp")) != F.col("request_date")
    return records.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(shifted).alias("shifted"),
    )


UTC_DATE_SQL_EXPR = "(DATE '1970-01-01' + (epoch(\"timestamp\")::BIGINT // 86400)::INTEGER)"

UTC_DATE_SHIFT_SQL = f"""
SELECT request_date, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE {UTC_DATE_SQL_EXPR} <> request_date)::BIGINT AS shifted
FROM access_records GROUP BY request_date
"""


def daily_error_rates(records: DataFrame) -> DataFrame:
    """Per local date: requests, 4xx and 5xx counts and their share."""
    status = F.col("status")
    return records.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    ).withColumn(
        "error_share",
        (F.col("client_errors") + F.col("server_errors")) / F.col("requests"),
    )


DAILY_ERROR_RATES_SQL = """
SELECT request_date, requests, client_errors, server_errors,
       (client_errors + server_errors)::DOUBLE / requests AS error_share
FROM (
  SELECT request_date, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors
  FROM access_records GROUP BY request_date)
"""


def host_activity(records: DataFrame) -> DataFrame:
    """Per host: requests, first and last request, active days, bytes."""
    return records.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("request_date").alias("active_days"),
        F.sum("size").alias("total_bytes"),
    )


HOST_ACTIVITY_SQL = """
SELECT host, count(*)::BIGINT AS requests, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen,
       count(DISTINCT request_date)::BIGINT AS active_days,
       sum(size)::BIGINT AS total_bytes
FROM access_records GROUP BY host
"""


def repeated_requests(records: DataFrame) -> DataFrame:
    """Requests logged more than once for the same host, second, method, path."""
    return (records.groupBy("host", "timestamp", "method", "path")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") >= 2))


REPEATED_REQUESTS_SQL = """
SELECT host, "timestamp", method, path, count(*)::BIGINT AS occurrences
FROM access_records GROUP BY host, "timestamp", method, path HAVING count(*) >= 2
"""


ALL_RECORDS_SQL = """
SELECT host, "timestamp", request_date, method, path, protocol, status, size,
       utc_offset_seconds
FROM access_records
"""


def path_prefix_traffic(records: DataFrame) -> DataFrame:
    """Requests, bytes and error share per section, the first path segment.

    A section is the path before its first ``?``, cut before the second
    slash: ``/img/a.gif`` is in ``/img``.
    """
    section = F.regexp_extract("path", r"^([^?]?[^?/]*)", 1)
    return records.groupBy(section.alias("section")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").alias("total_bytes"),
        (F.count_if(F.col("status").between(400, 599)) / F.count(F.lit(1))).alias("error_share"))


PATH_PREFIX_TRAFFIC_SQL = """
SELECT left(p, 1) || split_part(substr(p, 2), '/', 1) AS section, count(*)::BIGINT AS requests,
       sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_share
FROM (SELECT split_part(path, '?', 1) AS p, size, status FROM access_records) GROUP BY 1
"""
