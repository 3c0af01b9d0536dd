"""Host visits (sessions) and path-to-path transitions, skew-safe.

A visit is a run of one host's requests with no silence longer than the
gap (30 minutes by default).  A plain window partitioned by host would put
all requests of a hot host (a proxy can send a third of all traffic) into
one task.  Instead requests are first cut into one-minute buckets per host:

* within a bucket all requests are less than a minute apart, so a bucket
  never splits a visit when the gap is at least one minute;
* buckets are aggregated map-side to one row each (first and last instant,
  count), so the per-host window that finds visit starts runs over at most
  one row per active minute of that host, never over its raw requests;
* per-visit figures are then plain aggregates keyed by (host, visit start),
  which Spark computes with partial aggregation.

Transitions follow the same plan: consecutive pairs inside a bucket come
from a window over (host, bucket), and pairs that straddle two buckets from
the first and last request of neighbouring buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 60


def bucketed(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``_bucket``; no bucket is wider than the gap, so none holds two visits."""
    if gap_seconds < 0:
        raise ValueError("gap must not be negative")
    width = max(1, min(BUCKET_SECONDS, gap_seconds))
    return records.withColumn("_bucket", F.floor(F.unix_seconds("timestamp") / width))


def mark_visits(buckets: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Add ``session_start``, the first instant of the visit a bucket belongs to.

    ``buckets`` has one row per host and ``_bucket``, with the first and last
    instant of its requests in ``_first`` and ``_last``.
    """
    per_host = Window.partitionBy("host").orderBy("_bucket")
    starts = buckets.withColumn("_prev_last", F.lag("_last").over(per_host)).withColumn(
        "_starts",
        F.col("_prev_last").isNull()
        | ((F.unix_seconds("_first") - F.unix_seconds("_prev_last")) > gap_seconds))
    running = per_host.rowsBetween(Window.unboundedPreceding, 0)
    return starts.withColumn(
        "session_start",
        F.max(F.when(F.col("_starts"), F.col("_first"))).over(running),
    ).drop("_prev_last", "_starts")


def host_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit: host, session_start, session_end, requests, distinct_paths."""
    paths = bucketed(records, gap_seconds).groupBy("host", "_bucket", "path").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_requests"))
    buckets = paths.groupBy("host", "_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    starts = mark_visits(buckets, gap_seconds).select("host", "_bucket", "session_start")
    # Each path of a visit once, then the visits.
    per_path = paths.join(starts, ["host", "_bucket"]).groupBy("host", "session_start", "path").agg(
        F.max("_last").alias("_last"), F.sum("_requests").alias("_requests"))
    return per_path.groupBy("host", "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_requests").alias("requests"),
        F.count(F.lit(1)).alias("distinct_paths"))


HOST_SESSIONS_SQL = """
WITH o AS (
  SELECT host, "timestamp", path,
         CASE WHEN lag("timestamp") OVER (PARTITION BY host ORDER BY "timestamp") IS NULL
                OR epoch("timestamp") - epoch(lag("timestamp") OVER (PARTITION BY host
                   ORDER BY "timestamp")) > 1800 THEN 1 ELSE 0 END AS starts
  FROM access_records),
s AS (SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY "timestamp"
                                  ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT host, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*)::BIGINT AS requests, count(DISTINCT path)::BIGINT AS distinct_paths
FROM s GROUP BY host, sid
"""


def daily_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per local date: visits, mean requests per visit, mean duration (s).

    A visit belongs to the request_date of its first row (the smallest date
    among rows sharing its first instant).
    """
    buckets = bucketed(records, gap_seconds).groupBy("host", "_bucket").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.min(F.struct("timestamp", "request_date")).alias("_head"),
        F.count(F.lit(1)).alias("_requests"))
    visits = mark_visits(buckets, gap_seconds).groupBy("host", "session_start").agg(
        F.min("_head").alias("_head"), F.max("_last").alias("session_end"),
        F.sum("_requests").alias("requests"))
    return visits.groupBy(F.col("_head.request_date").alias("request_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        F.avg(F.unix_seconds("session_end") - F.unix_seconds("session_start"))
        .alias("avg_duration_seconds"),
    )


DAILY_SESSIONS_SQL = """
WITH o AS (
  SELECT host, "timestamp", request_date,
         CASE WHEN lag("timestamp") OVER (PARTITION BY host ORDER BY "timestamp") IS NULL
                OR epoch("timestamp") - epoch(lag("timestamp") OVER (PARTITION BY host
                   ORDER BY "timestamp")) > 1800 THEN 1 ELSE 0 END AS starts
  FROM access_records),
s AS (SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY "timestamp"
                                  ROWS UNBOUNDED PRECEDING) AS sid FROM o),
v AS (SELECT host, sid, min("timestamp") AS t0, max("timestamp") AS t1, count(*) AS n,
             min(request_date) FILTER (WHERE "timestamp" = t_first) AS d
      FROM (SELECT *, min("timestamp") OVER (PARTITION BY host, sid) AS t_first FROM s)
      GROUP BY host, sid)
SELECT d AS request_date, count(*)::BIGINT AS sessions, avg(n)::DOUBLE AS avg_requests,
       avg(epoch(t1) - epoch(t0))::DOUBLE AS avg_duration_seconds
FROM v GROUP BY d
"""


def path_transitions(records: DataFrame, gap_seconds: int = 1800,
                     method: str = "GET") -> DataFrame:
    """Weighted edges (src, dst, weight) between consecutive paths of a host.

    Rows of one host are ordered by (timestamp, path); each consecutive pair
    with different paths at most ``gap_seconds`` apart adds 1 to its edge.
    """
    rows = bucketed(records.filter(F.col("method") == method), gap_seconds).select(
        "host", "_bucket", "timestamp", "path")
    in_bucket = Window.partitionBy("host", "_bucket").orderBy("timestamp", "path")
    inner = rows.select(
        F.lag("path").over(in_bucket).alias("src"),
        F.lag("timestamp").over(in_bucket).alias("_t0"),
        F.col("path").alias("dst"), F.col("timestamp").alias("_t1"),
    )
    ends = rows.groupBy("host", "_bucket").agg(
        F.min(F.struct("timestamp", "path")).alias("_head"),
        F.max(F.struct("timestamp", "path")).alias("_tail"))
    per_host = Window.partitionBy("host").orderBy("_bucket")
    across = ends.select(
        F.lag("_tail").over(per_host).alias("_prev"), "_head",
    ).select(
        F.col("_prev.path").alias("src"), F.col("_prev.timestamp").alias("_t0"),
        F.col("_head.path").alias("dst"), F.col("_head.timestamp").alias("_t1"),
    )
    pairs = inner.unionByName(across).filter(
        F.col("src").isNotNull()
        & (F.col("src") != F.col("dst"))
        & ((F.unix_seconds("_t1") - F.unix_seconds("_t0")) <= gap_seconds))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
