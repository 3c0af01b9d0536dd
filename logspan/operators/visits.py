"""Where visits begin and end, and how many are open at once.

Visits are those of :mod:`logspan.operators.sessions`.  Requests are first
reduced to one row per host and minute, so a host that sends a large part of
all traffic reaches the per-host window as its active minutes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.operators.sessions import HOST_SESSIONS_SQL, bucketed, mark_visits

DAY_SECONDS = 86_400


def visits(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit: host, session_start, session_end, enter_path,
    leave_path and requests.

    Requests of the same instant are ordered by path.
    """
    request = F.struct("timestamp", "path")
    buckets = bucketed(records, gap_seconds).groupBy("host", "_bucket").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.min(request).alias("_enter"), F.max(request).alias("_leave"),
        F.count(F.lit(1)).alias("_requests"))
    return mark_visits(buckets, gap_seconds).groupBy("host", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.min("_enter")["path"].alias("enter_path"),
        F.max("_leave")["path"].alias("leave_path"),
        F.sum("_requests").alias("requests"))


def entry_exit_paths(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per path, the visits that enter and leave there.

    ``single_request_visits`` are those entering there that made one request.
    """
    single = F.when(F.col("requests") == 1, 1).otherwise(0)
    ends = visits(records, gap_seconds).select(F.inline(F.array(
        F.struct(F.col("enter_path").alias("path"), F.lit(1).alias("enters"),
                 F.lit(0).alias("leaves"), single.alias("single")),
        F.struct(F.col("leave_path").alias("path"), F.lit(0).alias("enters"),
                 F.lit(1).alias("leaves"), F.lit(0).alias("single")))))
    return ends.groupBy("path").agg(
        F.sum("enters").alias("entries"), F.sum("leaves").alias("exits"),
        F.sum("single").alias("single_request_visits"))


ENTRY_EXIT_PATHS_SQL = """
WITH o AS (
  SELECT host, "timestamp", path,
         coalesce(epoch("timestamp") - epoch(lag("timestamp") OVER w) > 1800, true) AS starts
  FROM access_records WINDOW w AS (PARTITION BY host ORDER BY "timestamp", path)),
s AS (SELECT *, count(*) FILTER (WHERE starts) OVER (
        PARTITION BY host ORDER BY "timestamp", path ROWS UNBOUNDED PRECEDING) AS visit FROM o),
v AS (SELECT first(path ORDER BY "timestamp", path) AS enters,
             last(path ORDER BY "timestamp", path) AS leaves, count(*) AS n
      FROM s GROUP BY host, visit)
SELECT path, sum(a)::BIGINT AS entries, sum(b)::BIGINT AS exits,
       sum(c)::BIGINT AS single_request_visits
FROM (SELECT enters AS path, 1 AS a, 0 AS b, (n = 1)::INTEGER AS c FROM v
      UNION ALL SELECT leaves, 0, 1, 0 FROM v)
GROUP BY path
"""


def peak_concurrent_visits(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per UTC date, the most visits open at one instant and the first such instant.

    A visit is open from its first to its last request, both included, on
    every date that it touches.  Openings and closings are summed per second
    before they are put in order, so a date brings at most two rows for each
    of its seconds, however many visits it has.
    """
    spans = visits(records, gap_seconds).select(
        F.unix_seconds("session_start").alias("_from"), F.unix_seconds("session_end").alias("_to"))
    first_day, last_day = (F.floor(F.col(c) / DAY_SECONDS) for c in ("_from", "_to"))
    days = spans.select("_from", "_to", F.explode(F.sequence(first_day, last_day)).alias("_day"))
    opened = F.greatest(F.col("_from"), F.col("_day") * DAY_SECONDS)
    changes = days.select("_day", F.inline(F.array(
        F.struct(opened.alias("_at"), F.lit(1).alias("_change")),
        F.struct((F.col("_to") + 1).alias("_at"), F.lit(-1).alias("_change")))))
    changes = changes.groupBy("_day", "_at").agg(F.sum("_change").alias("_change"))
    in_order = Window.partitionBy("_day").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("_day", "_at", F.sum("_change").over(in_order).alias("_open"))
    best = running.groupBy("_day").agg(F.max(F.struct("_open", (-F.col("_at")).alias("_early"))).alias("_peak"))
    return best.select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("utc_date"),
        F.col("_peak._open").alias("peak_visits"),
        F.timestamp_seconds(-F.col("_peak._early")).alias("peak_at"))


PEAK_CONCURRENT_VISITS_SQL = f"""
WITH v AS (SELECT epoch(session_start)::BIGINT AS s, epoch(session_end)::BIGINT AS e
           FROM ({HOST_SESSIONS_SQL})),
d AS (SELECT s, e, unnest(range(s // 86400, e // 86400 + 1)) AS day FROM v),
i AS (SELECT DISTINCT day, greatest(s, day * 86400) AS t FROM d),
c AS (SELECT i.day, i.t, count(*) AS n FROM i JOIN d ON d.day = i.day AND d.s <= i.t AND d.e >= i.t
      GROUP BY i.day, i.t)
SELECT DATE '1970-01-01' + day::INTEGER AS utc_date, n::BIGINT AS peak_visits,
       to_timestamp(t) AS peak_at
FROM c QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, t) = 1
"""
