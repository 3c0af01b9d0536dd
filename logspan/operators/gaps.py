"""What is missing: line numbers never delivered, silent servers and the visits they cut off.

Both look for neighbours that lie too far apart.  Values are first reduced to
ranges with a lowest and a highest value; gaps inside a range and gaps between
ranges are found apart, so a file or server with most of the lines is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspan.operators.parse import (
    LATIN1_VALUE_SQL_EXPR,
    decode_latin1_lines,
    parse_access_lines,
    parsed_lines_sql,
)
from logspan.session import materialize

#: Line numbers that one task puts in order together.
NUMBERS_PER_RANGE = 1_000_000


def missing_file_lines(lines: DataFrame) -> DataFrame:
    """Per log file, the line numbers between 1 and its last that no row has.

    Output: log_file, last_line_no, missing_lines and missing_ranges, the
    fewest ranges of missing numbers in ascending order (empty if none is).
    """
    numbers = lines.filter(F.col("line_no") >= 1).select("log_file", "line_no").distinct()
    numbers = numbers.withColumn("_range", F.floor(F.col("line_no") / NUMBERS_PER_RANGE))
    inside = Window.partitionBy("log_file", "_range").orderBy("line_no")
    within = numbers.select("log_file", F.lag("line_no").over(inside).alias("_before"),
                            F.col("line_no").alias("_after"))
    ranges = numbers.groupBy("log_file", "_range").agg(
        F.min("line_no").alias("_low"), F.max("line_no").alias("_high"))
    across = ranges.select(
        "log_file",
        F.lag("_high", 1, 0).over(Window.partitionBy("log_file").orderBy("_range")).alias("_before"),
        F.col("_low").alias("_after"))
    gaps = within.unionByName(across).filter(F.col("_after") - F.col("_before") > 1).select(
        "log_file", F.lit(None).cast("bigint").alias("_high"),
        F.struct((F.col("_before") + 1).alias("first"), (F.col("_after") - 1).alias("last")).alias("_gap"))
    files = ranges.select("log_file", "_high", F.lit(None).cast(gaps.schema["_gap"].dataType).alias("_gap"))
    return files.unionByName(gaps).groupBy("log_file").agg(
        F.max("_high").alias("last_line_no"),
        F.coalesce(F.sum(F.col("_gap.last") - F.col("_gap.first") + 1), F.lit(0)).alias("missing_lines"),
        F.sort_array(F.collect_list("_gap")).alias("missing_ranges"))


MISSING_FILE_LINES_SQL = """
WITH n AS (SELECT DISTINCT log_file, line_no FROM access_lines WHERE line_no >= 1),
g AS (SELECT log_file, line_no, lag(line_no, 1, 0) OVER (PARTITION BY log_file ORDER BY line_no) AS p
      FROM n)
SELECT log_file, max(line_no)::BIGINT AS last_line_no, sum(line_no - p - 1)::BIGINT AS missing_lines,
       coalesce(list({'first': p + 1, 'last': line_no - 1} ORDER BY p) FILTER (WHERE line_no - p > 1), [])
         AS missing_ranges
FROM g GROUP BY log_file
"""


def server_silences(lines: DataFrame, byte_lines: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Periods longer than the gap in which a server logged no request.

    A server is named by the first part of its files' names.  Time is cut
    into ranges no longer than the gap, so only the first and last request of
    a range can border a silence.
    """
    return _silences(server_requests(lines, byte_lines), gap_seconds)


def server_requests(lines: DataFrame, byte_lines: DataFrame) -> DataFrame:
    """Valid lines of all servers: server, host and _at, the request's second."""
    parts = [
        parsed.filter("valid").select(
            F.substring_index("log_file", "/", 1).alias("server"), "host", F.unix_seconds("timestamp").alias("_at"))
        for parsed in (parse_access_lines(lines), decode_latin1_lines(byte_lines))
    ]
    return parts[0].unionByName(parts[1])


def _silences(requests: DataFrame, gap_seconds: int) -> DataFrame:
    if gap_seconds < 0:
        raise ValueError("gap must not be negative")
    ranges = requests.groupBy("server", F.floor(F.col("_at") / max(1, gap_seconds)).alias("_range")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("server").orderBy("_range"))
    silent = F.col("_first") - F.col("_before")
    return ranges.withColumn("_before", before).filter(silent > gap_seconds).select(
        "server", F.timestamp_seconds("_before").alias("silent_from"),
        F.timestamp_seconds("_first").alias("silent_until"), silent.alias("silent_seconds"))


SERVER_SILENCES_SQL = f"""
WITH decoded AS (SELECT log_file, {LATIN1_VALUE_SQL_EXPR} AS value FROM legacy_lines),
t AS (SELECT DISTINCT split_part(log_file, '/', 1) AS server, epoch("timestamp")::BIGINT AS instant FROM (
        SELECT log_file, "timestamp", kind FROM ({parsed_lines_sql('access_lines')})
        UNION ALL SELECT log_file, "timestamp", kind FROM ({parsed_lines_sql('decoded')}))
      WHERE kind = 'valid'),
g AS (SELECT server, instant, lag(instant) OVER (PARTITION BY server ORDER BY instant) AS p FROM t)
SELECT server, to_timestamp(p) AS silent_from, to_timestamp(instant) AS silent_until,
       (instant - p)::BIGINT AS silent_seconds
FROM g WHERE instant - p > 3600
"""


def outage_interrupted_visits(lines: DataFrame, byte_lines: DataFrame, gap_seconds: int = 3600,
                              visit_gap_seconds: int = 1800) -> DataFrame:
    """Per silence of a server: the visits it cut off, and those of them that went
    on at another server before it ended.

    A visit was cut off if its last request came at most the visit gap before
    the silence.  Nothing follows on the server for longer than that, so these
    are the hosts seen there within the visit gap.  Both joins match ranges of
    time as long as that gap, and so meet only requests near a silence.
    """
    if not 0 < visit_gap_seconds <= gap_seconds:
        raise ValueError("the visit gap must be positive and not exceed the silence")
    requests = materialize(server_requests(lines, byte_lines), "server-requests")
    silences = materialize(_silences(requests, gap_seconds).drop("silent_seconds").withColumns({
        "_from": F.unix_seconds("silent_from"), "_until": F.unix_seconds("silent_until")}), "silences")

    def slot(at: Column) -> Column:
        return F.floor(at / visit_gap_seconds)

    def slots(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(slot(first), slot(last))).alias("_slot")

    requests = requests.withColumn("_slot", slot(F.col("_at")))
    edge = F.col("_from") - visit_gap_seconds
    cut = silences.select("*", slots(edge, F.col("_from"))).join(requests, ["server", "_slot"]).where(
        F.col("_at").between(edge, F.col("_from"))).select("server", "_from", "_until", "host").distinct()

    other = requests.select(F.col("server").alias("_other"), F.col("host").alias("_host"), F.col("_slot").alias("_when"), F.col("_at").alias("_then"))
    went_on = cut.select("*", slots(F.col("_from"), F.col("_until"))).join(
        other, (F.col("host") == F.col("_host")) & (F.col("_slot") == F.col("_when")) & (F.col("server") != F.col("_other"))
        & (F.col("_then") > F.col("_from")) & (F.col("_then") < F.col("_until")), "left_semi")
    moved = went_on.select("server", "_from", "host").distinct().groupBy("server", "_from").agg(F.count(F.lit(1)).alias("visits_moved"))
    counted = cut.groupBy("server", "_from").agg(F.count(F.lit(1)).alias("visits_cut_off"))
    return silences.join(counted, ["server", "_from"]).join(moved, ["server", "_from"], "left").select(
        "server", "silent_from", "silent_until", "visits_cut_off", F.coalesce("visits_moved", F.lit(0)).alias("visits_moved"))


OUTAGE_INTERRUPTED_VISITS_SQL = f"""
WITH decoded AS (SELECT log_file, {LATIN1_VALUE_SQL_EXPR} AS value FROM legacy_lines),
t AS (SELECT DISTINCT split_part(log_file, '/', 1) AS server, host, epoch("timestamp")::BIGINT AS moment FROM (
        SELECT log_file, host, "timestamp", kind FROM ({parsed_lines_sql('access_lines')})
        UNION ALL SELECT log_file, host, "timestamp", kind FROM ({parsed_lines_sql('decoded')}))
      WHERE kind = 'valid'),
g AS (SELECT server, moment AS up_to, lag(moment) OVER (PARTITION BY server ORDER BY moment) AS since
      FROM (SELECT DISTINCT server, moment FROM t)),
v AS (SELECT server, host, moment AS final FROM (
        SELECT *, lead(moment) OVER (PARTITION BY server, host ORDER BY moment) AS following FROM t)
      WHERE following IS NULL OR following - moment > 1800),
c AS (SELECT g.*, v.host FROM g JOIN v ON v.server = g.server AND final BETWEEN since - 1800 AND since
      WHERE up_to - since > 3600)
SELECT server, to_timestamp(since) AS silent_from, to_timestamp(up_to) AS silent_until,
       count(*)::BIGINT AS visits_cut_off,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.host = c.host AND t.server <> c.server
                                      AND t.moment > since AND t.moment < up_to))::BIGINT AS visits_moved
FROM c GROUP BY server, since, up_to
"""
