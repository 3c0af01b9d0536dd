"""The published traffic figures per date, kept right as late lines arrive.

``restate_day`` takes in what the collector received on one UTC date.  It adds the
new valid lines to the figures of the dates they belong to and leaves all other
dates as they are.  A target folder holds:

* ``ranges``: which lines each run counted, as ranges of line numbers per file;
* ``hosts``: the new lines of each run per request date and host, and whether an
  earlier run had met the host on that date;
* ``history``: the figures that each run changed;
* ``report``: the current figures, one folder for each request date.

A run reads only what runs for earlier dates stored, and replaces only its own
output.  So running it again, or for the first time after it was stopped, gives
the same tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.operators.delivery import KEY
from logspan.operators.parse import parse_access_lines, parsed_lines_sql
from logspan.session import materialize, path_exists, work_path
from logspan.sources.tables import read_access_lines
from logspan.streaming.ingest import line_ranges, without_stored

RANGES, HOSTS, HISTORY, REPORT = "ranges", "hosts", "history", "report"
SCHEMAS = {
    RANGES: "log_file string, block bigint, first_line bigint, last_line bigint, run_date date",
    HOSTS: "request_date date, host string, new_requests bigint, known boolean, run_date date",
    HISTORY: "request_date date, new_requests bigint, requests bigint, hosts bigint, run_date date",
    REPORT: "requests bigint, hosts bigint, request_date date",
}
EPOCH = dt.date(1970, 1, 1)
DAY_SECONDS = 86_400


def read_state(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One of the target's tables; empty before the first run."""
    path = os.path.join(target, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def valid_lines(lines: DataFrame) -> DataFrame:
    """What the figures need of each valid line."""
    return parse_access_lines(lines).where("valid").select(*KEY, "received_at", "request_date", "host")


def _midnight(date: dt.date) -> Column:
    """The instant at which a UTC date begins."""
    return F.timestamp_seconds(F.lit((date - EPOCH).days * DAY_SECONDS))


def _received(lines: DataFrame, run_date: dt.date) -> DataFrame:
    """Lines received on a UTC date, by comparisons with instants that the Parquet reader can use."""
    return lines.where((F.col("received_at") >= _midnight(run_date))
                       & (F.col("received_at") < _midnight(run_date + dt.timedelta(days=1))))


def restate_day(valid: DataFrame, target: str, run_date: dt.date) -> None:
    """Take in the lines received on ``run_date``; runs go by ascending date.

    ``valid`` is as :func:`valid_lines` returns it.
    """
    spark = valid.sparkSession

    def earlier(name: str) -> DataFrame:
        return read_state(spark, target, name).where(F.col("run_date") < F.lit(run_date))

    def store(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(target, name, f"run_date={run_date}"))

    first = _received(valid, run_date).groupBy(*KEY).agg(F.min(F.struct("received_at", "request_date", "host")).alias("_first"))
    new = without_stored(first.select(*KEY, "_first.request_date", "_first.host"), earlier(RANGES))
    new = materialize(new, "new-lines")
    store(line_ranges(new), RANGES)

    # The dates concerned, so that only their hosts are read.
    span = new.agg(F.min("request_date").alias("first"), F.max("request_date").alias("last")).first()
    known = earlier(HOSTS).where(F.col("request_date").between(F.lit(span["first"]), F.lit(span["last"])))
    known = known.where("NOT known").select("request_date", "host", F.lit(True).alias("known"))
    pairs = new.groupBy("request_date", "host").agg(F.count(F.lit(1)).alias("new_requests"))
    store(pairs.join(known, ["request_date", "host"], "left").fillna(False, "known"), HOSTS)

    before = earlier(HISTORY).groupBy("request_date").agg(
        F.max_by(F.struct("requests", "hosts"), "run_date").alias("_before"))
    added = read_state(spark, target, HOSTS).where(F.col("run_date") == F.lit(run_date)).groupBy("request_date").agg(
        F.sum("new_requests").alias("new_requests"), F.count_if(~F.col("known")).alias("_new_hosts"))
    changed = added.join(before, "request_date", "left").select(
        "request_date", "new_requests",
        (F.coalesce("_before.requests", F.lit(0)) + F.col("new_requests")).alias("requests"),
        (F.coalesce("_before.hosts", F.lit(0)) + F.col("_new_hosts")).alias("hosts"))
    store(changed.coalesce(1), HISTORY)
    _publish(spark, target, run_date)


def _publish(spark: SparkSession, target: str, run_date: dt.date) -> None:
    """Replace the current figures of the dates that the run changed."""
    latest = read_state(spark, target, HISTORY).groupBy("request_date").agg(
        F.max_by(F.struct("requests", "hosts"), "run_date").alias("_now"),
        F.bool_or(F.col("run_date") == F.lit(run_date)).alias("_changed"))
    (latest.where("_changed").select("_now.requests", "_now.hosts", "request_date").coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("request_date").parquet(os.path.join(target, REPORT)))


def restate_received_days(lines: DataFrame, target: str) -> None:
    """Run every date on which lines were received, from the last one that changed figures on.

    That one runs again, since it may have been stopped before its end.  Lines are
    parsed once for all dates and saved by time of arrival, so that each run reads
    its own part.
    """
    last = read_state(lines.sparkSession, target, HISTORY).agg(F.max("run_date")).first()[0]
    if last is not None:
        lines = lines.where(F.col("received_at") >= _midnight(last))
    valid = materialize(valid_lines(lines).repartitionByRange("received_at"), "valid-lines")
    day = F.floor(F.unix_seconds("received_at") / DAY_SECONDS)
    for row in valid.select(day.alias("day")).distinct().orderBy("day").collect():
        restate_day(valid, target, EPOCH + dt.timedelta(days=row["day"]))


def restate_daily_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run all received dates of ``access_lines``; return every figure that changed, and when.

    Output: run_date, request_date, new_requests, and the requests and distinct
    hosts of that request date known at the end of the run.
    """
    target = target or work_path(spark, "daily-report")
    restate_received_days(read_access_lines(spark, tables_dir), target)
    return read_state(spark, target, HISTORY).select("run_date", "request_date", "new_requests", "requests", "hosts")


RESTATE_DAILY_REPORT_SQL = f"""
WITH l AS (SELECT log_file, line_no, min((received_at, request_date, host)) AS f
           FROM ({parsed_lines_sql('access_lines')}) WHERE kind = 'valid' GROUP BY log_file, line_no),
r AS (SELECT DATE '1970-01-01' + floor(epoch(f[1]) / 86400)::INTEGER AS run_date,
             f[2] AS request_date, f[3] AS host FROM l),
h AS (SELECT request_date, host, min(run_date) AS run_date, true AS is_new FROM r GROUP BY request_date, host),
c AS (SELECT run_date, request_date, count(*) AS n, count(DISTINCT host) FILTER (WHERE is_new) AS hosts
      FROM r LEFT JOIN h USING (run_date, request_date, host) GROUP BY run_date, request_date)
SELECT run_date, request_date, n::BIGINT AS new_requests, sum(n) OVER w::BIGINT AS requests,
       sum(hosts) OVER w::BIGINT AS hosts
FROM c WINDOW w AS (PARTITION BY request_date ORDER BY run_date)
"""
