"""Windows and visits that are reported once, when nothing can change them any more.

The clock of the stream is the newest arrival so far; lines are expected in the
order in which they arrived.  A line counts if it arrived at most the allowed
lateness after its window ended, or, for visits, after the request itself.  So a
window closes when the clock passes its end plus the lateness, and a visit when
the clock passes its last request plus the gap plus the lateness.

Each micro-batch reads what the batch before left open, adds its own lines, and
writes what closed now and what is still open, as two parts of one table.  Both belong
to the batch and are overwritten when it is replayed, so a restart reports
nothing twice and loses nothing.  The work of a batch depends on its own lines
and on what is open, not on the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspan.session import no_rows, path_exists

#: Widths of the windows, in seconds.
MINUTE, FIVE_MINUTES = 60, 300
#: ``width`` of a visit and of the row that keeps the clock.
VISIT, CLOCK = 0, -1

WINDOWS, SIGHTINGS = "windows", "new-hosts"
_COLUMNS = "width int, host string, first timestamp, last timestamp, requests bigint, server_errors bigint"
_SCHEMA = f"{_COLUMNS}, closed boolean, batch_id bigint"
_SIGHTING_SCHEMA = "host string, first_received_at timestamp, batch_id bigint"


def _write(rows: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "batch_id").parquet(path))


def _parts(valid: DataFrame, lateness_seconds: int, gap_seconds: int) -> DataFrame:
    """What the lines add to windows and visits, without those that arrived too late for them.

    A part of a visit is a host's requests in a stretch no longer than the gap.
    """
    width, visit = F.col("width"), F.col("width") == VISIT
    rows = valid.withColumn("width", F.explode(F.array(F.lit(VISIT), F.lit(MINUTE), F.lit(FIVE_MINUTES))))
    rows = rows.withColumn("part", F.floor(F.unix_seconds("timestamp") / F.when(visit, max(1, min(60, gap_seconds))).otherwise(width)))
    rows = rows.withColumn("at", F.when(visit, F.col("timestamp")).otherwise(F.timestamp_seconds(F.col("part") * width)))
    in_time = F.unix_micros("received_at") <= F.unix_micros("at") + (width + lateness_seconds).cast("bigint") * 1_000_000
    return rows.where(in_time).groupBy("width", F.when(visit, F.col("host")).alias("host"), "part").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors")).drop("part")


def _joined(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join the parts of each window, and those of one host's visits that lie no further apart than the gap."""
    parts = parts.withColumn("window", F.when(F.col("width") != VISIT, F.col("first")))
    by_time = Window.partitionBy("width", "host", "window").orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.unix_seconds("first") - F.unix_seconds(before) > gap_seconds)
    rows = parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("width", "host", "window", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors")
    ).drop("window", "visit")


def close_windows(kinds: DataFrame, output: str, batch_id: int, lateness_seconds: int = 600, gap_seconds: int = 1800) -> None:
    """Take in one batch of new classified lines; write what it closes and what stays open.

    Windows and visits take one path, so that a batch needs little generated code:
    Spark keeps a limited number of compiled classes, and a batch that needs more
    has all of them, the line parser among them, compiled anew.
    """
    spark = kinds.sparkSession
    before = f"{os.path.join(output, WINDOWS)}/closed=false/batch_id={batch_id - 1}"
    left = _read(spark, before, _COLUMNS)
    arrived = kinds.select("received_at").union(left.where(F.col("width") == CLOCK).select("first"))
    newest = F.lit(arrived.agg(F.max(F.unix_micros("received_at"))).collect()[0][0]).cast("bigint")

    valid = kinds.where("kind = 'valid'").select("host", "timestamp", "received_at", "status")
    rows = _joined(left.where(F.col("width") != CLOCK).unionByName(_parts(valid, lateness_seconds, gap_seconds)), gap_seconds)
    after = F.when(F.col("width") == VISIT, gap_seconds).otherwise(F.col("width")).cast("bigint") + lateness_seconds
    ends = F.unix_micros("last") + after * 1_000_000
    clock = spark.range(1).select(
        F.lit(CLOCK).alias("width"), F.lit(None).cast("string").alias("host"), F.timestamp_micros(newest).alias("first"),
        F.lit(None).cast("timestamp").alias("last"), F.lit(0).cast("bigint").alias("requests"), F.lit(0).cast("bigint").alias("server_errors"),
        F.lit(False).alias("closed"))
    _write(rows.withColumn("closed", F.coalesce(ends < newest, F.lit(False))).unionByName(clock), os.path.join(output, WINDOWS), batch_id, "closed")


def report_new_hosts(kinds: DataFrame, output: str, batch_id: int) -> None:
    """Write the hosts of one batch that no earlier batch has reported."""
    hosts = kinds.where("kind = 'valid'").groupBy("host").agg(F.min("received_at").alias("first_received_at"))
    earlier = new_hosts(kinds.sparkSession, output).where(F.col("batch_id") < batch_id)
    _write(hosts.join(earlier, "host", "left_anti"), os.path.join(output, SIGHTINGS), batch_id)


def new_hosts(spark: SparkSession, output: str) -> DataFrame:
    """Each host once: host, first_received_at and the batch that reported it."""
    return _read(spark, os.path.join(output, SIGHTINGS), _SIGHTING_SCHEMA)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table, or no rows before the first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else no_rows(spark, schema)


def _reported(spark: SparkSession, output: str, width: int, open_too: bool) -> DataFrame:
    rows = _read(spark, os.path.join(output, WINDOWS), _SCHEMA)
    shown = F.col("closed")
    if open_too:
        still = rows.where("NOT closed")
        shown = shown | (F.col("batch_id") == still.agg(F.max("batch_id")).scalar())
    return rows.where(shown & (F.col("width") == width))


def windows(spark: SparkSession, output: str, width: int, open_too: bool = True) -> DataFrame:
    """Windows of one width: window_start, requests, server_errors.

    Without ``open_too`` only windows that no line can change any more.  With
    it, the open ones as they stand, which are final once the stream has ended.
    """
    return _reported(spark, output, width, open_too).select(F.col("first").alias("window_start"), "requests", "server_errors")


def visits(spark: SparkSession, output: str, open_too: bool = True) -> DataFrame:
    """Visits: host, session_start, session_end, requests; ``open_too`` as in :func:`windows`."""
    return _reported(spark, output, VISIT, open_too).select(
        "host", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "requests")

