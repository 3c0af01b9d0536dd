"""Incremental batch loads that are safe to stop and start again.

``ingest_new_log_files`` loads whole log files once the collector's
manifest says they are closed.  The record table is partitioned by
``log_file`` and each run replaces exactly the partitions of the files it
loads (dynamic partition overwrite); the names of loaded files are recorded
afterwards, one small file per run.  A run stopped at any point leaves its
files unrecorded, so the next run loads them again and overwrites whatever
part was written: no row is lost and none is doubled.  Files missing from
the manifest or still open wait for a later run.

``merge_lines`` merges one batch of lines into a record table keyed by
(log_file, line_no) with the exactly-once writer of the streaming ingest:
keys already stored by earlier batches are skipped and a batch re-run
replaces only its own output, so re-merging a batch changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.operators.delivery import KEY, dedup_redelivered_lines
from logspan.operators.parse import parse_access_lines
from logspan.schema import RECORD_COLUMNS, RECORD_SCHEMA
from logspan.session import materialize, path_exists, work_path
from logspan.sources.tables import read_access_lines, read_log_files
from logspan.streaming.ingest import ExactlyOnceWriter, read_lines_table

LOADED = "_loaded_files"
DATA = "records"


def ready_files(manifest: DataFrame) -> DataFrame:
    """Names of files the manifest lists as closed (rotated)."""
    return manifest.filter(F.col("closed_at").isNotNull()).select("log_file").distinct()


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """Files loaded so far and the number of the load that took them."""
    schema = "log_file string, load int"
    path = os.path.join(target, LOADED)
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def load_ready_files(lines: DataFrame, manifest: DataFrame, target: str) -> int:
    """Load the valid lines of ready files not loaded before; returns how many files.

    Each load has a number and replaces only its own output.  Its files are
    noted last, so a load that was cut short runs again under the same number.
    """
    spark = lines.sparkSession
    loaded = loaded_files(spark, target)
    load = (loaded.agg(F.max("load")).first()[0] or 0) + 1
    todo = materialize(ready_files(manifest).join(loaded, "log_file", "left_anti"), "ready-files")
    files = todo.count()
    if not files:
        return 0
    batch = lines.join(todo, "log_file", "left_semi")
    parsed = parse_access_lines(dedup_redelivered_lines(batch)).filter(F.col("valid"))
    (parsed.select(*KEY, *RECORD_COLUMNS, F.lit(load).alias("load"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("load")
     .parquet(os.path.join(target, DATA)))
    (todo.select("log_file", F.lit(load).alias("load"))
     .coalesce(1).write.mode("append")
     .parquet(os.path.join(target, LOADED)))
    return files


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The loaded record table: log_file, line_no and the nine record columns."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
    schema = f"log_file string, line_no bigint, {fields}"
    path = os.path.join(target, DATA)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", load int").parquet(path).select(*KEY, *RECORD_COLUMNS)


def ingest_new_log_files(spark: SparkSession, tables_dir: str,
                         target: str | None = None) -> DataFrame:
    """Run the incremental load until no ready file is left; return the table."""
    target = target or work_path(spark, "ingested")
    lines = read_access_lines(spark, tables_dir)
    manifest = read_log_files(spark, tables_dir)
    while load_ready_files(lines, manifest, target):
        pass
    return read_ingested(spark, target)


def merge_lines(batch: DataFrame, target: str, batch_id: int) -> None:
    """Merge one batch of raw lines into the keyed record table."""
    ExactlyOnceWriter(target)(batch, batch_id)


def merge_in_arrival_batches(lines: DataFrame, target: str, batches: int = 8) -> None:
    """Merge a stored line table batch by batch in arrival (received_at) order.

    Batch bounds are approximate received_at quantiles, so every batch has a
    similar size; rows between two bounds form one batch.
    """
    stamped = lines.withColumn("_us", F.unix_micros("received_at"))
    cuts = stamped.approxQuantile("_us", [i / batches for i in range(1, batches)], 0.001)
    edges = [None] + sorted(set(int(c) for c in cuts)) + [None]
    for batch_id, (lo, hi) in enumerate(zip(edges, edges[1:])):
        # Plain comparisons with instants, which the Parquet reader can use.
        batch = lines
        if lo is not None:
            batch = batch.filter(F.col("received_at") > F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            batch = batch.filter(F.col("received_at") <= F.timestamp_micros(F.lit(hi)))
        merge_lines(batch, target, batch_id)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: log_file, line_no, received_at and the nine columns."""
    return read_lines_table(spark, target).filter(F.col("kind") == "valid").select(
        *KEY, "received_at", *RECORD_COLUMNS)


def load_lines_exactly_once(spark: SparkSession, tables_dir: str,
                            target: str | None = None, batches: int = 8) -> DataFrame:
    """Merge ``access_lines`` in arrival-ordered batches; return the table."""
    target = target or work_path(spark, "merged-" + uuid.uuid4().hex[:8])
    merge_in_arrival_batches(read_access_lines(spark, tables_dir), target, batches)
    return read_merged(spark, target)


def _first_parsed_sql() -> str:
    from logspan.operators.delivery import DEDUP_REDELIVERED_LINES_SQL
    from logspan.operators.parse import parsed_lines_sql

    return (f"WITH first AS ({DEDUP_REDELIVERED_LINES_SQL}), "
            f"p AS ({parsed_lines_sql('first')}) ")


INGEST_NEW_LOG_FILES_SQL = _first_parsed_sql() + """
SELECT log_file, line_no, host, "timestamp", request_date, method, path, protocol, status,
       size, utc_offset_seconds
FROM p
WHERE kind = 'valid'
  AND log_file IN (SELECT log_file FROM log_files WHERE closed_at IS NOT NULL)
"""

LOAD_LINES_EXACTLY_ONCE_SQL = _first_parsed_sql() + """
SELECT log_file, line_no, received_at, host, "timestamp", request_date, method, path,
       protocol, status, size, utc_offset_seconds
FROM p WHERE kind = 'valid'
"""
