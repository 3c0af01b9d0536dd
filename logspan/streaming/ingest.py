"""Exactly-once streaming ingest of arriving log lines.

Lines arrive as files in a landing folder (the collector's drop zone) and
are read with Structured Streaming's file source, whose offsets are saved
in the query checkpoint.  Every micro-batch goes through one
``foreachBatch`` writer that makes its output idempotent:

* the batch is deduplicated on (log_file, line_no), keeping the earliest
  delivery;
* keys already stored by *earlier* batches are removed; which they are is
  kept as ranges of line numbers for each file, so no earlier line is read;
* what is left is parsed and stored in one pass; everything else that the
  batch adds is computed from the stored columns, so no line is parsed twice
  and none is held in memory;
* lines are shuffled and sorted once, by blocks of their files: copies, stored
  ranges and new ranges are all found in that order;
* the steps after that do not depend on each other and run side by side;
* the batch's rows land in their own ``batch_id`` folders, so a batch replayed
  after a crash replaces exactly its own earlier output and nothing else.

Hence a stop at any point followed by a restart yields the same tables: no
row is lost (the source replays the uncommitted batch) and none is doubled
(the replay overwrites its own folder and skips keys of earlier batches).

One table under the output folder, ``lines``, partitioned by batch_id, holds every stored line once: its key, arrival instant, class
(blank, valid, malformed), the nine record columns (valid lines) and the
untouched text (malformed lines).  The record table and the quarantine are
its valid and malformed rows.  Per-batch count deltas for the running
aggregates go to ``deltas/<name>`` partitioned by batch_id.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspan.operators.delivery import KEY, dedup_redelivered_lines
from logspan.operators.parse import with_kind
from logspan.schema import LINE_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from logspan.session import path_exists

LINES, DELTAS, RANGES = "lines", "deltas", "ranges"

_RECORD_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
_BATCH_SCHEMA = (f"log_file string, line_no bigint, received_at timestamp, kind string, "
                 f"{_RECORD_FIELDS}, value string")
STORED_SCHEMA = f"{_BATCH_SCHEMA}, batch_id bigint"
# Within its batch a stored line also has ``run``, equal for consecutive lines of a block.
_RUN_SCHEMA = f"{_BATCH_SCHEMA}, run bigint"

# Ranges of stored line numbers end at multiples of this, so that a lookup meets
# few ranges however patchy a file is.
RANGE_LINES = 10_000
RANGE_SCHEMA = "log_file string, block bigint, first_line bigint, last_line bigint, batch_id bigint"

# Running aggregates maintained from each batch's newly stored lines:
# name -> function of those lines, as stored, giving a small delta table.
DeltaFn = Callable[[DataFrame], DataFrame]

# Called with each batch's newly stored lines, the output folder and the batch id.
BatchFn = Callable[[DataFrame, str, int], None]


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of raw lines (log_file, line_no, received_at, value)."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def _batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows to its own folder.

    The number stays out of the rows, so every batch has the same plan and
    runs the code that was compiled for the first one.
    """
    df.write.mode("overwrite").parquet(_batch_folder(path, batch_id))


def _line_block() -> Column:
    return F.floor((F.col("line_no") - 1) / RANGE_LINES)


def _with_run(lines: DataFrame) -> DataFrame:
    """Add ``run``, a number that consecutive lines of a block share."""
    in_block = Window.partitionBy("log_file", "block").orderBy("line_no")
    return lines.withColumn("run", F.col("line_no") - F.row_number().over(in_block))


def _run_ranges(lines: DataFrame) -> DataFrame:
    """First and last line of each run."""
    return lines.groupBy("log_file", _line_block().alias("block"), "run").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("run")


def line_ranges(lines: DataFrame) -> DataFrame:
    """The line numbers of each file as ranges: log_file, block, first_line, last_line."""
    return _run_ranges(_with_run(lines.select("log_file", _line_block().alias("block"), "line_no")))


def _outside(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The lines, with their ``block``, whose numbers lie in no range of their file."""
    lines, ranges = lines.alias("l"), ranges.alias("r")
    held = ((F.col("l.log_file") == F.col("r.log_file")) & (F.col("l.block") == F.col("r.block"))
            & F.col("l.line_no").between(F.col("r.first_line"), F.col("r.last_line")))
    return lines.join(ranges, held, "left_anti")


def without_stored(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The lines whose numbers lie in no range of their file."""
    return _outside(lines.withColumn("block", _line_block()), ranges).drop("block")


def new_lines(batch: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Each line of a batch once, without those in ``ranges``, with its ``block`` and ``run``.

    Dealt out by block beforehand, lines meet their copies, the ranges and their
    neighbours with one shuffle and one sort, however many ranges there are.
    """
    lines = batch.withColumn("block", _line_block()).repartition("log_file", "block")
    first = dedup_redelivered_lines(lines, "block")
    return _with_run(first if ranges is None else _outside(first, ranges))


class ExactlyOnceWriter:
    """The ``foreachBatch`` function of the ingest query (see module doc)."""

    def __init__(self, output: str, deltas: dict[str, DeltaFn] | None = None, *then: BatchFn):
        self.output = output
        self.deltas = deltas or {}
        self.then = then

    def table(self, name: str) -> str:
        return os.path.join(self.output, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines_path, ranges_path = self.table(LINES), self.table(RANGES)
        ranges = None
        if path_exists(spark, ranges_path):
            ranges = spark.read.schema(RANGE_SCHEMA).parquet(ranges_path).filter(F.col("batch_id") < batch_id)
        _write_batch(with_kind(new_lines(batch, ranges)).select(
            *KEY, "received_at", "kind", *RECORD_COLUMNS,
            F.when(F.col("kind") == "malformed", F.col("value")).alias("value"), "run"), lines_path, batch_id)

        stored = spark.read.schema(_RUN_SCHEMA).parquet(_batch_folder(lines_path, batch_id))
        steps = [partial(_write_batch, _run_ranges(stored), ranges_path, batch_id)]
        steps += [partial(_write_batch, fn(stored), os.path.join(self.table(DELTAS), name), batch_id)
                  for name, fn in self.deltas.items()]
        steps += [partial(fn, stored, self.output, batch_id) for fn in self.then]
        in_thread = inheritable_thread_target(spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            for step in [pool.submit(in_thread(step)) for step in steps]:
                step.result()


def start_ingest(lines: DataFrame, output: str, checkpoint: str,
                 deltas: dict[str, DeltaFn] | None = None, then: tuple[BatchFn, ...] = (),
                 available_now: bool = True):
    """Start the ingest query; returns the StreamingQuery."""
    writer = ExactlyOnceWriter(output, deltas, *then)
    stream = (lines.writeStream.foreachBatch(writer)
              .option("checkpointLocation", checkpoint))
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(
        processingTime="30 seconds")
    return stream.start()


def read_lines_table(spark: SparkSession, output: str) -> DataFrame:
    """Every stored line once: key, received_at, kind, record columns, value."""
    path = os.path.join(output, LINES)
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_records_table(spark: SparkSession, output: str) -> DataFrame:
    """The stored record table: log_file, line_no and the nine record columns."""
    return read_lines_table(spark, output).filter(F.col("kind") == "valid").select(
        *KEY, *RECORD_COLUMNS)


def read_quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    """Stored non-blank lines that fail the grammar, with their untouched text."""
    return read_lines_table(spark, output).filter(F.col("kind") == "malformed").select(
        *KEY, "received_at", "value")


def read_delta_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """All per-batch deltas of one running aggregate (column batch_id included)."""
    return spark.read.parquet(os.path.join(output, DELTAS, name))
