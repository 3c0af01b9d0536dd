"""Reading the stored tables: raw lines, byte lines, records and manifest.

Each table is a Parquet dataset named ``<name>.parquet`` inside a tables
directory.  Reads are lazy, so later filters and projections reach the
Parquet scan (pushed filters, pruned columns).  A missing path fails at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_LINES = "access_lines"
LEGACY_LINES = "legacy_lines"
ACCESS_RECORDS = "access_records"
LOG_FILES = "log_files"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one stored table; raises when the path does not exist."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines: log_file, line_no, received_at, value."""
    return read_table(spark, tables_dir, ACCESS_LINES)


def read_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw byte lines of the Latin-1 server: log_file, line_no, raw."""
    return read_table(spark, tables_dir, LEGACY_LINES)


def read_access_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored request table with its nine record columns."""
    return read_table(spark, tables_dir, ACCESS_RECORDS)


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's file manifest."""
    return read_table(spark, tables_dir, LOG_FILES)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines exactly as delivered: log_file, line_no and value.

    Nothing is trimmed, decoded or dropped; blank, malformed and repeated
    rows all stay, so the row count equals the input row count.
    """
    return spark.read.parquet(path).select("log_file", "line_no", "value")


def decode_latin1(raw) -> "F.Column":
    """Decode bytes as ISO-8859-1: every byte becomes the same code point."""
    return F.decode(raw, "ISO-8859-1")
