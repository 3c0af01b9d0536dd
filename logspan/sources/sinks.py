"""Writing request tables and the summary report.

Every writer replaces earlier output at its path in full and lets a failed
write raise.  Earlier output stays in place until the new one is complete
(:mod:`logspan.sources.snapshots`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logspan.schema import RECORD_COLUMNS, RECORD_SCHEMA, SUMMARY_SCHEMA
from logspan.sources.snapshots import current_path, replace_table


def write_records(records: DataFrame, path: str) -> None:
    """Write the request table as unpartitioned Parquet, replacing ``path``."""
    replace_table(records.select(*RECORD_COLUMNS), path)


def write_records_by_date(records: DataFrame, path: str) -> None:
    """Write the request table partitioned by ``request_date``.

    Each date is its own folder, so readers that filter on dates skip the
    others.  The whole table is replaced, including dates that no longer
    occur.  Rows are
    range-partitioned by (request_date, timestamp) first: each task writes
    few files, files are sorted by time (tight min/max statistics), and a
    day holding a large share of the rows is split over several tasks
    instead of landing in one.
    """
    rows = records.select(*RECORD_COLUMNS).repartitionByRange("request_date", "timestamp")
    replace_table(rows, path, partition_by=("request_date",))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a request table written by either writer, columns in order."""
    return spark.read.schema(RECORD_SCHEMA).parquet(current_path(spark, path)).select(*RECORD_COLUMNS)


def write_summary_json(summary: DataFrame, path: str) -> None:
    """Write the one-row summary as UTF-8 JSON Lines, keeping NULL fields.

    Refuses (``ValueError``) before writing anything when the summary holds
    no valid record.
    """
    rows = summary.select("total_records").collect()
    if not rows or not rows[0]["total_records"]:
        raise ValueError("no valid log records; summary not written")
    replace_table(summary.coalesce(1), path, file_format="json", ignoreNullFields="false", encoding="UTF-8")


write_summary = write_summary_json


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary written by :func:`write_summary_json`.

    JSON object keys are text, so the status map is read with text keys and
    turned back into integer status codes.
    """
    fields = [T.StructField(f.name, T.MapType(T.StringType(), T.LongType()))
              if f.name == "status_counts" else f for f in SUMMARY_SCHEMA.fields]
    raw = spark.read.schema(T.StructType(fields)).json(current_path(spark, path))
    return raw.withColumn(
        "status_counts",
        F.transform_keys("status_counts", lambda k, v: k.cast("int")))
