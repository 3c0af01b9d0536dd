"""Jobs that write several tables from raw lines of all servers.

Each replaces earlier output at its path, so a second run over the same input
leaves the same tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.operators.hosts import pseudonymize_hosts
from logspan.operators.malformed import reread_malformed_lines
from logspan.operators.parse import (
    LATIN1_VALUE_SQL_EXPR,
    RECORD_COLUMNS_SQL,
    decode_latin1_lines,
    parse_access_lines,
    parsed_lines_sql,
)
from logspan.schema import RECORD_COLUMNS
from logspan.session import materialize, work_path
from logspan.sources.tables import (
    read_access_lines,
    read_access_records,
    read_legacy_lines,
    read_log_files,
)

KEY = ["encoding", "log_file", "line_no"]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def consolidate(lines: DataFrame, byte_lines: DataFrame, manifest: DataFrame,
                path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``records`` and ``quarantine`` under ``path`` and return both.

    Lines of both encodings are parsed where they are read and taken once per
    encoding, file and number.  Records get the server that the manifest names
    for their file, NULL if it names none.
    """
    parts = None
    for encoding, parsed in (("utf-8", parse_access_lines(lines)),
                             ("latin-1", decode_latin1_lines(byte_lines))):
        untouched = F.when(~F.col("valid"), F.col("value")).alias("value")
        part = parsed.select(F.lit(encoding).alias("encoding"), "log_file", "line_no",
                             F.struct("valid", *RECORD_COLUMNS, untouched).alias("line"))
        parts = part if parts is None else parts.unionByName(part)
    once = materialize(parts.groupBy(*KEY).agg(F.max("line").alias("line")).select(*KEY, "line.*"),
                       "consolidated-lines")
    servers = manifest.groupBy("log_file").agg(F.min("server").alias("server"))
    records = once.filter("valid").join(servers, "log_file", "left").select(
        *KEY, "server", *RECORD_COLUMNS)
    quarantine = once.filter("NOT valid").select(*KEY, "value")
    return _write(records, f"{path}/records"), _write(quarantine, f"{path}/quarantine")


def consolidate_server_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table of all servers' lines."""
    return consolidate(read_access_lines(spark, tables_dir), read_legacy_lines(spark, tables_dir),
                       read_log_files(spark, tables_dir), work_path(spark, "all-servers"))[0]


CONSOLIDATE_SERVER_LOGS_SQL = f"""
WITH decoded AS (SELECT log_file, line_no, {LATIN1_VALUE_SQL_EXPR} AS value FROM legacy_lines),
p AS (SELECT DISTINCT 'utf-8' AS encoding, log_file, line_no, {RECORD_COLUMNS_SQL}
      FROM ({parsed_lines_sql('access_lines')}) WHERE kind = 'valid'
      UNION ALL SELECT 'latin-1', log_file, line_no, {RECORD_COLUMNS_SQL}
      FROM ({parsed_lines_sql('decoded')}) WHERE kind = 'valid')
SELECT p.encoding, p.log_file, line_no, server, {RECORD_COLUMNS_SQL}
FROM p LEFT JOIN log_files f ON p.log_file = f.log_file
"""


def recover_combined(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write requests ``recovered`` from Combined Log Format and the remaining
    ``quarantine`` under ``path`` and return both."""
    found = materialize(reread_malformed_lines(lines), "reread-lines")
    recovered = found.filter("host IS NOT NULL").drop("received_at", "value")
    rest = found.filter("host IS NULL").select("log_file", "line_no", "received_at", "value")
    return _write(recovered, f"{path}/recovered"), _write(rest, f"{path}/quarantine")


def recover_combined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests written with referrer and user agent, which the plain grammar rejects."""
    return recover_combined(read_access_lines(spark, tables_dir), work_path(spark, "recovered"))[0]


def pseudonymize_records(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write the request table with pseudonyms for hosts and return it.

    Without a secret of the caller's a random one is used and forgotten, so
    that the ids of two exports cannot be matched.
    """
    secret = secrets.token_hex(32) if secret is None else secret
    return _write(pseudonymize_hosts(read_access_records(spark, tables_dir), secret),
                  work_path(spark, "pseudonymized"))
