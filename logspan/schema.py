"""Column layouts of the tables this library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The request table: one row per valid log line.
RECORD_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
])
RECORD_COLUMNS = tuple(f.name for f in RECORD_SCHEMA.fields)

# The seven fields a request had in the log line, in export order.
EXPORT_COLUMNS = ("host", "timestamp", "method", "path", "protocol", "status", "size")

# Raw line tables as the log collector delivers them.
LINE_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
BYTE_LINE_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("compressed", T.BooleanType()),
])

# One-row traffic summary.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("total_records", T.LongType()),
    T.StructField("malformed_lines", T.LongType()),
    T.StructField("top_get_paths", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]))),
    T.StructField("busiest_day", T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("requests", T.LongType()),
    ])),
    T.StructField("status_counts", T.MapType(T.IntegerType(), T.LongType())),
    T.StructField("successful_responses", T.LongType()),
    T.StructField("non_200_responses", T.LongType()),
    T.StructField("response_size_bytes", T.StructType([
        T.StructField("minimum", T.LongType()),
        T.StructField("maximum", T.LongType()),
        T.StructField("average", T.DoubleType()),
    ])),
])
