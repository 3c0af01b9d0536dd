"""Table-wide parsing of raw log lines.

Every line is exactly one of *blank* (whitespace only), *valid* (fits the
grammar of :mod:`logspan.functions.clf`) or *malformed* (anything else).
Blank lines are neither valid nor malformed.  Parsing never raises on bad
data: a malformed line simply gets no record.

All work is narrow (no shuffle): scan, blank filter, one regex pass and the
typed conversions run in one code-generated stage per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspan.functions.clf import (
    REQUEST_GROUPS,
    REQUEST_PATTERN,
    RESULT_GROUPS,
    RESULT_PATTERN,
    after_request,
    captures_checked,
    captures_raw,
    checked_parts,
    fields_of,
    record_struct,
    typed_parts,
    up_to_request,
)
from logspan.functions.whitespace import is_blank
from logspan.schema import RECORD_COLUMNS
from logspan.sources.tables import decode_latin1


def drop_blank_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Remove empty and whitespace-only lines; every other row is unchanged."""
    return lines.filter(~is_blank(F.col(column)))


def with_record(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``record``: the parsed request struct, or NULL when malformed.

    The parse is a chain of narrow projections that fuse into one
    code-generated stage.  Each projection holds only unconditional
    expressions over the previous one's columns, so every regex pass and
    conversion runs exactly once per line:

    1. the line is cut at its last quote, which closes the request;
    2. one regex pass for each half rewrites it into its captured fields;
    3. the fields are checked and split into arrays;
    4. typed values; 5. range checks and epoch numbers; 6. the struct.

    A one-element generator re-emits the struct at the end, so that a later
    filter on it cannot be pushed below the parse and re-run the regex.
    """
    keep = list(lines.columns)
    value = F.col(column)
    df = lines.select(*keep, after_request(value).alias("_after"))
    df = df.select(*keep, "_after", up_to_request(value, F.col("_after")).alias("_front"))
    halves = (("_front", REQUEST_PATTERN, REQUEST_GROUPS), ("_after", RESULT_PATTERN, RESULT_GROUPS))
    df = df.select(*keep, "_front", "_after", *[
        captures_raw(F.col(c), pattern, groups).alias(f"{c}_raw") for c, pattern, groups in halves])
    df = df.select(*keep, *[
        captures_checked(F.col(c), F.col(f"{c}_raw"), groups).alias(f"{c}_fields")
        for c, _, groups in halves])
    front, back = F.col("_front_fields"), F.col("_after_fields")
    step1 = typed_parts(fields_of(front, back))
    df = df.select(*keep, (front.isNotNull() & back.isNotNull()).alias("_matched"),
                   *[c.alias(f"_{k}") for k, c in step1.items()])
    step2 = checked_parts(F.col("_matched"), lambda name: F.col(f"_{name}"))
    df = df.select(*keep, *[F.col(f"_{k}") for k in step1],
                   *[c.alias(f"_{k}") for k, c in step2.items()])
    df = df.select(*keep, record_struct(lambda name: F.col(f"_{name}")).alias("_record"))
    return df.select(
        *keep, F.inline(F.array(F.struct(F.col("_record").alias("record"))))
    )


def parse_access_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Classify every non-blank line and give valid lines their fields.

    Output: the input's identifying columns (those present of log_file,
    line_no, received_at), ``value``, ``valid`` and the nine record columns,
    all NULL unless valid.  Blank rows are dropped.
    """
    ident = [c for c in ("log_file", "line_no", "received_at") if c in lines.columns]
    parsed = with_record(drop_blank_lines(lines, column), column)
    return parsed.select(
        *ident,
        F.col(column).alias("value"),
        F.col("record").isNotNull().alias("valid"),
        *[F.col("record")[c].alias(c) for c in RECORD_COLUMNS],
    )


def parse_logs(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add the nullable ``record`` struct to every non-blank line."""
    return with_record(drop_blank_lines(lines, column), column)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Keep successfully parsed lines, flattened to the nine record columns.

    Accepts the output of :func:`parse_access_lines` (a ``valid`` flag and
    flat columns) or of :func:`parse_logs` (a ``record`` struct).
    """
    if "record" in parsed.columns:
        return parsed.filter(F.col("record").isNotNull()).select("record.*")
    return parsed.filter(F.col("valid")).select(*RECORD_COLUMNS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that failed the grammar, with their untouched text."""
    return parsed.filter(~F.col("valid")).drop("valid", *RECORD_COLUMNS)


def with_kind(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``kind`` ('blank', 'valid' or 'malformed') and the record columns.

    The nine record columns are NULL unless the line is valid; unused ones
    are pruned by the optimizer.
    """
    return with_record(lines, column).select(
        *lines.columns,
        F.when(is_blank(F.col(column)), F.lit("blank"))
        .when(F.col("record").isNotNull(), F.lit("valid"))
        .otherwise(F.lit("malformed")).alias("kind"),
        *[F.col("record")[c].alias(c) for c in RECORD_COLUMNS],
    )


def parse_quality(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: non-blank, valid and malformed line counts.

    A single global aggregate with map-side partial counts, so each task
    ships three numbers and the input is scanned once.  Empty input gives
    one row of zeros.
    """
    return with_kind(lines.select(column), column).agg(
        F.count_if(F.col("kind") != "blank").alias("non_blank_lines"),
        F.count_if(F.col("kind") == "valid").alias("valid_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
    )


def parse_quality_by_file(lines: DataFrame, column: str = "value") -> DataFrame:
    """Per log file: all, blank, valid and malformed line counts."""
    return (
        with_kind(lines.select("log_file", column), column)
        .groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("kind") == "blank").alias("blank_lines"),
            F.count_if(F.col("kind") == "valid").alias("valid_lines"),
            F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        )
    )


def decode_latin1_lines(byte_lines: DataFrame, column: str = "raw") -> DataFrame:
    """Decode Latin-1 byte lines and parse them like text lines.

    Output: log_file, line_no, value (decoded, untrimmed), valid and the
    nine record columns, for every non-blank line.
    """
    text = byte_lines.select(
        *[c for c in byte_lines.columns if c != column],
        decode_latin1(F.col(column)).alias("value"),
    )
    return parse_access_lines(text)


# DuckDB statement of the same grammar, used by the test suite as an
# independent cross-check (RE2 engine, explicit whitespace code points).
# It takes the line apart in small steps instead of one pattern per half.
def _line_parts_sql(value: str) -> str:
    from logspan.functions.whitespace import re2_whitespace_class

    ws, nws = re2_whitespace_class(), re2_whitespace_class(negate=True)
    clock = "([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    head = f"{ws}*({nws}+){ws}+{nws}+{ws}+{nws}+{ws}+\\[([^\\]]*)\\]{ws}+\"({nws}+)"
    time = f"( [1-9]|[0-9]{{1,2}})/([A-Za-z]{{3}})/([0-9]{{4}}):{clock}{ws}+(Z|[+-][0-9]{{2}}:?[0-9]{{2}})"
    words = f'{ws}+((?:[^"\\n]*")*{nws}*){ws}+([^"]+)'
    result = f"{ws}+([0-9]{{3}}){ws}+({nws}+){ws}*"
    return f"""
      SELECT * EXCLUDE (cut, front, after, head, words, clock),
             blank = false AND cut > 0 AND head.host <> ''
               AND regexp_full_match(head.clock, '{time}')
               AND regexp_full_match(words, '{words}')
               AND regexp_full_match(after, '{result}') AS matched,
             struct_pack(
               host := head.host, method := head.method,
               d := clock.d, mo := clock.mo, y := clock.y, hh := clock.hh, mi := clock.mi,
               ss := clock.ss, zone := clock.zone,
               path := regexp_extract(words, '^{words}$', 1),
               protocol := regexp_extract(words, '^{words}$', 2),
               status := regexp_extract(after, '^{result}$', 1),
               size := regexp_extract(after, '^{result}$', 2)) AS f
      FROM (
        SELECT *, substr(front, length(regexp_extract(front, '^{head}')) + 1) AS words,
               regexp_extract(head.clock, '^{time}$', ['d','mo','y','hh','mi','ss','zone']) AS clock
        FROM (
          SELECT *, regexp_extract(front, '^{head}', ['host', 'clock', 'method']) AS head
          FROM (
            SELECT *, substr(text, 1, cut - 1) AS front, substr(text, cut + 1) AS after
            FROM (SELECT *, length(text) - strpos(reverse(text), '"') + 1
                            - CASE WHEN strpos(text, '"') = 0 THEN length(text) + 1 ELSE 0 END AS cut
                  FROM (SELECT *, {value} AS text, NOT regexp_matches({value}, '{nws}') AS blank
                        FROM SOURCE)))))"""


def parsed_lines_sql(source: str, value: str = "value") -> str:
    """DuckDB SELECT classifying every row of ``source`` and parsing it.

    Output: the source's columns, ``kind`` ('blank', 'valid', 'malformed')
    and the nine record columns (NULL unless valid).
    """
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    return f"""
SELECT * EXCLUDE (f, text, blank, matched, d, mo, y, hh, mi, ss, off, zone_ok, sz, size_ok, ok,
                  epoch_day),
       CASE WHEN blank THEN 'blank' WHEN ok THEN 'valid' ELSE 'malformed' END AS kind,
       CASE WHEN ok THEN f.host END AS host,
       CASE WHEN ok THEN to_timestamp(epoch_day * 86400 + hh * 3600 + mi * 60 + ss - off)
       END AS "timestamp",
       CASE WHEN ok THEN DATE '1970-01-01' + epoch_day::INTEGER END AS request_date,
       CASE WHEN ok THEN f.method END AS method,
       CASE WHEN ok THEN f.path END AS path,
       CASE WHEN ok THEN f.protocol END AS protocol,
       CASE WHEN ok THEN TRY_CAST(f.status AS INTEGER) END AS status,
       CASE WHEN ok THEN sz END AS size,
       CASE WHEN ok THEN off::INTEGER END AS utc_offset_seconds
FROM (
  SELECT *,
         coalesce(matched AND y >= 1 AND mo >= 1 AND d >= 1
                  AND d <= day(last_day(make_date(least(greatest(coalesce(y, 1), 1), 9999),
                                                  least(greatest(coalesce(mo, 1), 1), 12), 1)))
                  AND hh <= 23 AND mi <= 59 AND ss <= 59 AND zone_ok
                  AND abs(off) <= 64800 AND size_ok, false) AS ok,
         (make_date(least(greatest(coalesce(y, 1), 1), 9999),
                    least(greatest(coalesce(mo, 1), 1), 12), 1)
          - DATE '1970-01-01')::BIGINT + coalesce(d, 1) - 1 AS epoch_day
  FROM (
    SELECT *,
           TRY_CAST(trim(f.d) AS INTEGER) AS d,
           coalesce(list_position({months}, lower(f.mo)), 0) AS mo,
           TRY_CAST(f.y AS INTEGER) AS y,
           TRY_CAST(f.hh AS INTEGER) AS hh,
           TRY_CAST(f.mi AS INTEGER) AS mi,
           TRY_CAST(f.ss AS INTEGER) AS ss,
           CASE WHEN f.zone = 'Z' THEN 0
                ELSE (CASE WHEN left(f.zone, 1) = '-' THEN -1 ELSE 1 END)
                     * (TRY_CAST(substr(f.zone, 2, 2) AS INTEGER) * 3600
                        + TRY_CAST(right(f.zone, 2) AS INTEGER) * 60) END AS off,
           f.zone = 'Z' OR TRY_CAST(right(f.zone, 2) AS INTEGER) <= 59 AS zone_ok,
           CASE WHEN regexp_full_match(f.size, '[+-]?[0-9]+(_[0-9]+)*')
                THEN TRY_CAST(replace(f.size, '_', '') AS BIGINT) END AS sz,
           f.size = '-' OR (regexp_full_match(f.size, '[+-]?[0-9]+(_[0-9]+)*')
                            AND TRY_CAST(replace(f.size, '_', '') AS BIGINT) IS NOT NULL)
             AS size_ok
    FROM ({_line_parts_sql(value).replace("SOURCE", source)})))
"""


RECORD_COLUMNS_SQL = ('host, "timestamp", request_date, method, path, protocol, status, '
                      "size, utc_offset_seconds")

PARSE_ACCESS_LINES_SQL = f"""
SELECT log_file, line_no, value, kind = 'valid' AS valid, {RECORD_COLUMNS_SQL}
FROM ({parsed_lines_sql('access_lines')}) WHERE kind <> 'blank'
"""

VALID_RECORDS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL} FROM ({parsed_lines_sql('access_lines')}) WHERE kind = 'valid'
"""

DROP_BLANK_LINES_SQL = f"""
SELECT log_file, line_no, received_at, value
FROM ({parsed_lines_sql('access_lines')}) WHERE kind <> 'blank'
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT log_file, line_no, received_at, value
FROM ({parsed_lines_sql('access_lines')}) WHERE kind = 'malformed'
"""

PARSE_QUALITY_SQL = f"""
SELECT count(*) FILTER (WHERE kind <> 'blank')::BIGINT AS non_blank_lines,
       count(*) FILTER (WHERE kind = 'valid')::BIGINT AS valid_lines,
       count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines
FROM ({parsed_lines_sql('access_lines')})
"""

PARSE_QUALITY_BY_FILE_SQL = f"""
SELECT log_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE kind = 'valid')::BIGINT AS valid_lines,
       count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines
FROM ({parsed_lines_sql('access_lines')}) GROUP BY log_file
"""

READ_LOG_LINES_SQL = """
SELECT log_file, line_no, value FROM access_lines
"""

# Latin-1 decoding in DuckDB: every byte becomes the code point of its value.
LATIN1_VALUE_SQL_EXPR = (
    "array_to_string(list_transform(range(0, octet_length(raw)::BIGINT), "
    "lambda i: chr(('0x' || substr(hex(raw), (2 * i + 1)::BIGINT, 2))::INTEGER)), '')"
)

DECODE_LATIN1_LINES_SQL = f"""
WITH decoded AS (SELECT log_file, line_no, {LATIN1_VALUE_SQL_EXPR} AS value FROM legacy_lines)
SELECT log_file, line_no, value, kind = 'valid' AS valid, {RECORD_COLUMNS_SQL}
FROM ({parsed_lines_sql('decoded')}) WHERE kind <> 'blank'
"""
