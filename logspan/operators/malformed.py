"""Malformed lines: why they were rejected, and which can be recovered.

Only the few malformed lines are looked at again.  Instead of a second
grammar, suspicious fields are replaced by ones known to be good: if the line
parses then, the replaced field was at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.functions.whitespace import NWS, WS, re2_whitespace_class
from logspan.operators.parse import parsed_lines_sql, with_kind, with_record
from logspan.schema import RECORD_COLUMNS

GOOD_TIME = "01/Jan/2000:00:00:00 Z"
_LAST_TOKEN = rf"(?<={WS}){NWS}++(?={WS}*+\z)"
_TIME = rf"^({WS}*+(?:{NWS}++{WS}++){{3}}\[)[^\]]++\]"

# Text between double quotes, in which a backslash binds the next character.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
#: Referrer and user agent at the end of a line in Combined Log Format.
AGENT_SUFFIX = rf"(?s){WS}{_QUOTED}{WS}++{_QUOTED}{WS}*+\z"


def malformed_line_reasons(lines: DataFrame) -> DataFrame:
    """Per log file and reason: malformed lines and the smallest line number.

    The reason is ``layout`` if the fields are not where they should be, else
    ``time`` if the time is not legal, else ``size``.
    """
    bad = with_kind(lines.select("log_file", "line_no", "value")).filter("kind = 'malformed'")
    no_size = F.regexp_replace("value", _LAST_TOKEN, "-")
    bad = bad.select("log_file", "line_no", no_size.alias("no_size"))
    bad = bad.withColumn("no_time", F.regexp_replace("no_size", _TIME, f"$1{GOOD_TIME}]"))
    bad = with_record(bad, "no_size").withColumnRenamed("record", "sized")
    bad = with_record(bad, "no_time")
    reason = (F.when(F.col("record").isNull(), "layout").when(F.col("sized").isNull(), "time")
              .otherwise("size"))
    return bad.groupBy("log_file", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))


def _malformed_line_reasons_sql() -> str:
    ws, nws = re2_whitespace_class(), re2_whitespace_class(negate=True)
    return f"""
WITH m AS (SELECT log_file, line_no, row_number() OVER () AS id,
                  regexp_replace(value, '({ws}){nws}+({ws}*)$', '\\1-\\2') AS value
           FROM ({parsed_lines_sql('access_lines')}) WHERE kind = 'malformed'),
t AS (SELECT id, regexp_replace(value, '^({ws}*(?:{nws}+{ws}+){{3}}\\[)[^\\]]+\\]', '\\1{GOOD_TIME}]')
             AS value FROM m),
r AS (SELECT s.log_file, s.line_no,
             CASE WHEN l.kind <> 'valid' THEN 'layout' WHEN s.kind <> 'valid' THEN 'time'
                  ELSE 'size' END AS reason
      FROM ({parsed_lines_sql('m')}) s JOIN ({parsed_lines_sql('t')}) l ON s.id = l.id)
SELECT log_file, reason, count(*)::BIGINT AS lines, min(line_no)::BIGINT AS first_line_no
FROM r GROUP BY log_file, reason
"""


MALFORMED_LINE_REASONS_SQL = _malformed_line_reasons_sql()


def reread_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line once, parsed as Combined Log Format.

    Output: log_file, line_no, received_at, value, the nine record columns,
    referrer and user_agent (NULL when written ``-``).  ``host`` is NULL where
    the line cannot be recovered.
    """
    bad = with_kind(lines).filter("kind = 'malformed'").groupBy("log_file", "line_no").agg(
        F.min(F.struct("received_at", "value")).alias("_first"))
    bad = bad.select("log_file", "line_no", "_first.received_at", "_first.value")
    found = with_record(bad.withColumn("_request", F.regexp_replace("value", AGENT_SUFFIX, "")), "_request")

    def quoted(i: int):
        text = F.regexp_extract("value", AGENT_SUFFIX, i)
        return F.when(F.col("record").isNotNull() & (text != "-"), text)

    return found.select(
        "log_file", "line_no", "received_at", "value",
        *[F.col("record")[c].alias(c) for c in RECORD_COLUMNS],
        quoted(1).alias("referrer"), quoted(2).alias("user_agent"))


def _recover_combined_lines_sql() -> str:
    ws = re2_whitespace_class()
    quoted = r'"((?:[^"\\]|\\.)*)"'
    suffix = f"(?s){ws}{quoted}{ws}+{quoted}{ws}*$"
    record = ", ".join(f'"{c}"' for c in RECORD_COLUMNS)
    return f"""
WITH m AS (SELECT DISTINCT log_file, line_no, value AS line, regexp_replace(value, '{suffix}', '') AS value
           FROM ({parsed_lines_sql('access_lines')}) WHERE kind = 'malformed')
SELECT log_file, line_no, {record},
       nullif(regexp_extract(line, '{suffix}', 1), '-') AS referrer,
       nullif(regexp_extract(line, '{suffix}', 2), '-') AS user_agent
FROM ({parsed_lines_sql('m')}) WHERE kind = 'valid'
"""


RECOVER_COMBINED_LINES_SQL = _recover_combined_lines_sql()
