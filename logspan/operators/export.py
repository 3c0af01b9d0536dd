"""Record export form and record validation.

The export form is how a request looked in its log line: the seven original
fields with the time as ISO-8601 text in the line's own offset.  Validation
checks stored records against what the line grammar guarantees, so a table
written by another tool can be screened before it is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.functions.localtime import iso_local_timestamp, local_date
from logspan.functions.whitespace import WS
from logspan.operators.ranking import check_positive, top_n
from logspan.schema import EXPORT_COLUMNS, RECORD_COLUMNS


def _export_columns() -> list[F.Column]:
    iso = iso_local_timestamp(F.col("timestamp"), F.col("utc_offset_seconds"))
    return [iso.alias(c) if c == "timestamp" else F.col(c) for c in EXPORT_COLUMNS]


def export_records(records: DataFrame) -> DataFrame:
    """The seven original fields; ``timestamp`` as local ISO text with offset."""
    return records.select(*_export_columns())


# ISO text of the local wall clock, from epoch arithmetic.
_ISO_SQL = """
strftime(make_timestamp((epoch("timestamp")::BIGINT + utc_offset_seconds) * 1000000),
         '%Y-%m-%dT%H:%M:%S')
|| CASE WHEN utc_offset_seconds < 0 THEN '-' ELSE '+' END
|| lpad((abs(utc_offset_seconds) // 3600)::VARCHAR, 2, '0') || ':'
|| lpad((abs(utc_offset_seconds) % 3600 // 60)::VARCHAR, 2, '0')
"""

EXPORT_RECORDS_SQL = f"""
SELECT host, {_ISO_SQL} AS "timestamp", method, path, protocol, status, size
FROM access_records
"""


def preview_records(records: DataFrame, n: int = 5,
                    order_by: list[F.Column] | None = None) -> DataFrame:
    """The first ``n`` records in export form under a total sort order.

    Default order: timestamp, host, method, path, protocol, status, size
    (NULL first) and utc_offset_seconds, all ascending; ``rank`` is 1-based.
    A custom ``order_by`` is completed with the default keys, so ties are
    still broken the same way.
    """
    check_positive(n, "n")
    order = [F.asc(c) for c in ("timestamp", "host", "method", "path", "protocol", "status")]
    order += [F.asc_nulls_first("size"), F.asc("utc_offset_seconds")]
    order = list(order_by or []) + order
    best = top_n(records.select(*RECORD_COLUMNS), order, n)
    return best.select("rank", *_export_columns())


PREVIEW_RECORDS_SQL = f"""
SELECT rank, host, {_ISO_SQL} AS "timestamp", method, path, protocol, status, size
FROM (
  SELECT *, (row_number() OVER (ORDER BY "timestamp", host, method, path, protocol, status,
                                size NULLS FIRST, utc_offset_seconds))::INTEGER AS rank
  FROM access_records)
WHERE rank <= 5
"""

# Validation rules, in the order they are reported.
RULES = ("not_null", "host", "method", "protocol", "status", "offset", "date")


def _rule_checks() -> list[tuple[str, F.Column]]:
    """(rule, broken) pairs; a NULL column breaks only ``not_null``."""
    c = F.col
    required = [x for x in RECORD_COLUMNS if x != "size"]
    any_null = F.lit(False)
    for name in required:
        any_null = any_null | c(name).isNull()
    offset = c("utc_offset_seconds")
    return [
        ("not_null", any_null),
        ("host", (c("host") == "") | c("host").rlike(WS)),
        ("method", (c("method") == "") | c("method").rlike(WS)),
        ("protocol", (c("protocol") == "") | (F.instr(c("protocol"), '"') > 0)),
        ("status", (c("status") < 0) | (c("status") > 999)),
        ("offset", ~offset.between(-64800, 64800) | (F.pmod(offset, F.lit(60)) != 0)),
        ("date", local_date(c("timestamp"), offset) != c("request_date")),
    ]


def validate_access_records(records: DataFrame) -> DataFrame:
    """One row per (record, broken rule): the nine columns plus ``rule``.

    Passing rows appear nowhere; repeated input rows repeat.  Narrow: each
    row is checked on its own and exploded into its broken rules.
    """
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
                  for rule, cond in _rule_checks()]),
        lambda x: x.isNotNull(),
    )
    return records.select(*RECORD_COLUMNS, F.explode(broken).alias("rule"))


def clean_records(records: DataFrame) -> DataFrame:
    """Rows that break no rule, passed on unchanged."""
    ok = F.lit(True)
    for _, cond in _rule_checks():
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return records.filter(ok)


def _ws_sql_class() -> str:
    from logspan.functions.whitespace import re2_whitespace_class

    return re2_whitespace_class()


VALIDATE_ACCESS_RECORDS_SQL = f"""
SELECT {', '.join(RECORD_COLUMNS).replace('timestamp', '"timestamp"')}, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN host IS NULL OR "timestamp" IS NULL OR request_date IS NULL OR method IS NULL
              OR path IS NULL OR protocol IS NULL OR status IS NULL
              OR utc_offset_seconds IS NULL THEN 'not_null' END,
    CASE WHEN coalesce(host = '' OR regexp_matches(host, '{_ws_sql_class()}'), false)
         THEN 'host' END,
    CASE WHEN coalesce(method = '' OR regexp_matches(method, '{_ws_sql_class()}'), false)
         THEN 'method' END,
    CASE WHEN coalesce(protocol = '' OR contains(protocol, '"'), false) THEN 'protocol' END,
    CASE WHEN coalesce(status < 0 OR status > 999, false) THEN 'status' END,
    CASE WHEN coalesce(abs(utc_offset_seconds) > 64800 OR utc_offset_seconds % 60 <> 0, false)
         THEN 'offset' END,
    CASE WHEN coalesce(DATE '1970-01-01'
                       + ((epoch("timestamp")::BIGINT + utc_offset_seconds) // 86400)::INTEGER
                       <> request_date, false) THEN 'date' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM access_records)
"""


CLEAN_ACCESS_RECORDS_SQL = f"""
SELECT {', '.join(RECORD_COLUMNS).replace('timestamp', '"timestamp"')} FROM access_records
WHERE host IS NOT NULL AND "timestamp" IS NOT NULL AND request_date IS NOT NULL
  AND method IS NOT NULL AND path IS NOT NULL AND protocol IS NOT NULL
  AND status IS NOT NULL AND utc_offset_seconds IS NOT NULL
  AND NOT (host = '' OR regexp_matches(host, '{_ws_sql_class()}'))
  AND NOT (method = '' OR regexp_matches(method, '{_ws_sql_class()}'))
  AND NOT (protocol = '' OR contains(protocol, '"'))
  AND status BETWEEN 0 AND 999
  AND abs(utc_offset_seconds) <= 64800 AND utc_offset_seconds % 60 = 0
  AND DATE '1970-01-01' + ((epoch("timestamp")::BIGINT + utc_offset_seconds) // 86400)::INTEGER
      = request_date
"""
