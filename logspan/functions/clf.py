"""Common Log Format grammar as native Spark column expressions.

A line is valid when, after stripping outer whitespace, it matches in full::

    host ident user [time] "method path protocol" status size

with fields separated by whitespace runs.  ``path`` is the shortest text,
possibly empty, that lets the rest of the line match, so a path holding a
space pushes the remaining words into ``protocol``, and a path may hold a
double quote.  ``status`` is three ASCII digits.  ``size`` is ``-`` (unknown)
or an optionally signed run of ASCII digits with single underscores between
digits that fits in 64 bits.  ``time`` is ``d/Mon/yyyy:h:m:s offset`` with
one- or two-digit parts, an optionally space-padded day, a month
abbreviation in any case, and an offset written ``+hhmm``, ``+hh:mm`` or
``Z`` no further than 18 hours from UTC; it must name a real date and time
in year 1 or later.  A failed conversion rejects the whole line.

Everything here is a ``Column -> Column`` function built from JVM-side
expressions, so parsing runs inside whole-stage code generation with no
Python worker, and results never depend on the session time zone: instants
come from epoch arithmetic, not from zone-aware casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logspan.functions.whitespace import NWS, WS

# Every repetition below is possessive: it keeps what it took, so a text that
# does not fit fails after one pass however long its runs of spaces are.  That
# loses no match, because neighbouring parts have no character in common.

# Time field: day (maybe space-padded), month, year, hour, minute, second,
# then whitespace and the offset.  Range checks happen after the match.
_TIME_BODY = (
    r"( [1-9]|[0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    rf"{WS}++(Z|[+-][0-9]{{2}}:?[0-9]{{2}})"
)
TIME_PATTERN = rf"^{_TIME_BODY}\z"
TIME_FIELDS = ("day", "month", "year", "hour", "minute", "second", "zone")

# The last quote of a valid line closes the request, so a line is cut there.
# Up to the cut come host, ident, user, the bracketed time and the request.
_TOKEN = rf"{NWS}++{WS}++"
# A path runs to the first whitespace after the last quote it holds.
_PATH = rf'(?:[^"\n]*+")*+{NWS}*+'
# All whitespace of a run but its last character.
_BUT_LAST = rf"(?:{WS}(?={WS}))++"
# The words after the method, in order of preference: a path and a protocol;
# a path and a protocol that is one blank; an empty path between two blanks.
_WORDS = (
    rf'(?:{WS}++({_PATH}){WS}++([^"]++)\z'
    rf"|{WS}++({_PATH}){_BUT_LAST}({WS})\z"
    rf'|{WS}{WS}++([^"]++)\z'
    rf"|{WS}{_BUT_LAST}({WS})\z)"
)
REQUEST_PATTERN = rf'^{WS}*+({NWS}++){WS}++{_TOKEN}{_TOKEN}\[{_TIME_BODY}\]{WS}++"({NWS}++){_WORDS}'
REQUEST_FIELDS = ("host",) + TIME_FIELDS + ("method", "path", "protocol")
# Groups of each field; of alternatives, those that took no part are empty.
REQUEST_GROUPS = tuple((i,) for i in range(1, 10)) + ((10, 12), (11, 13, 14, 15))

# After the cut come status and size.
RESULT_PATTERN = rf"^{WS}++([0-9]{{3}}){WS}++({NWS}++){WS}*+\z"
RESULT_FIELDS = ("status", "size")
RESULT_GROUPS = ((1,), (2,))
TIME_GROUPS = tuple((i,) for i in range(1, 8))

# Separator used to return all captured fields from one regex pass.  Only the
# protocol can hold ``\n``, and it comes last, so the split is exact.
_SEP = "\n"

# English month abbreviations, January first, as written in the time field.
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# Digits with single underscores between them, in three linear checks.
SIZE_PATTERN = r"^[+-]?[0-9][0-9_]*+\z"
MAX_OFFSET_SECONDS = 18 * 3600


def captures_raw(value: Column, pattern: str, groups: tuple[tuple[int, ...], ...]) -> Column:
    """All fields of ``pattern`` from one regex pass, joined by the separator.

    A text that does not match comes back unchanged.  Use this and
    :func:`captures_checked` in two projections, so that the pass runs once
    per row.
    """
    joined = _SEP.join("".join(f"${i}" for i in field) for field in groups)
    return F.regexp_replace(value, pattern, joined)


def captures_checked(value: Column, raw: Column, groups: tuple[tuple[int, ...], ...]) -> Column:
    """Turn :func:`captures_raw` output into the field array or NULL.

    A text that matches never comes back unchanged: what the patterns leave out
    of their fields is longer than the separators, or holds a slash.
    """
    return F.when(raw != value, F.split(raw, _SEP, len(groups)))


def _captures(value: Column, pattern: str, groups: tuple[tuple[int, ...], ...]) -> Column:
    return captures_checked(value, captures_raw(value, pattern, groups), groups)


def after_request(value: Column) -> Column:
    """The text after the last quote: status and size of a valid line."""
    return F.substring_index(value, '"', -1)


def up_to_request(value: Column, after: Column) -> Column:
    """The text before the last quote; empty if there is none."""
    return F.left(value, F.length(value) - F.length(after) - 1)


def _int(text: Column) -> Column:
    return text.try_cast("int")


# The parse is written as three steps over named parts.  Each step reads the
# previous one's parts through an accessor, so the same rules serve both the
# nested single-column form (:func:`parse_line`) and the staged table form,
# where every step is its own projection of unconditional expressions.

def typed_parts(get) -> dict[str, Column]:
    """Step 1: typed values of the captured texts (NULL where they fail)."""
    zone = get("zone")
    return {
        "host": get("host"),
        "day": _int(F.ltrim(get("day"))),
        "month": F.array_position(
            F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(get("month"))
        ).cast("int"),
        "year": _int(get("year")),
        "hour": _int(get("hour")),
        "minute": _int(get("minute")),
        "second": _int(get("second")),
        "zone_is_z": zone == "Z",
        "zone_sign": F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
        "zone_hours": _int(F.substring(zone, 2, 2)),
        "zone_minutes": _int(F.substring(zone, -2, 2)),
        "method": get("method"),
        "path": get("path"),
        "protocol": get("protocol"),
        "status": _int(get("status")),
        "size_dash": get("size") == "-",
        "size": log_size(get("size")),
    }


def checked_parts(matched: Column, get) -> dict[str, Column]:
    """Step 2: range checks and derived numbers from the step-1 parts."""
    year, month, day = get("year"), get("month"), get("day")
    # Clamped arguments keep make_date from raising under ANSI mode.
    safe_year = F.least(F.greatest(F.coalesce(year, F.lit(1)), F.lit(1)), F.lit(9999))
    safe_month = F.least(F.greatest(F.coalesce(month, F.lit(1)), F.lit(1)), F.lit(12))
    first_of_month = F.make_date(safe_year, safe_month, F.lit(1))
    offset = F.when(get("zone_is_z"), F.lit(0)).otherwise(
        get("zone_sign") * (get("zone_hours") * 3600 + get("zone_minutes") * 60)
    )
    ok = (
        matched
        & (year >= 1)
        & (month >= 1)
        & (day >= 1) & (day <= F.dayofmonth(F.last_day(first_of_month)))
        & (get("hour") <= 23) & (get("minute") <= 59) & (get("second") <= 59)
        & (get("zone_is_z") | (get("zone_minutes") <= 59))
        & (F.abs(offset) <= MAX_OFFSET_SECONDS)
        & (get("size_dash") | get("size").isNotNull())
    )
    epoch_day = F.unix_date(first_of_month) + day - 1
    return {
        "ok": F.coalesce(ok, F.lit(False)),
        "epoch_day": epoch_day,
        "epoch_seconds": epoch_day.cast("bigint") * 86400
        + get("hour") * 3600 + get("minute") * 60 + get("second") - offset,
        "offset": offset,
    }


def record_struct(get) -> Column:
    """Step 3: the record struct from the step-1 and step-2 parts, or NULL."""
    record = F.struct(
        get("host").alias("host"),
        F.timestamp_seconds(get("epoch_seconds")).alias("timestamp"),
        F.date_from_unix_date(get("epoch_day")).alias("request_date"),
        get("method").alias("method"),
        get("path").alias("path"),
        get("protocol").alias("protocol"),
        get("status").alias("status"),
        get("size").alias("size"),
        get("offset").alias("utc_offset_seconds"),
    )
    return F.when(get("ok"), record)


def time_parts(text: Column) -> Column:
    """Parse a bare time field (the text between the brackets).

    Returns a struct of ``ok``, ``epoch_day`` (the written date),
    ``epoch_seconds`` (the instant) and ``offset`` (seconds east of UTC).
    """
    parts = _captures(text, TIME_PATTERN, TIME_GROUPS)
    step1 = typed_parts(
        lambda name: F.get(parts, TIME_FIELDS.index(name)) if name in TIME_FIELDS
        else F.lit("-"))
    step2 = checked_parts(parts.isNotNull(), step1.__getitem__)
    return F.struct(*[c.alias(k) for k, c in step2.items()])


def log_timestamp(text: Column) -> Column:
    """Instant of a CLF time field, or NULL when the text is not valid."""
    t = time_parts(text)
    return F.when(t["ok"], F.timestamp_seconds(t["epoch_seconds"]))


def log_date(text: Column) -> Column:
    """Calendar date as written in a CLF time field, or NULL."""
    t = time_parts(text)
    return F.when(t["ok"], F.date_from_unix_date(t["epoch_day"]))


def log_offset_seconds(text: Column) -> Column:
    """Offset of a CLF time field from UTC in seconds, or NULL."""
    t = time_parts(text)
    return F.when(t["ok"], t["offset"])


def log_status(text: Column) -> Column:
    """Three ASCII digits as an integer, no range check; NULL otherwise."""
    return F.when(text.rlike(r"^[0-9]{3}\z"), _int(text))


def log_size(text: Column) -> Column:
    """Response size: NULL for ``-`` or bad text, else the 64-bit value."""
    digits = text.rlike(SIZE_PATTERN) & ~text.contains("__") & ~text.endswith("_")
    return F.when(digits, F.replace(text, F.lit("_"), F.lit("")).try_cast("bigint"))


def size_is_valid(text: Column) -> Column:
    """True for ``-`` and for integer text that fits in 64 bits."""
    return (text == "-") | log_size(text).isNotNull()


def parse_line(value: Column) -> Column:
    """Parse one log line into the record struct, or NULL when malformed.

    The struct holds the nine record columns: host, timestamp, request_date,
    method, path, protocol, status, size and utc_offset_seconds.  Handy for a
    few values; for tables use :func:`logspan.operators.parse.with_record`,
    which gives each step its own projection so every part is computed once.
    """
    after = after_request(value)
    front = _captures(up_to_request(value, after), REQUEST_PATTERN, REQUEST_GROUPS)
    back = _captures(after, RESULT_PATTERN, RESULT_GROUPS)
    step1 = typed_parts(fields_of(front, back))
    step2 = checked_parts(front.isNotNull() & back.isNotNull(), step1.__getitem__)
    both = {**step1, **step2}
    return record_struct(both.__getitem__)


def fields_of(front: Column, back: Column):
    """Access to the captured texts of both halves of a line by name."""
    def get(name: str) -> Column:
        if name in RESULT_FIELDS:
            return F.get(back, RESULT_FIELDS.index(name))
        return F.get(front, REQUEST_FIELDS.index(name))
    return get
