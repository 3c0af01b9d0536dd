"""Whitespace rules shared by every log-line expression.

A log line counts as blank when it holds nothing but whitespace, and fields
inside a line are separated by runs of whitespace.  Whitespace here is the
Unicode ``White_Space`` property plus the four information separators
U+001C..U+001F, which log writers treat as spacing too.  Java's ``\\s`` misses
U+0085 and U+00A0, and ``trim`` removes only spaces, so both are unsuitable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class: Unicode White_Space plus U+001C..U+001F.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# Its complement: one character that is not whitespace.  Printable ASCII, named
# first, is told apart without looking up the Unicode property.
NWS = r"[!-~[^\p{IsWhite_Space}\x{1C}-\x{1F}]]"

# The same set written out code point by code point, for engines without
# Unicode property classes (used by the DuckDB cross-check SQL).
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def re2_whitespace_class(negate: bool = False) -> str:
    """The whitespace class spelled with explicit code points (RE2 syntax)."""
    body = "".join(f"\\x{{{cp:x}}}" for cp in WHITESPACE_CODE_POINTS)
    return f"[{'^' if negate else ''}{body}]"


def is_blank(value: Column) -> Column:
    """True when the text holds no non-whitespace character (or is NULL)."""
    return F.coalesce(~value.rlike(NWS), F.lit(True))


def strip_whitespace(value: Column) -> Column:
    """Remove leading and trailing whitespace, as defined above."""
    return F.regexp_replace(value, rf"^{WS}+|{WS}+\z", "")
