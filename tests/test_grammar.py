"""Line grammar: which lines are blank, valid or malformed, and their fields."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logspan.functions.clf import log_date, log_size, log_status, log_timestamp
from logspan.operators.parse import parse_access_lines, parse_quality, with_kind

BASE = '192.0.2.7 - - [15/Jul/2027:16:41:07 -0400] "GET /a HTTP/1.0" 200 512'


def _line(request='"GET /a HTTP/1.0"', time="15/Jul/2027:16:41:07 -0400",
          status="200", size="512"):
    return f"192.0.2.7 - - [{time}] {request} {status} {size}"


def parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               "line_no long, value string")
    rows = parse_access_lines(df).orderBy("line_no").collect()
    return {r["line_no"]: r for r in rows}


def test_base_line_fields(spark):
    r = parse(spark, [BASE])[0]
    assert r["valid"]
    assert (r["host"], r["method"], r["path"], r["protocol"]) == (
        "192.0.2.7", "GET", "/a", "HTTP/1.0")
    assert (r["status"], r["size"], r["utc_offset_seconds"]) == (200, 512, -14400)
    assert r["request_date"] == dt.date(2027, 7, 15)


def test_missing_size_is_null(spark):
    r = parse(spark, [_line(status="404", size="-")])[0]
    assert r["valid"] and r["size"] is None and r["status"] == 404


def test_prose_is_malformed_and_blanks_are_skipped(spark):
    df = spark.createDataFrame(
        [(v,) for v in [BASE, "this is not a log line", "", "   ", "\t",
                        "\x1c", "\x85", "\xa0", "\r"]], "value string")
    q = parse_quality(df).collect()[0]
    assert (q["non_blank_lines"], q["valid_lines"], q["malformed_lines"]) == (2, 1, 1)


LINE_CLASSES = [
    (_line(time="32/Jul/2027:16:41:07 -0400"), "malformed"),
    (_line(status="OK"), "malformed"),
    (_line(size="big"), "malformed"),
    (_line(request='"GET /a"'), "malformed"),
    (_line(request='"GET /a "'), "malformed"),
    (_line(request='"-"'), "malformed"),
    (_line(status="999"), "valid"),
    (_line(status="20"), "malformed"),
    (_line(status="2000"), "malformed"),
    (_line(size="1.5"), "malformed"),
    (_line(size="1e3"), "malformed"),
    (_line(size="1__0"), "malformed"),
    (_line(size='512 "-" "agent"'), "malformed"),
    (_line(size="9223372036854775808"), "malformed"),
    (_line(time="29/Feb/2027:16:41:07 -0400"), "malformed"),
    (_line(time="29/Feb/1996:16:41:07 -0400"), "valid"),
    (_line(time="15/Jul/0000:16:41:07 -0400"), "malformed"),
    (_line(time="15/Jul/2027:24:00:00 -0400"), "malformed"),
    (_line(time="15/Jul/2027:11:03:60 -0400"), "malformed"),
    (_line(time="15/Jul/2027:11:60:22 -0400"), "malformed"),
    (_line(time="15/July/2027:16:41:07 -0400"), "malformed"),
    (_line(time="15/Jul/2027:16:41:07"), "malformed"),
    (_line(time="15/Jul/2027:16:41:07 +2300"), "malformed"),
    (_line(time="15/Jul/2027:16:41:07 +1801"), "malformed"),
    (_line(time="15/Jul/2027:16:41:07 +1800"), "valid"),
    (_line(time="15/Jul/2027:16:41:07 -0460"), "malformed"),
    (_line(time="15/Jul/2027:16:41:07 z"), "malformed"),
    (_line(time="15/Jul/2027:16:41:07 -0400 "), "malformed"),
    (_line(time="  5/Jul/2027:16:41:07 -0400"), "malformed"),
    (_line(time=" 15/Jul/2027:16:41:07 -0400"), "malformed"),
    (_line(time="0/Jul/2027:16:41:07 -0400"), "malformed"),
    (_line(time="15/Jul/95:16:41:07 -0400"), "malformed"),
    (_line(time="15/Jul/2027:16:41:07 -0400"), "valid"),
    ("\t " + BASE + " \t", "valid"),
    (BASE.replace(" ", "\t"), "valid"),
    (BASE + "\r", "valid"),
    ("\x85" + BASE + "\xa0", "valid"),
    (BASE.replace(" - - ", " -\x1c- "), "valid"),
    ("192.0.2.7 - [15/Jul/2027:16:41:07 -0400] \"GET /a HTTP/1.0\" 200 512", "malformed"),
    ("\x1c", "blank"),
    ("\x85\xa0　", "blank"),
    ("", "blank"),
]


def test_line_classes(spark):
    values = [v for v, _ in LINE_CLASSES]
    rows = parse(spark, values)
    got = [("valid" if rows[i]["valid"] else "malformed") if i in rows else "blank"
           for i in range(len(values))]
    bad = [(v, e, g) for (v, e), g in zip(LINE_CLASSES, got) if e != g]
    assert not bad


@pytest.mark.parametrize("req,path,protocol", [
    ('"GET /a b.html HTTP/1.0"', "/a", "b.html HTTP/1.0"),
    ('"GET  HTTP/1.0"', "", "HTTP/1.0"),
    ('"GET /a"b HTTP/1.0"', '/a"b', "HTTP/1.0"),
    ('"GET /a HTTP/1.0 "', "/a", "HTTP/1.0 "),
    ('"get /a?x=1 HTTP/1.0"', "/a?x=1", "HTTP/1.0"),
    ('"GET /a\x85b HTTP/1.0"', "/a", "b HTTP/1.0"),
    ('"GET /caf\xe9 HTTP/1.0"', "/caf\xe9", "HTTP/1.0"),
])
def test_request_split(spark, req, path, protocol):
    r = parse(spark, [_line(request=req)])[0]
    assert r["valid"]
    assert (r["path"], r["protocol"]) == (path, protocol)


@pytest.mark.parametrize("size,value", [
    ("0", 0), ("-5", -5), ("+5", 5), ("007", 7), ("1_000", 1000),
    ("-9223372036854775808", -9223372036854775808),
    ("9223372036854775807", 9223372036854775807),
])
def test_sizes(spark, size, value):
    r = parse(spark, [_line(size=size)])[0]
    assert r["valid"] and r["size"] == value


@pytest.mark.parametrize("time,instant,date,offset", [
    ("15/Jul/2027:23:41:07 -0400", "2027-07-16 03:41:07", dt.date(2027, 7, 15), -14400),
    ("5/jUL/2027:1:3:2 -0400", "2027-07-05 05:03:02", dt.date(2027, 7, 5), -14400),
    ("15/Jul/2027:16:41:07 -04:00", "2027-07-15 20:41:07", dt.date(2027, 7, 15), -14400),
    ("15/Jul/2027:16:41:07 Z", "2027-07-15 16:41:07", dt.date(2027, 7, 15), 0),
    (" 5/Jul/2027:16:41:07  -0400", "2027-07-05 20:41:07", dt.date(2027, 7, 5), -14400),
    ("01/Jan/2026:00:30:00 +0530", "2025-12-31 19:00:00", dt.date(2026, 1, 1), 19800),
    ("15/Jul/2027:16:41:07\t+01:00", "2027-07-15 15:41:07", dt.date(2027, 7, 15), 3600),
])
def test_times(spark, time, instant, date, offset):
    r = parse(spark, [_line(time=time)])[0]
    assert r["valid"]
    got = spark.createDataFrame([(r["timestamp"],)], "t timestamp").select(
        F.unix_seconds("t").alias("s")).collect()[0]["s"]
    want = int(dt.datetime.fromisoformat(instant).replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == want
    assert r["request_date"] == date
    assert r["utc_offset_seconds"] == offset


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("15/Jul/2027:23:41:07 -0400", "200", "1_000"),
         ("32/Jul/2027:23:41:07 -0400", "20", "x")],
        "t string, s string, z string")
    rows = df.select(
        F.unix_seconds(log_timestamp(F.col("t"))).alias("ts"),
        log_date(F.col("t")).alias("d"),
        log_status(F.col("s")).alias("s"),
        log_size(F.col("z")).alias("z"),
    ).collect()
    assert rows[0]["ts"] == dt.datetime(2027, 7, 16, 3, 41, 7, tzinfo=dt.timezone.utc).timestamp()
    assert rows[0]["d"] == dt.date(2027, 7, 15)
    assert (rows[0]["s"], rows[0]["z"]) == (200, 1000)
    assert (rows[1]["ts"], rows[1]["d"], rows[1]["s"], rows[1]["z"]) == (None, None, None, None)


def test_results_do_not_depend_on_session_zone(spark):
    values = [_line(time="02/Apr/2027:02:30:00 +0000"),
              _line(time="29/Oct/2027:06:30:00 +0000"),
              _line(time="15/Jul/2027:23:41:07 -0400")]
    old = spark.conf.get("spark.sql.session.timeZone")
    out = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(v,) for v in values], "value string")
            out.append(parse_access_lines(df).select(
                F.unix_seconds("timestamp"), "request_date").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0] == out[1] == out[2]


def test_line_breaks_inside_a_line(spark):
    # Made-up lines: a request and a size may hold line breaks, many of them may not pass for fields.
    rows = parse(spark, [_line('"GET /a HTTP\n1\n0"'), "\n".join("abcdefghijk"), "\n".join("abcdefghijk") + '"\n200\n5',
                         _line() + "\n", _line(status="\n200", size="\n5")])
    assert [rows[i]["valid"] for i in range(5)] == [True, False, False, True, True]
    assert (rows[0]["path"], rows[0]["protocol"], rows[4]["size"]) == ("/a", "HTTP\n1\n0", 5)


def test_generated_parse_code_is_small_enough_to_be_compiled(spark, scratch_dir, capsys):
    # The JVM only interprets methods of more than 8,000 bytes.
    path = f"{scratch_dir}/lines"
    spark.createDataFrame([("f", 1, BASE)], "log_file string, line_no long, value string").write.parquet(path)
    with_kind(spark.read.parquet(path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
