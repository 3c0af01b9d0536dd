r"""Web archives: pages as WARC records, and the history of captures they hold.

A record's version line and the id of its archive come first, and an empty line
ends it.  The id is drawn when an archive is written, so no payload can hold it:
Spark's text reader splits even one large file safely at these lines, whatever
the pages contain.

A payload is stored once.  Later captures of the same bytes are ``revisit``
records, which carry the headers of the answer and refer to the capture that
holds the payload.

The history lists all captures by URL key (host name reversed, so that the
pages of a site are neighbours) and time.  Every task that reads an archive
saves its own captures as a sorted run.  A range of keys then receives its part of
each run and merges these parts with a tree of losers, so nothing is sorted a
second time.

Defined results: a NULL payload is an empty one; a NULL URL is written and read
as an empty one; line ends inside a URL are percent-encoded; rows with a NULL
key are archived and never referred to; captures that repeat key and payload
are all responses, or all revisits of a smaller key; other columns are ignored;
an empty table gives an empty archive without captures.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.session import materialize

_LINE = "\r\n"
_END = _LINE + _LINE
_START = "WARC/1.1" + _LINE + "WARC-Warcinfo-ID: "
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "urn:capture:"

#: Captures merged by one task.
RANGE_ROWS = 200_000
#: Captures handed on at once.
BATCH_ROWS = 10_000

_ORDER = ["url_key", "captured_at", "page_id"]


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as web archives write digests."""
    digits = F.sha1(data)
    # Five hexadecimal digits have as many bits as four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """``https://www.example.org/a?b`` as ``org,example)/a?b``: scheme, "www.",
    port and fragment make no difference, nor do capitals in the host name."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^#]*)", 1)
    names = F.reverse(F.split(F.regexp_replace(host, r"^www\.", ""), r"\."))
    path = F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(host == "", url).otherwise(F.concat(F.array_join(names, ","), F.lit(")"), path))


def write_archive(
    pages: DataFrame, path: str, captured_at: Column | None = None, key: str = "page_id", url: str = "url", payload: str = "html",
    least_bytes: int = 0, compression: str = "gzip",
) -> None:
    """Write every row as a WARC record into files below ``path``.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    smallest key holds the payload and the others refer to it.
    ``captured_at`` is by default the time of writing.  Each file is compressed
    as a whole; with ``compression="none"`` many tasks can read one file.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"),
        F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.date_format(F.to_utc_timestamp(captured_at if captured_at is not None else F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"),
        text.alias("payload"),
        F.octet_length(text).alias("n_bytes"),
        F.unhex(F.sha2(text, 256)).alias("hash"),
    )
    shared = rows.where(F.col("n_bytes") >= least_bytes).groupBy("hash").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").select("hash", "first"), "hash", "left")
    again = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first")) & (F.col("n_bytes") >= least_bytes)
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), F.col("n_bytes").cast("string"), F.lit(_END)
    )
    block = F.when(again, answer).otherwise(F.concat(answer, "payload"))
    archive = f"<urn:uuid:{uuid.uuid4()}>"

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{_LINE}{name}: "), value)

    def capture(of: str) -> Column:
        return F.concat(F.lit(f"<{_CAPTURE}"), F.coalesce(F.col(of).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(_START + archive),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", capture("key")),
        field("WARC-Date", F.col("at")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        F.when(again, F.concat(field("WARC-Profile", F.lit(_PROFILE)), field("WARC-Refers-To", capture("first")))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_END),
        block,
    )
    rows.select(record.alias("value")).write.text(path, compression=compression, lineSep=_END)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an archive: ``page_id``, ``url``, ``captured_at``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``,
    ``payload`` (NULL in a revisit) and ``intact``, whether length and digest fit.
    """
    lines = spark.read.option("lineSep", _LINE).text(path)
    marked = lines.where(F.startswith("value", F.lit(_START.split(_LINE)[1]))).where(F.col("_metadata.file_block_start") == 0).first()
    start = f"WARC/1.1{_LINE}{marked['value']}{_LINE}" if marked else _START
    parts = F.split("value", _END, 3)
    rows = spark.read.option("lineSep", start).text(path).where("value != ''").select(
        parts[0].alias("head"), parts[1].alias("answer"), F.substr(parts[2], F.lit(1), F.length(parts[2]) - 4).alias("payload")
    )

    def field(name: str, within: str = "head") -> Column:
        return F.regexp_extract(within, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)

    def capture(name: str) -> Column:
        return F.nullif(F.regexp_extract(field(name), f"^<{_CAPTURE}(.*)>$", 1), F.lit("")).cast("long")

    rows = rows.select(
        capture("WARC-Record-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.to_timestamp(field("WARC-Date"), "yyyy-MM-dd'T'HH:mm:ssX").alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        capture("WARC-Refers-To").alias("refers_to"),
        field("Content-Length", "answer").cast("long").alias("payload_bytes"),
        F.substring(field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        F.when(field("WARC-Type") == "response", F.col("payload")).alias("payload"),
    )
    fits = (F.octet_length("payload") == F.col("payload_bytes")) & (base32_sha1(F.col("payload")) == F.col("payload_digest"))
    return rows.withColumn("intact", F.coalesce(fits, F.lit(True)))


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in the order of ``url_key``, ``captured_at`` and ``page_id``,
    without their payloads.  The order runs through the partitions."""
    runs = captures.drop("payload").withColumn("url_key", url_key(F.col("url")))
    runs = runs.select("url_key", *(c for c in runs.columns if c != "url_key"))
    runs = materialize(runs.sortWithinPartitions(*_ORDER).withColumn("_place", F.monotonically_increasing_id()), "capture-runs")
    ranges = max(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), runs.count() // RANGE_ROWS + 1)
    return runs.repartitionByRange(ranges, *_ORDER, "_place").mapInArrow(_merge_runs, runs.drop("_place").schema)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of sorted runs that one range of keys received."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    # The upper bits of a place name the run, the lower ones count within it.
    held = pa.Table.from_batches(batches).sort_by("_place")
    places = held.column("_place").to_pylist()
    keys = list(zip(*(held.column(c).to_pylist() for c in _ORDER), range(len(places))))
    starts = [i for i, place in enumerate(places) if not i or place >> 33 != places[i - 1] >> 33]
    runs = [map(_nulls_first, keys[a:b]) for a, b in zip(starts, [*starts[1:], len(keys)])]
    order = pa.array([key[-1] for key in merge_sorted(runs)], pa.int64())
    rows = held.drop_columns("_place")
    for first in range(0, len(order), BATCH_ROWS):
        yield from rows.take(order.slice(first, BATCH_ROWS)).combine_chunks().to_batches()


def _nulls_first(key: tuple) -> tuple:
    """A key that Python orders as Spark does: NULL first, text by its UTF-8 bytes."""
    *parts, row = key
    return *((part is not None, part.encode() if isinstance(part, str) else part or 0) for part in parts), row


def merge_sorted(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Each inner node keeps the run that lost there, so after the winner leaves,
    its successor meets only the losers on its own way up: one comparison for
    each level of the tree.
    """
    runs = [iter(run) for run in runs]
    n = len(runs)
    heads = [next(run, None) for run in runs]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    # Leaf i is node n + i; winners of all nodes first, then the losers stay.
    winners = [0] * n + list(range(n))
    losers = [0] * n
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (n + best) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
