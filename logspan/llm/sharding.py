"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  A row's
rank divided by the size of its source says where in the corpus it belongs;
sorting all rows by that fraction interleaves the sources in proportion, and
cutting the sequence into equal runs gives shards with equal mixtures and row
counts that differ by one at most.  Each source starts at a seeded place of its
own, so sources with few rows spread over all shards, too.

A rank over a whole source, or the whole corpus, would bring all its rows into
one task.  Ranks are therefore found in two steps: rows are counted in narrow
ranges of the sort value, running totals of the counts give each range its
first rank, and only the rows of a range are sorted together.  With as many
ranges as the square root of the row count, neither step outgrows a task.

Defined results: a NULL source is a source; a NULL text has no bytes and the
checksum of the empty text; repeated rows are placed each; an empty table
gives an empty table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspan.session import materialize

#: Bytes a row takes besides its text.
ROW_BYTES = 16


def _ranked(rows: DataFrame, group: Column, value: Column, ranges: int, ties: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) in the order of ``value`` in [0, 1), and ``in_group``, for each group."""
    rows = rows.withColumns({"_group": group, "_value": value})
    rows = rows.withColumn("_range", F.floor(F.col("_value") * ranges))
    order = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_group", "_range").agg(F.count("*").alias("_n"))
    places = counts.select(
        "_group", "_range",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_group")).alias("in_group"),
    )
    within = Window.partitionBy("_group", "_range").orderBy("_value", *ties)
    ranked = rows.join(places, ["_group", "_range"]).withColumn("rank", F.col("_before") + F.row_number().over(within) - 1)
    return ranked.drop("_group", "_range", "_value", "_before")


def interleaved_shards(
    docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Place every row: the key, ``source``, ``size`` in bytes, ``text_crc32``,
    ``shard`` and ``slot``, its place in the shard from 0."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        (F.octet_length(body) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
    )
    # Only keys, sources and checksums go on; the texts are read once.
    rows = materialize(rows, "shard-rows")
    total = rows.count()
    ranges = max(1, math.isqrt(total))

    def drawn(*columns: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / F.lit(float(1 << 53))

    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    by_source = _ranked(rows, name, drawn("key", "text_crc32"), ranges, ["key", "text_crc32"])
    by_source = by_source.withColumn("fraction", (F.col("rank") + drawn(name)) / F.col("in_group")).drop("rank", "in_group")
    placed = _ranked(by_source, F.lit(0), F.col("fraction"), ranges, ["source", "key", "text_crc32"])
    placed = placed.withColumn("shard", F.expr(f"rank * {shards} div in_group"))
    # The first rank of a shard is the smallest whose quotient is its number.
    first = F.expr(f"(shard * in_group + {shards - 1}) div {shards}")
    return placed.select(
        F.col("key").alias(key), "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )
