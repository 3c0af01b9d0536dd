"""Exact deduplication of texts that differ at most in white space.

Texts are grouped by a 128-bit hash together with the text itself, so a hash
collision can never join two different texts.  Copies meet in the map tasks
first, which keeps a group that holds a large part of all rows small before
the shuffle.

Defined results: NULL counts as empty; of equal texts the row with the
smallest key stays (a NULL key comes last, among repeated rows the first one
read stays); an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import number_rows, store_numbered


def normalised(text: Column) -> Column:
    """Every run of ASCII white space becomes one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every row: ``row``, the key, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``."""
    texts = number_rows(store_numbered(docs)).select("row", F.col(key).alias("key"), normalised(F.col(text)).alias("text"))
    texts = texts.select("row", "key", "text", F.unhex(F.md5("text")).alias("hash"))
    first = F.min(F.struct(F.col("key").isNull(), "key", "row"))
    groups = texts.groupBy("hash", "text").agg(first.alias("first"), F.count("*").alias("group_size"))
    groups = groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "first", "group_size")
    members = texts.select("row", "key", "hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "row",
        F.col("key").alias(key),
        F.col("first.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
