"""Templates of malformed lines: their common shapes, with the variable parts left out.

Numbers and the month of a date are replaced first.  Then lines with equally many
words are compared place by place.  A word that holds its place in a small share
of them is variable, and where such words are common, the whole place is: there,
a frequent word is only a popular value.  So hosts and paths disappear, while
a foreign month name, a missing offset or an odd status stays visible.

Shares, not counts, decide, so the templates do not depend on how much was logged.
Equal shapes are counted first, and only then cut into words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspan.functions.clf import MONTH_ABBREVIATIONS
from logspan.functions.whitespace import WS, strip_whitespace
from logspan.operators.parse import with_kind
from logspan.session import materialize

NUMBER, MONTH, VARIABLE = "<n>", "<month>", "<*>"


def masked(line: Column) -> Column:
    """The line with one space between words, ``<n>`` for numbers and ``<month>`` for months."""
    line = F.regexp_replace(strip_whitespace(line), f"{WS}++", " ")
    line = F.regexp_replace(line, f"(?i)/(?:{'|'.join(MONTH_ABBREVIATIONS)})/", f"/{MONTH}/")
    # A sign belongs to a number only at the start of a word.
    return F.regexp_replace(line, r"(?:(?<= )[-+])?[0-9]++", NUMBER)


def shape_templates(shapes: DataFrame, min_share: float = 0.05) -> DataFrame:
    """The template of every shape: ``shape`` and ``template``.

    ``shapes`` has each masked line once (``shape``) and how many ``lines`` have it.
    A word is variable in less than ``min_share`` of the lines with as many words; a
    place is variable if such words hold it in at least that share.
    """
    split = shapes.withColumn("_words", F.split("shape", " ")).withColumn("size", F.size("_words"))
    words = split.select("shape", "lines", "size", F.posexplode("_words").alias("place", "word"))
    least = split.groupBy("size").agg((F.sum("lines") * min_share).alias("least"))
    counts = words.groupBy("size", "place", "word").agg(F.sum("lines").alias("n")).join(least, "size")
    rare = F.coalesce(F.sum(F.when(F.col("n") < F.col("least"), F.col("n"))), F.lit(0))
    fixed = counts.groupBy("size", "place").agg(rare.alias("rare"), F.first("least").alias("least")).where("rare < least")
    kept = counts.where("n >= least").join(fixed.select("size", "place"), ["size", "place"], "left_semi")
    kept = kept.select("size", "place", "word", F.col("word").alias("kept"))
    in_order = F.sort_array(F.collect_list(F.struct("place", "kept")))
    return words.join(kept, ["size", "place", "word"], "left").groupBy("shape").agg(in_order.alias("_kept")).select(
        "shape", F.array_join("_kept.kept", " ", VARIABLE).alias("template"))


def malformed_line_templates(lines: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per template: malformed lines, log files, first and last arrival and an example.

    Output: template, lines, log_files, first_received_at, last_received_at and
    example, the first text in code-point order.  ``<*>`` stands for a variable word.
    Every malformed line has one template, so ``lines`` add up to all of them.
    A template that looks like a valid line has a number out of range.
    """
    bad = with_kind(lines.select("log_file", "received_at", "value")).where("kind = 'malformed'")
    per_file = materialize(bad.groupBy(masked(F.col("value")).alias("shape"), "log_file").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first"), F.max("received_at").alias("last"),
        F.min("value").alias("example")), "malformed-shapes")
    shapes = per_file.groupBy("shape").agg(F.sum("lines").alias("lines"))
    files = per_file.join(shape_templates(shapes, min_share), "shape").groupBy("template", "log_file").agg(
        F.sum("lines").alias("lines"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("example").alias("example"))
    return files.groupBy("template").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("log_files"), F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"), F.min("example").alias("example"))
