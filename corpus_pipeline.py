"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables, and decides about whole documents; the last one
encodes what is left.  ``run`` saves every stage's result in the shared work
folder before the next one reads it, so a stage never repeats earlier work.

Stages that compare documents follow rows by numbers that they save with their
input, not by ``doc_id``, so missing or repeated keys are no special case.
Extra columns pass through all stages but the last.  NULL and empty texts are
judged like any other text, very long ones are read whole, and an empty table
gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logspan.llm import byte_bpe, decontaminate, exact_dedup, quality, queries, simhash
from logspan.llm.rows import keep_rows, number_rows, store_numbered
from logspan.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    docs = store_numbered(docs)
    scored = quality.score_quality(number_rows(docs), queries.judged_abuse(spark, tables_dir), key="row")
    return keep_rows(docs, scored.where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    docs = store_numbered(docs)
    return keep_rows(docs, exact_dedup.exact_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    docs = store_numbered(docs)
    return keep_rows(docs, simhash.near_duplicates(docs, words=3, distance=3).where("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, queries.benchmark_items(spark, tables_dir))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: byte-level BPE ids and the text they stand for."""
    return byte_bpe.encode_and_decode(docs, queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
