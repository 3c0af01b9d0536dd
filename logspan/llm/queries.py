"""Jobs of ``(spark, tables_dir)`` over the corpus tables of a folder.

``documents`` has doc_id, text, lang, source and n_chars; ``benchmark`` has
item_id and text; ``labels`` has doc_id and toxic for some documents.  Vocabulary files are read from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.session import work_path

from . import byte_bpe, decontaminate, exact_dedup, quality, repeats, sharding, simhash, token_counts, token_files, warc
from .vocab import tokenizer_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again anywhere."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents"), 400)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return exact_dedup.exact_groups(table(spark, tables_dir, "documents")).drop("row")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in 40 shards of equal row counts and equal mixtures."""
    placed = sharding.interleaved_shards(table(spark, tables_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    return round_trip_digests(table(spark, tables_dir, "documents"))


def round_trip_digests(docs: DataFrame) -> DataFrame:
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    question, answer = decontaminate.question_and_answer(F.col("text"))
    return table(spark, tables_dir, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), benchmark_items(spark, tables_dir))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids and describe each from the files."""
    path = work_path(spark, "token-files")
    # 49,408 ids: the vocabulary and its two special tokens.
    token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), path, end_id=1, vocabulary=49_408)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_abuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people said about some of the documents."""
    return table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("abusive"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is junk or abusive, and whether it stays."""
    return quality.score_quality(table(spark, tables_dir, "documents"), judged_abuse(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents")).drop("row")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the captures read back from them, by URL and time."""
    path = work_path(spark, "web-archive")
    warc.write_archive(table(spark, tables_dir, "pages"), path)
    return warc.capture_history(warc.read_archive(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "intact"
    )
