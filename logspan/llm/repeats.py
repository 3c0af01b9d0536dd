"""Removal of long strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts somewhere
else is removed.  A suffix array over all texts would answer this, but has one
entry for each byte of the corpus.  The construction here follows the
blockwise difference-cover method, which never holds more than one bucket of
suffixes:

1. *Cover samples.*  A difference cover modulo 133 picks 12 of every 133
   positions so that any two positions reach a sampled pair within 132 bytes.
   Two equal strings therefore share an equal sample string.  The hashes
   of the samples are sorted one bucket at a time; those that occur again are
   marked.
2. *Suffix buckets.*  A suffix with no marked sample in reach has no equal
   elsewhere and needs no further look.  The others, mostly true repeats, are
   dealt into buckets by the leading bits of the hash of their first ``length``
   bytes, and the hashes of each bucket are sorted alone.

Equal texts are found first: they are removed whole, and one of each stands
for all in the search.

Strings are compared by 64-bit hashes of exactly their bytes; equal hashes
count as equal strings, without a look at the bytes.  Ranks of the samples
could settle ties between suffixes without hashes, but which of its 12 samples
a suffix needs depends on the suffix it meets.  In one memory that is a look-up;
between machines every suffix would have to bring all 12 ranks along instead of
one hash.  Texts are kept
in blocks in a bucketed table, so the marks join them without moving the text.

Defined results: NULL and empty texts have no bytes and no spans; matches never
cross texts; repeated rows repeat each other; an empty table gives an empty
table.
"""

from __future__ import annotations

import hashlib
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.session import materialize, work_path

from .units import BYTE_VALUES, SPAN, binary_column, mix, powers, text_slices

#: Perfect difference set: every difference modulo 133 occurs among these 12.
COVER_PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

BLOCK_BYTES = 2 << 20
BUCKET_TEXT_BYTES = 24 << 20
BUCKET_KEY_BYTES = 8 << 20


def window_hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes that start at the ascending positions ``at``."""
    up, down = powers(SPAN)
    out, i = np.empty(len(at), np.uint64), 0
    while i < len(at):
        base = at[i]
        j = int(np.searchsorted(at, base + SPAN - length, "right"))
        part = data[base : at[j - 1] + length]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        first = at[i:j] - base
        out[i:j] = mix((sums[first + length] - sums[first]) * down[first])
        i = j
    return out


class Block:
    """One block of texts and what it asks about its suffixes.

    ``copies`` lists texts that equal another: their position in the block
    and whether they stand for the rest.
    """

    def __init__(self, row: dict, length: int):
        self.data, self.offsets, self.length = np.frombuffer(row["data"], np.uint8), np.array(row["offsets"], np.int64), length
        #: Bytes from each position to the end of its text.
        self.room = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self.data))
        self.whole = np.zeros(len(self.data), bool)
        for copy in row["copies"] or []:
            here = slice(self.offsets[copy["at"]], self.offsets[copy["at"] + 1])
            self.whole[here] = True
            if not copy["first"]:
                self.room[here] = 0

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Cover positions and the hashes of the strings there that any equal suffixes share."""
        sampled, length = np.zeros(COVER_PERIOD, bool), self.length - COVER_PERIOD + 1
        sampled[list(COVER)] = True
        at = np.flatnonzero(np.resize(sampled, len(self.data)) & (self.room >= length))
        return at, window_hashes(self.data, at, length)

    def _spread(self, at: np.ndarray, before: int, after: int) -> np.ndarray:
        """Positions from ``before`` bytes before to ``after`` bytes after any of ``at``."""
        change = np.zeros(len(self.data) + 1, np.int32)
        change[: len(self.data)] += np.bincount(np.maximum(at - before, 0), minlength=len(self.data)).astype(np.int32)
        change -= np.bincount(np.minimum(at + after + 1, len(self.data)), minlength=len(change)).astype(np.int32)
        return np.cumsum(change[:-1]) > 0

    def suffixes(self, shared: Answers) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the strings that a marked sample leaves open, and their hashes."""
        at, keys = self.samples()
        near = self._spread(at[shared.holds(keys)], COVER_PERIOD - 1, 0)
        at = np.flatnonzero(near & (self.room >= self.length))
        return at, window_hashes(self.data, at, self.length)

    def repeated(self, shared: Answers, equal: Answers) -> np.ndarray:
        """Which bytes a repeated string covers."""
        at, keys = self.suffixes(shared)
        return self.whole | self._spread(at[equal.holds(keys)], 0, self.length - 1)


class Answers:
    """Which keys of a block occur elsewhere: one bit for each key sent, by bucket."""

    def __init__(self, parts: list[dict] | None, buckets: int):
        self.parts, self.buckets = parts or [], buckets

    def holds(self, keys: np.ndarray) -> np.ndarray:
        sent = np.unique(keys)
        marks, ranges = np.zeros(len(sent), bool), bucket_of(sent, self.buckets)
        for part in self.parts:
            first, last = np.searchsorted(ranges, [part["bucket"], part["bucket"] + 1])
            marks[first:last] = np.unpackbits(np.frombuffer(part["marks"], np.uint8), count=last - first)
        return marks[np.searchsorted(sent, keys)] if len(sent) else np.zeros(0, bool)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of the leading 32 bits."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pack(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Blocks of whole texts; ``block`` numbers them, ``hashes`` has 128 bits of each text."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_slices(batch.column(1), BLOCK_BYTES):
                raw, ends = texts.data.tobytes(), texts.offsets.tolist()
                row = {
                    "block": block, "keys": batch.column(0).slice(texts.first, texts.rows()).to_pylist(), "offsets": ends, "data": raw,
                    "hashes": [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(ends, ends[1:])],
                }
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCKS)
                block += 1

    return rows.mapInArrow(run, "block long, keys array<long>, offsets array<long>, hashes array<binary>, data binary")


_BLOCKS = pa.schema(
    [
        ("block", pa.int64()), ("keys", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
        ("hashes", pa.list_(pa.binary())), ("data", pa.binary()),
    ]
)


def _copies(blocks: DataFrame, length: int) -> DataFrame:
    """For each block, its texts that equal another text and are long enough to matter."""
    texts = blocks.select("block", "offsets", F.posexplode("hashes").alias("at", "hash"))
    texts = texts.where(F.col("offsets")[F.col("at") + 1] - F.col("offsets")[F.col("at")] >= length).select("block", "at", "hash")
    groups = texts.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("block", "at")).alias("first")).where("n > 1")
    copies = texts.join(groups, "hash").select("block", F.struct("at", (F.struct("block", "at") == F.col("first")).alias("first")).alias("copy"))
    return copies.groupBy("block").agg(F.collect_list("copy").alias("copies"))


def _store(blocks: DataFrame, docs_bytes: int) -> DataFrame:
    """Save the blocks bucketed by number; joins on it leave them in place.

    Spark keeps the layout only if there are no fewer buckets than shuffle
    partitions.  The catalog entry is dropped at once: the returned table
    reads its files in the shared work folder.
    """
    spark = blocks.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(docs_bytes / BUCKET_TEXT_BYTES))
    # Spark's own limit (spark.sql.sources.bucketing.maxBuckets).
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    name = f"text_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.option("path", work_path(spark, "text-blocks")).option("compression", "zstd")
    writer.bucketBy(buckets, "block").saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolves the files before the name goes
    spark.sql(f"DROP TABLE {name}")
    return table


def _shared_keys(blocks: DataFrame, ask, buckets: int, column: str) -> DataFrame:
    """For each block, which of its keys occur more than once in the corpus.

    ``ask(row)`` gives the keys of a block.  A block sends each key once, with
    a separate note of those it holds twice, so a string that fills the corpus
    arrives once for each block at most.  Each bucket is sorted alone.
    """

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.sort(ask(row))
                twice = np.unique(keys[1:][keys[1:] == keys[:-1]])
                for own, values in ((False, np.unique(keys)), (True, twice)):
                    filled, first = np.unique(bucket_of(values, buckets), return_index=True)
                    parts = [part.tobytes() for part in np.split(values, first[1:])] if len(filled) else []
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(filled, pa.int64()), pa.array([row["block"]] * len(filled), pa.int64()),
                            pa.array([own] * len(filled), pa.bool_()), pa.array(parts, pa.binary()),
                        ],
                        ["bucket", "block", "twice", "keys"],
                    )

    def meet(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")]
        ranked = np.sort(np.concatenate(parts))
        shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        answers = []
        for bucket, block, twice, part in zip(*(table.column(c).to_pylist() for c in ("bucket", "block", "twice")), parts):
            if not twice and len(shared):
                marks = shared[np.minimum(np.searchsorted(shared, part), len(shared) - 1)] == part
                if marks.any():
                    answers.append({"block": block, "bucket": bucket, "marks": np.packbits(marks).tobytes()})
        return pa.Table.from_pylist(answers, schema=pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("marks", pa.binary())]))

    sent = blocks.mapInArrow(send, "bucket long, block long, twice boolean, keys binary")
    answers = sent.groupBy("bucket").applyInArrow(meet, "block long, bucket long, marks binary")
    return materialize(answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "marks")).alias(column)), "shared-keys")


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a repeated string of ``length`` bytes.

    Returns the key, ``n_bytes``, ``spans`` (start and end byte of each
    maximal removed run) and ``kept`` (the remaining bytes, which may begin
    or end inside a character).  ``length`` must be at least 266.
    """
    if length < 2 * COVER_PERIOD:
        raise ValueError(f"length must be at least {2 * COVER_PERIOD}")
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = _store(_pack(docs, key, text), total)
    buckets = max(1, math.ceil(total * len(COVER) / COVER_PERIOD * 8 / BUCKET_KEY_BYTES))

    def beside(table: DataFrame, answers: DataFrame, how: str) -> DataFrame:
        return table.join(answers.hint("shuffle_hash"), "block", how)

    with_copies = beside(blocks.drop("hashes"), materialize(_copies(blocks, length), "copies"), "left")
    shared = _shared_keys(with_copies, lambda row: Block(row, length).samples()[1], buckets, "shared")
    equal = _shared_keys(
        beside(with_copies, shared, "inner"), lambda row: Block(row, length).suffixes(Answers(row["shared"], buckets))[1], buckets, "equal"
    )

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, length)
                gone = block.repeated(*(Answers(row[c], buckets) for c in ("shared", "equal"))) if row["equal"] else block.whole
                data, offsets = block.data, block.offsets
                left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                edge = np.zeros(len(data) + 1, bool)
                edge[1:-1] = gone[1:] != gone[:-1]
                edge[offsets] = True
                edges = np.flatnonzero(edge)
                begins, ends = edges[:-1][gone[edges[:-1]]], edges[1:][gone[edges[:-1]]]
                per_text = np.searchsorted(begins, offsets)
                base = np.repeat(offsets[:-1], np.diff(per_text))
                spans = pa.ListArray.from_arrays(
                    pa.array(per_text, pa.int32()), pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], ["begin", "end"])
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(np.diff(offsets)), spans, binary_column(data[~gone], left)],
                    [key, "n_bytes", "spans", "kept"],
                )

    schema = f"`{key}` long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary"
    return beside(beside(with_copies, shared, "left"), equal, "left").mapInArrow(run, schema)
