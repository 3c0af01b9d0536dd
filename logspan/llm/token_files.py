"""Token ids in compact files: encode, write in key order, read back.

Each id takes the fewest bits that hold the whole vocabulary.  A file holds
blocks of documents; a block stores the keys, the number of ids of each
document and the packed ids, so that a reader can unpack any document, or any
stretch of ids, without touching the rest.  Blocks are rows of Parquet files,
which every storage system that Spark reaches can hold.

Defined results: NULL and empty texts have only the end id; a NULL key sorts
first; repeated rows are written each; an empty table gives empty files.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .units import ASCII, LETTER, LOWER, SPACE, PieceIds, Texts, binary_column, starts_of, text_slices
from .vocab import share_file

_MARK = ASCII & ~LETTER & ~SPACE
_MARK[ord("'")] = False

BLOCK_SCHEMA = "part int, block int, before long, n_ids long, bits int, keys binary, counts binary, packed binary"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, lowest bit first."""
    parts = [
        np.packbits(np.unpackbits(part.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits], bitorder="little")
        for part in (ids[i : i + (1 << 16)] for i in range(0, len(ids), 1 << 16))
    ]
    return b"".join(p.tobytes() for p in parts)


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """The ids ``first`` to ``first + count`` of a packed block."""
    if not count:
        return np.zeros(0, np.uint32)
    begin = first * bits >> 3
    data = np.frombuffer(packed, np.uint8, min(len(packed) - begin, (count * bits >> 3) + 2), begin)
    data = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    at = np.arange(first, first + count) * bits - begin * 8
    byte, out = at >> 3, np.zeros(count, np.uint64)
    for k in range((bits + 14) // 8):
        out |= data[byte + k] << np.uint64(8 * k)
    return ((out >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


class WordEncoder:
    """Encodes pieces of text with a tokenizers file of the lower-case word kind.

    Latin words need neither normalising nor splitting, so they go straight to
    the model, which is several times faster; all else takes the full path.
    """

    def __init__(self, file: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(file.decode())
        self._model = self._tokenizer.model
        self.specials = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._latin = str.maketrans({chr(c): visible.pre_tokenize_str(chr(c))[0][0] for c in range(0xAA, 0x250) if chr(c).isalpha()})

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        return [array("I", self._ids(p.decode())).tobytes() for p in pieces]

    def _ids(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isalpha():
            return [t.id for t in self._model.tokenize(piece.lower())]
        if piece.isalpha() and max(piece) < "ɐ" and (word := piece.lower()).isalpha():
            return [t.id for t in self._model.tokenize(word.translate(self._latin))]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def starts(self, texts: Texts) -> np.ndarray:
        """Where pieces begin: at white space, between ASCII letters and marks, around special tokens."""
        data, cut = texts.data, np.zeros(len(texts.data), bool)
        if len(data) > 1:
            before, here = data[:-1], data[1:]
            cut[1:] = (SPACE[before] != SPACE[here]) | (LETTER[before] & (ASCII & ~LETTER)[here]) | (_MARK[before] & LETTER[here])
        raw = data.tobytes()
        for special in self.specials:
            at = raw.find(special)
            while at >= 0:
                end = at + len(special)
                cut[at:end] = False
                cut[at] = True
                if end < len(cut):
                    cut[end] = True
                at = raw.find(special, end)
        return starts_of(texts, cut)


@functools.lru_cache(maxsize=1)
def _encoder(file: bytes) -> tuple[WordEncoder, PieceIds]:
    """Kept between the tasks of a worker, so that frequent pieces stay known."""
    encoder = WordEncoder(file)
    return encoder, PieceIds(encoder)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int, vocabulary: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending key order.

    Texts are range-partitioned by key before they are encoded, so each file
    covers one key range and the expensive step runs once.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    file, bits = share_file(docs.sparkSession, tokenizer_file), bits_for(vocabulary)

    def run(batches):
        encoder, ids_of = _encoder(file.value)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                starts = encoder.starts(texts)
                ids, offsets = ids_of(LOWER[texts.data], starts)
                ends = offsets[np.searchsorted(starts, texts.offsets)]
                ids = np.insert(ids, ends[1:], end_id)
                counts = np.diff(ends) + 1
                keys = batch.column(0).slice(texts.first, texts.rows())
                valid = np.packbits(np.asarray(keys.is_valid().to_numpy(zero_copy_only=False), bool)).tobytes()
                stored = keys.fill_null(0).to_numpy().astype("<i8").tobytes() + valid
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part, "block": block, "before": before, "n_ids": len(ids), "bits": bits,
                            "keys": stored, "counts": counts.astype("<u4").tobytes(), "packed": pack(ids, bits),
                        }
                    ],
                    schema=_BLOCKS,
                )
                block, before = block + 1, before + len(ids)

    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


_BLOCKS = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32())]
    + [(name, pa.binary()) for name in ("keys", "counts", "packed")]
)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` as 32-bit little-endian binary."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row of 16 bytes for each partition of the writing job.
    offsets = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("before")).alias("start"), "bits", "keys", "counts", "packed"
    )

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
                n, ends = len(counts), np.concatenate([[0], np.cumsum(counts)])
                keys = np.frombuffer(row["keys"], "<i8", n)
                missing = ~np.unpackbits(np.frombuffer(row["keys"], np.uint8, offset=8 * n), count=n).astype(bool)
                ids = unpack(row["packed"], row["bits"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=missing), pa.array(row["start"] + ends[:-1]), pa.array(counts), binary_column(ids, ends * 4)],
                    [key, "start", "n_tokens", "ids"],
                )

    return placed.mapInArrow(run, f"`{key}` long, start long, n_tokens long, ids binary")
