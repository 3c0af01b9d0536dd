"""Byte-level BPE encoding and decoding of whole texts with tiktoken.

Ids are kept as strings of little-endian unsigned 32-bit integers (the layout
``numpy.frombuffer`` reads), which are compact, hash natively in Spark and
decode without conversion.

Encoding a whole text in one call is slow for repeated words and overflows the
regular expression's stack on very long white space.  Texts are therefore cut
first at positions that no match of the split pattern can cross, and each
distinct piece is encoded once.

Defined results: NULL and empty texts have no ids; repeated rows are encoded
each; other columns are ignored; an empty table gives an empty table.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .units import ASCII, LETTER, SPACE, PieceIds, Texts, binary_column, starts_of, text_slices
from .vocab import byte_encoding, share_file

#: The split pattern the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: First bytes of the UTF-8 characters that Unicode counts as white space.
_MAYBE_SPACE = SPACE.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_MARK = ASCII & ~LETTER & ~SPACE
_MARK[ord("'")] = False

#: Texts decoded together.
DECODED_ROWS = 256

_LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{1000,}")


def safe_starts(texts: Texts) -> np.ndarray:
    """Where pieces may begin without changing any match of the pattern.

    A letter run ends before any other ASCII byte, a run of marks ends before
    a letter (an apostrophe may begin a contraction, so it keeps its letter),
    and a space directly before a visible character belongs to what follows.
    """
    data = texts.data
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        cut[1:] = (LETTER[before] & (ASCII & ~LETTER)[here]) | (_MARK[before] & LETTER[here])
        cut[1:-1] |= (here[:-1] == 32) & ~_MAYBE_SPACE[data[2:]]
    return starts_of(texts, cut)


def _encode_piece(encoding, piece: bytes) -> list[int]:
    text = piece.decode()
    if len(text) < 1000:
        return encoding.encode_ordinary(text)
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The pattern takes white space up to its last character if a visible
        # one follows, and all of it at the end.
        ids += encoding.encode_ordinary(text[done : run.start()])
        done = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding._encode_single_piece(text[run.start() : done])
    return ids + encoding.encode_ordinary(text[done:])


@functools.lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> PieceIds:
    """Kept between the tasks of a worker, so that frequent pieces stay known."""
    encoding = byte_encoding(ranks, PATTERN)
    return PieceIds(lambda pieces: [array("I", _encode_piece(encoding, p)).tobytes() for p in pieces])


def _encoded(batches, ranks: bytes, key: str):
    ids_of = _pieces(ranks)
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            starts = safe_starts(texts)
            ids, offsets = ids_of(texts.data, starts)
            ends = offsets[np.searchsorted(starts, texts.offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.rows()), binary_column(ids, ends * 4)], [key, "ids"]
            )


def _decoded(batches, ranks: bytes, key: str):
    encoding = byte_encoding(ranks, PATTERN)
    for batch in batches:
        # Few texts at a time: ids and decoded bytes exist only for these.
        for first in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(first, DECODED_ROWS)
            decoded = [encoding.decode_bytes(np.frombuffer(x.as_buffer(), np.uint32).tolist()) if x.is_valid else b"" for x in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(decoded, pa.binary())], [key, "ids", "decoded"])


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: the key, and ``ids`` as 32-bit little-endian binary."""
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    ranks: Broadcast = share_file(docs.sparkSession, rank_file)
    return rows.mapInArrow(lambda batches: _encoded(batches, ranks.value, key), rows.select(key, F.lit(b"").alias("ids")).schema)


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """Add ``decoded``: the bytes of the ids, which need not be valid UTF-8 for parts of a text."""
    rows = encoded.select(key, "ids")
    ranks = share_file(encoded.sparkSession, rank_file)
    return rows.mapInArrow(lambda batches: _decoded(batches, ranks.value, key), rows.withColumn("decoded", F.lit(b"")).schema)


def encode_and_decode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids: the key, ``ids`` and ``decoded``.

    Both steps share a Python process and its vocabulary.
    """
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    ranks = share_file(docs.sparkSession, rank_file)
    schema = rows.select(key, F.lit(b"").alias("ids"), F.lit(b"").alias("decoded")).schema
    return rows.mapInArrow(lambda batches: _decoded(_encoded(batches, ranks.value, key), ranks.value, key), schema)
