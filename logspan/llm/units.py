"""Vectorised access to text columns inside Arrow tasks.

Tokenizers, word statistics and hashes all need the same three steps: walk a
text column in slices of bounded size, cut each slice at positions where no
token can cross, and give every piece a 64-bit hash so that equal pieces are
handled once.  The steps work on the UTF-8 bytes as numpy arrays, so the cost
per word stays far below that of a Python string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 4 << 20
#: Memory that a remembered piece takes besides its bytes and ids.
ENTRY_BYTES = 170
#: Bytes covered by one table of powers; longer pieces are hashed one by one.
SPAN = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
ASCII = np.arange(256) < 128


def _digest_table(seed: bytes) -> np.ndarray:
    return np.array(
        [int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=8, key=seed).digest(), "little") | 1 for b in range(256)],
        np.uint64,
    )


_BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = _digest_table(b"pieces")
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if n not in _powers:
        up, down = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers[n] = np.cumprod(up), np.cumprod(down)
    return _powers[n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Texts(NamedTuple):
    """Consecutive rows of a batch: their first row, bytes and offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (NULL as empty) in slices of about ``limit`` bytes."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def starts_of(texts: Texts, cut: np.ndarray) -> np.ndarray:
    """Start positions of the pieces: where ``cut`` holds and where a text begins."""
    cut = cut.copy()
    inside = texts.offsets[:-1]
    cut[inside[inside < len(cut)]] = True
    return np.flatnonzero(cut)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece ``data[start:end]``; pieces are in order."""
    up, down = powers(SPAN)
    out, i, n = np.empty(len(starts), np.uint64), 0, len(starts)
    while i < n:
        base = starts[i]
        j = int(np.searchsorted(ends, base + SPAN, "right"))
        if j <= i:
            digest = hashlib.blake2b(data[base : ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        part = data[base : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        i = j
    return out


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the number of its class, and an example of each class."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    classes = np.empty(len(ranked), np.int64)
    classes[order] = np.cumsum(fresh) - 1
    return classes, order[fresh]


def alike(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, examples: np.ndarray) -> bool:
    """Whether each piece has the same bytes as the piece whose number ``examples`` gives."""
    lengths, i, n = ends - starts, 0, len(starts)
    if not np.array_equal(lengths, lengths[examples]):
        return False
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, "right")))
        first, last, twin = starts[i], ends[j - 1], starts[examples[i:j]]
        if j == i + 1:
            other = data[twin[0] : twin[0] + lengths[i]]
        else:
            other = data[np.arange(first, last) + np.repeat(twin - starts[i:j], lengths[i:j])]
        if not np.array_equal(data[first:last], other):
            return False
        i = j
    return True


def gather(flat: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``flat[offsets[k]:offsets[k+1]]`` for k in ``which``.

    Returns the values and the offsets of the runs in the result.
    """
    lengths = np.diff(offsets)[which]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(offsets[:-1][which] - (ends - lengths), lengths) + np.arange(total)
    return flat[source], np.concatenate([[0], ends]).astype(np.int64)


def binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over a byte array; offsets count bytes."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))]
    )


class PieceIds:
    """Token ids of pieces, encoded once for each distinct piece.

    ``encode`` turns new pieces (UTF-8 bytes) into little-endian unsigned
    32-bit id strings.  Pieces used since the memory last held ``limit`` bytes
    stay known; older ones are forgotten, which bounds the memory.
    """

    def __init__(self, encode, limit: int = 64 << 20):
        self._encode, self._limit, self._bytes = encode, limit, 0
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and for each piece where its ids begin."""
        ends = np.append(starts[1:], len(data))
        classes, examples = distinct(piece_hashes(data, starts, ends))
        raw = data.tobytes()
        if alike(data, starts, ends, examples[classes]):
            pieces = [raw[a:b] for a, b in zip(starts[examples].tolist(), ends[examples].tolist())]
        else:
            # Different pieces share a hash; tell them apart by their bytes.
            numbers: dict[bytes, int] = {}
            classes = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(starts.tolist(), ends.tolist())])
            pieces = list(numbers)
        if self._bytes > self._limit:
            self._known, self._older, self._bytes = {}, self._known, 0
        known, older = self._known, self._older
        fresh = [p for p in pieces if p not in known]
        known.update((p, older[p]) for p in fresh if p in older)
        if new := [p for p in fresh if p not in older]:
            known.update(zip(new, self._encode(new)))
        self._bytes += sum(map(len, fresh)) + sum(map(len, map(known.__getitem__, fresh))) + ENTRY_BYTES * len(fresh)
        ids = [known[p] for p in pieces]
        offsets = np.concatenate([[0], np.cumsum([len(x) >> 2 for x in ids])]).astype(np.int64)
        return gather(np.frombuffer(b"".join(ids), np.uint32), offsets, classes)


#: Bytes of words: ASCII letters and digits, and all parts of other characters.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a slice: bounds, lower-case hashes and the text each is in."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray


def words_of(texts: Texts) -> Words:
    """Runs of letters and digits; capitals and punctuation make no difference."""
    data = texts.data
    inside = WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, piece_hashes(LOWER[data], starts, ends), np.searchsorted(texts.offsets, starts, "right") - 1)
