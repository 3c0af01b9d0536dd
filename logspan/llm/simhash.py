"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so documents that share most shingles differ in
few bits.  To find all pairs within a few bits without comparing all pairs,
the fingerprint is cut into just so few segments that one of them differs by
one bit at most.  Leaving out one bit of a segment in turn gives its variants;
two segments that differ by at most that bit have an equal variant.  Equal
variants meet in a shuffle, and the whole fingerprints are compared there.

Only distinct fingerprints take part, so copies cost nothing, and fingerprints
that meet send on a spanning tree of their links, not all pairs.

Templates and boilerplate can give very many fingerprints one segment.  Around
such a crowded value the remaining bits are cut and varied in the same way, so
what meets in one place is bounded by the bits that are left, not by the size
of the corpus.

Defined results: NULL counts as empty; texts without words have fingerprint
zero and are linked like any other; of a group the row with the smallest key
stays (a NULL key comes last, among repeated rows the first one read stays).
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.session import materialize

from .components import components
from .rows import number_rows

SEED = 42
_SPACE = re.compile(rb"[ \t-\r]")
_PART = 1 << 20
#: Beyond this size a set of equal variants is searched by flipping bits,
#: whose cost grows with the set and not with its square.
FLIP_FROM = 12_000
#: A segment value that so many fingerprints share is split by the other bits.
#: Of these values the most frequent ``CROWDED`` are split, so that their list
#: stays small; any other one holds less than a share of 1 / ``CROWDED``.
SPLIT_FROM = 100_000
CROWDED = 2000


def shingle_hashes(text: bytes, words: int):
    """XXH64 of every shingle, in arrays of bounded size."""
    from xxhash import xxh64_intdigest

    text, at, held, seen = text.lower(), 0, [], False
    while at < len(text):
        stop = _SPACE.search(text, at + _PART)
        end = stop.end() if stop else len(text)
        held += text[at:end].split()
        at = end
        if len(held) >= words:
            shingles = map(b" ".join, zip(*(held[i:] for i in range(words))))
            yield np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64, len(held) - words + 1)
            held, seen = held[len(held) - words + 1 :], True
    if held and not seen:
        yield np.array([xxh64_intdigest(b" ".join(held), SEED)], np.uint64)


def fingerprint(text: bytes, words: int) -> int:
    counts, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words):
        total += len(hashes)
        for part in np.split(hashes, range(1 << 14, len(hashes), 1 << 14)):
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row``, ``key`` and ``fingerprint`` (as a signed long) of every document."""
    rows = number_rows(docs).select("row", F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", words) for x in batch.column(2).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["row", "key", "fingerprint"])

    return rows.mapInArrow(run, rows.select("row", "key", F.lit(0).cast("long").alias("fingerprint")).schema)


def _segments(distance: int, bits: int = 64) -> list[tuple[int, int]]:
    """First bit and width of the fewest segments of which one differs by one bit at most."""
    n = distance // 2 + 1
    edges = [bits * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(found: np.ndarray, first: int, width: int) -> np.ndarray:
    return (found >> np.uint64(first)) & np.uint64((1 << width) - 1)


def variants(found: np.ndarray, distance: int, bits: int = 64) -> np.ndarray:
    """For each fingerprint (rows) its segments without one bit (columns, one for each bit), with the place of that bit on top."""
    columns = []
    for first, width in _segments(distance, bits):
        segment = _segment(found, first, width)
        columns += [segment & np.uint64(~(1 << bit) & (1 << 32) - 1) | np.uint64(first + bit << 32) for bit in range(width)]
    return np.stack(columns, axis=1)


def meeting_keys(found: np.ndarray, distance: int, crowded: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints meet, and the fingerprint of each key.

    Any two within ``distance`` bits share a key.  ``crowded`` has the sorted
    crowded values of the segment that begins at a bit.  All fingerprints whose
    segment is such a value or one bit away from it meet around that value,
    under the variants of their other bits.
    """
    keys = variants(found, distance)
    open_keys, parts = np.ones(keys.shape, bool), []
    for first, width in _segments(distance):
        if first not in crowded:
            continue
        flips = np.array([0] + [1 << bit for bit in range(width)], np.uint64)
        near = _segment(found, first, width)[:, None] ^ flips
        around = np.isin(near, crowded[first])
        # A variant stands for two values; it is left out if either is crowded.
        open_keys[:, first : first + width] = ~(around[:, 1:] | around[:, :1])
        row, flip = np.nonzero(around)
        low = np.uint64((1 << first) - 1)
        others = found[row] & low | (found[row] >> np.uint64(width)) & ~low if first + width < 64 else found[row] & low
        fine = variants(others, distance, 64 - width)
        # From the top: a mark, the segment, its crowded value, the place of the missing bit, the other bits' piece.
        fine = (fine >> np.uint64(32)) << np.uint64(16) | fine & np.uint64(0xFFFF)
        centre = np.uint64(1 << 62 | first << 54) | near[row, flip] << np.uint64(22)
        parts.append(((centre[:, None] | fine).reshape(-1), np.repeat(found[row], fine.shape[1])))
    parts.append((keys[open_keys], found[np.nonzero(open_keys)[0]]))
    return np.concatenate([k for k, _ in parts]), np.concatenate([f for _, f in parts])


def _crowded(distinct: DataFrame, distance: int) -> dict[int, np.ndarray]:
    """The most frequent segment values that at least ``SPLIT_FROM`` fingerprints share, by first bit."""
    cut = [
        F.struct(F.lit(first).alias("first"), F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for first, width in _segments(distance)
    ]
    counts = distinct.select(F.explode(F.array(*cut)).alias("segment")).groupBy("segment").count().where(F.col("count") >= SPLIT_FROM)
    found: dict[int, list[int]] = {}
    for row in counts.orderBy(F.desc("count"), "segment").limit(CROWDED).collect():
        found.setdefault(row["segment"]["first"], []).append(row["segment"]["value"])
    return {first: np.sort(np.array(values, np.uint64)) for first, values in found.items()}


def trees(found: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect those of a few fingerprints which differ by few bits, directly or through others."""
    links, left = [], found
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= distance
            if near.any():
                links.append((np.full(int(near.sum()), root), left[near]))
                queue += list(left[near])
                left = left[~near]
    return links


def flipped_trees(found: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The same for many fingerprints: looks each one up with every few bits flipped."""
    found = np.sort(found)
    free = int(np.bitwise_or.reduce(found ^ found[0]))
    bits = [1 << i for i in range(64) if free >> i & 1]
    parent = np.arange(len(found))
    for n in range(1, distance + 1):
        for flipped in itertools.combinations(bits, n):
            other = found ^ np.uint64(sum(flipped))
            at = np.minimum(np.searchsorted(found, other), len(found) - 1)
            a = np.flatnonzero((found[at] == other) & (at < np.arange(len(found))))
            b = at[a]
            while len(a):
                a, b = parent[a], parent[b]
                apart = a != b
                a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
                np.minimum.at(parent, a, b)
                while (parent[parent] != parent).any():
                    parent = parent[parent]
    moved = np.flatnonzero(parent != np.arange(len(found)))
    return [(found[parent[moved]], found[moved])]


def _links(distinct: DataFrame, distance: int) -> DataFrame:
    crowded = _crowded(distinct, distance)

    def spread(batches):
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for part in np.split(found, range(2000, len(found), 2000)):
                keys, whose = meeting_keys(part, distance, crowded)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(whose.view(np.int64))], ["variant", "fingerprint"])

    def meet(batches):
        rest_v, rest_f = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                keys, found, end = rest_v, rest_f, len(rest_v)
            else:
                keys = np.concatenate([rest_v, batch.column(0).to_numpy()])
                found = np.concatenate([rest_f, batch.column(1).to_numpy().view(np.uint64)])
                end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            # The last variant may go on in the next batch.
            rest_v, rest_f, keys, found = keys[end:], found[end:], keys[:end], found[:end]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            sizes = np.diff(np.append(starts, len(keys)))
            pairs = starts[sizes == 2]
            close = pairs[np.bitwise_count(found[pairs] ^ found[pairs + 1]) <= distance]
            links = [(found[close], found[close + 1])]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links += (trees if size < FLIP_FROM else flipped_trees)(found[start : start + size], distance)
            a, b = (np.concatenate([link[i] for link in links]).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    met = distinct.mapInArrow(spread, "variant long, fingerprint long").repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every row: ``row``, the key, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest key reachable over links of at most ``distance``
    bits, 2 to 7) and ``kept``, true for one row of each group."""
    if not 2 <= distance <= 7:
        raise ValueError("distance must be 2 to 7")
    found = materialize(fingerprints(docs, words, key, text), "fingerprints")
    first = F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first")
    distinct = materialize(found.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = components(_links(distinct.select("fingerprint"), distance))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first").alias("first"))
    placed = placed.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return found.join(placed, "fingerprint").select(
        "row",
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.key").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )
