"""Benchmark items inside training documents.

The benchmark is the indexed side and every training passage is a query: an
inverted index of the items is small, while the corpus is not.  Documents are
cut into overlapping passages that can hold the longest item whole.  A passage
retrieves every item whose BM25 score reaches a share of the item's score
against itself.  An item's common words cannot reach it alone, so a block of
items is considered only where one of their deciding words occurs, and scored
only where the highest weights in the block add up to the threshold.  A
retrieved item counts as a leak if the passage holds most word shingles of its
question and of its answer.

Defined results: NULL and empty texts hold no item; items without words are
never found; an item shorter than a shingle must occur whole; an empty corpus
or benchmark gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .units import gather, mix, text_slices, words_of

#: The index goes to every task; a benchmark with more text is searched in several parts.
INDEX_TEXT_BYTES = 16 << 20
ITEMS_PER_BLOCK = 4
K1, B = 1.2, 0.75


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """An item's last line is its answer; an item of one line is all question."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+$", "")
    at = F.length(text) - F.length(F.substring_index(text, "\n", -1))
    return F.when(at > 0, F.substr(text, F.lit(1), at)).otherwise(text), F.when(at > 0, F.substr(text, at + 1)).otherwise(F.lit(""))


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of ``words`` words; of the whole text if it is shorter."""
    n = max(1, len(hashes) - words + 1) if len(hashes) else 0
    out = np.zeros(n, np.uint64)
    for i in range(min(words, len(hashes))):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n])
    return out


class Item(NamedTuple):
    """Distinct shingles of an item's parts, and the words in one shingle of each."""

    key: int
    question: np.ndarray
    question_words: int
    answer: np.ndarray
    answer_words: int


class Benchmark(NamedTuple):
    """What is known of all items together, however many indexes they fill:
    their number, the mean and the greatest number of words, and in how many
    items each word of one index occurs (words in ascending order)."""

    items: int
    mean_words: float
    longest: int
    words: np.ndarray
    spread: np.ndarray


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The words of each text, in order."""
    hashes = [np.zeros(0, np.uint64)] * len(texts)
    for part in text_slices(texts):
        found = words_of(part)
        bounds = np.searchsorted(found.text, np.arange(part.rows() + 1))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            hashes[part.first + i] = found.hashes[a:b]
    return hashes


class Index:
    """BM25 weights of the items' words, each divided by the item's threshold.

    An item is retrieved when the weights of the words it shares with a
    passage add up to 1.
    """

    def __init__(self, rows: list[tuple[int, str, str]], whole_benchmark: Benchmark, share: float, words: int):
        hashes = word_hashes(pa.array([t for _, question, answer in rows for t in (question, answer)], pa.string()))
        self.items = [
            Item(key, np.unique(shingles(q, words)), min(words, len(q)), np.unique(shingles(a, words)), min(words, len(a)))
            for (key, _, _), q, a in zip(rows, hashes[::2], hashes[1::2])
        ]
        whole = [np.concatenate([q, a]) for q, a in zip(hashes[::2], hashes[1::2])]
        lengths = np.array([len(w) for w in whole])
        self.longest = max(1, whole_benchmark.longest)
        counted = [np.unique(w, return_counts=True) for w in whole]
        terms = np.concatenate([t for t, _ in counted] or [np.zeros(0, np.uint64)])
        times = np.concatenate([c for _, c in counted] or [np.zeros(0)])
        items = np.repeat(np.arange(len(rows)), [len(t) for t, _ in counted])
        order = np.lexsort((items, terms))
        terms, times, items = terms[order], times[order], items[order]
        self.terms, first, spread = np.unique(terms, return_index=True, return_counts=True)
        everywhere = whole_benchmark.spread[np.searchsorted(whole_benchmark.words, self.terms)]
        rarity = np.log1p((whole_benchmark.items - everywhere + 0.5) / (everywhere + 0.5))
        damping = K1 * (1 - B + B * lengths / max(1, whole_benchmark.mean_words))
        weights = np.repeat(rarity, spread) * times * (K1 + 1) / (times + damping[items])
        weights /= share * np.maximum(np.bincount(items, weights, len(rows)), 1e-9)[items]
        self.postings, self.item, self.weight = np.append(first, len(terms)), items, weights
        number = np.repeat(np.arange(len(self.terms)), spread)
        # Highest weight of each word in each block of items.
        self.blocks = len(rows) // ITEMS_PER_BLOCK + 1
        pairs, place = np.unique(number * self.blocks + items // ITEMS_PER_BLOCK, return_inverse=True)
        highest = np.zeros(len(pairs))
        np.maximum.at(highest, place, weights)
        self.block_pairs, self.block_highest = pairs, highest
        # An item's deciding words: all its words but the commonest ones that stay below the threshold together.
        order = np.lexsort((-spread[number], items))
        totals = np.cumsum(weights[order])
        before = np.concatenate([[0], totals])[np.searchsorted(items[order], items[order])]
        deciding = pairs[np.unique(place[order[totals - before >= 1 - 1e-9]])]
        self.deciding_blocks = deciding % self.blocks
        self.deciding = np.searchsorted(deciding // self.blocks, np.arange(len(self.terms) + 1))
        self._filter = np.zeros(1 << 16, bool)
        self._filter[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that occur in items, and their numbers."""
        maybe = np.flatnonzero(self._filter[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
        right = self.terms[at] == hashes[maybe]
        return maybe[right], at[right]

    def bounds(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The most that each word adds to the score of an item of each block."""
        pairs = terms * self.blocks + blocks
        at = np.minimum(np.searchsorted(self.block_pairs, pairs), len(self.block_pairs) - 1)
        return np.where(self.block_pairs[at] == pairs, self.block_highest[at], 0)

    def retrieve(self, terms: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """All items of a block that a passage with these words reaches, and their scores."""
        near, _ = gather(np.arange(len(self.item)), self.postings, np.unique(terms))
        near = near[self.item[near] // ITEMS_PER_BLOCK == block]
        scores = np.bincount(self.item[near], self.weight[near])
        found = np.flatnonzero(scores >= 1 - 1e-9)
        return found, scores[found]


def find_leaks(
    docs: DataFrame, items: DataFrame, overlap: float = 0.8, share: float = 0.7, words: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document and item found in it: the key, ``item_id``,
    ``score`` (share of the item's own BM25 score), ``question_overlap`` and
    ``answer_overlap``.  ``items`` has ``item_id``, ``question``, ``answer``."""
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    schema = rows.select(
        key, *(F.lit(0).cast(t).alias(c) for c, t in (("item_id", "long"), ("score", "double"), ("question_overlap", "double"), ("answer_overlap", "double")))
    ).schema
    found = None
    for index in _indexes(items, share, words):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        one = rows.mapInArrow(lambda batches, sent=sent: _search(batches, sent.value, overlap, share, schema.names), schema)
        found = one if found is None else found.union(one)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, overlap: float = 0.8, share: float = 0.7, words: int = 5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds nothing, with all their columns.

    Each text is judged where it is read, so no row is moved or stored.
    """
    column = docs.columns.index(text)
    for index in _indexes(items, share, words):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        docs = docs.mapInArrow(lambda batches, sent=sent: _without_leaks(batches, sent.value, overlap, column), docs.schema)
    return docs


def _indexes(items: DataFrame, share: float, words: int) -> Iterator[Index]:
    """The items in as many indexes as their size asks for, which weigh words as a single one would."""
    items = items.select(F.col("item_id").cast("long"), F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    parts = max(1, math.ceil(size / INDEX_TEXT_BYTES))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)).cast("int"))
    counted = items.select("part", "question", "answer").mapInArrow(_count_words, "part int, n_words long, words array<long>")
    n, mean, longest = counted.agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
    spread = counted.select("part", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    for part in range(parts):
        # No more words than the part's own items hold.
        own = spread.where(F.array_contains("parts", part)).select("word", "n").toArrow()
        known = own.column("word").to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(known)
        whole = Benchmark(n, mean or 0, longest or 0, known[order], own.column("n").to_numpy()[order])
        yield Index([tuple(r) for r in items.where(F.col("part") == part).drop("part").collect()], whole, share, words)


def _count_words(batches):
    for batch in batches:
        hashes = [word_hashes(batch.column(i)) for i in (1, 2)]
        whole = [np.concatenate(parts) for parts in zip(*hashes)]
        found = [np.unique(w).view(np.int64) for w in whole]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(w) for w in whole], pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["part", "n_words", "words"]
        )


def _search(batches, index: Index, overlap: float, share: float, names: list[str]):
    for batch in batches:
        leaks: dict[tuple[int, int], tuple[float, float, float]] = {}
        for texts in text_slices(batch.column(1)) if len(index.terms) else ():
            for text, item, found in _leaks(texts, index, overlap):
                at = (texts.first + text, item)
                leaks[at] = max(leaks.get(at, found), found)
        rows = pa.array([row for row, _ in leaks], pa.int64())
        scores = [pa.array([(f[i] * share if i == 2 else f[i]) for f in leaks.values()], pa.float64()) for i in (2, 0, 1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), pa.array([index.items[i].key for _, i in leaks], pa.int64()), *scores], names
        )


def _without_leaks(batches, index: Index, overlap: float, column: int):
    for batch in batches:
        clean = np.ones(batch.num_rows, bool)
        for texts in text_slices(batch.column(column)) if len(index.terms) else ():
            for text, _, _ in _leaks(texts, index, overlap):
                clean[texts.first + text] = False
        yield batch.filter(pa.array(clean))


def _leaks(texts, index: Index, overlap: float):
    found = words_of(texts)
    first_word = np.searchsorted(found.text, np.arange(texts.rows() + 1))
    # Cells as long as the longest item; a passage is a cell and the next.
    cells = -(-np.diff(first_word) // index.longest)
    first_cell = np.concatenate([[0], np.cumsum(cells)])
    at, terms = index.look_up(found.hashes)
    cell = first_cell[found.text[at]] + (at - first_word[found.text[at]]) // index.longest
    held = np.sort(cell * len(index.terms) + terms)
    held = held[np.diff(held, prepend=-1) > 0]
    cell, terms = held // len(index.terms), held % len(index.terms)
    edges = np.searchsorted(cell, np.arange(first_cell[-1] + 1))
    more = np.ones(first_cell[-1], bool)
    more[first_cell[1:][cells > 0] - 1] = False
    # Passages and blocks that share a deciding word; a word is in its cell's passage and in the one before.
    blocks, ends = gather(index.deciding_blocks, index.deciding, terms)
    near = np.repeat(cell, np.diff(ends))
    behind = (near > 0) & more[near - 1] if len(near) else np.zeros(0, bool)
    pairs = np.unique(np.concatenate([near * index.blocks + blocks, (near[behind] - 1) * index.blocks + blocks[behind]]))
    near, blocks = pairs // index.blocks, pairs % index.blocks
    reach = np.zeros(len(pairs))
    for shift in (0, 1):
        on = np.flatnonzero(more[near]) if shift else np.arange(len(pairs))
        inside, ends = gather(terms, edges, near[on] + shift)
        pair = np.repeat(on, np.diff(ends))
        reach += np.bincount(pair, index.bounds(inside, blocks[pair]), len(pairs))
    alive = reach >= 1 - 1e-9
    for c, block in zip(near[alive].tolist(), blocks[alive].tolist()):
        items, scores = index.retrieve(terms[edges[c] : edges[c + 1 + more[c]]], block)
        if not len(items):
            continue
        text = int(np.searchsorted(first_cell, c, "right")) - 1
        start = first_word[text] + (c - first_cell[text]) * index.longest
        passage = found.hashes[start : min(start + 2 * index.longest, first_word[text + 1])]
        known: dict[int, np.ndarray] = {}

        def held_share(part: np.ndarray, size: int) -> float:
            """Share of an item's shingles that the passage holds; all of none."""
            if size and size not in known:
                known[size] = shingles(passage, size)
            return float(np.isin(part, known[size]).mean()) if size else 1.0

        for item, score in zip(items.tolist(), scores.tolist()):
            one = index.items[item]
            question, answer = held_share(one.question, one.question_words), held_share(one.answer, one.answer_words)
            if question >= overlap and answer >= overlap:
                yield text, item, (question, answer, score)
