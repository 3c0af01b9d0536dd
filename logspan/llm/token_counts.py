"""Token counts of whole texts under a SentencePiece BPE vocabulary.

The merges run on numpy arrays instead of one text at a time: the distinct
pieces of a slice are held as ragged arrays of symbols (grouped by length),
every round merges the best pair of each piece at once, and the symbols that
survive are counted.  Texts are cut beforehand between characters that no
vocabulary entry joins, where a merge can never cross.

Defined results: NULL and empty texts have 0 tokens; characters outside the
vocabulary count one token for each UTF-8 byte; repeated rows are counted
each; other columns are ignored.
"""

from __future__ import annotations

import functools
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .units import PieceIds, Texts, starts_of, text_slices
from .vocab import share_file

_MARK = "▁"
_NEVER = np.iinfo(np.int32).max
#: Longer pieces merge through a heap, whose cost does not grow with the square.
LONG_PIECE = 64


class PieceMerger:
    """The merge rules of a model file as sorted arrays."""

    def __init__(self, model: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        entries = {
            model.id_to_piece(i).replace(_MARK, " "): model.get_score(i)
            for i in range(size)
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
        }
        letters = sorted({c for entry in entries for c in entry} - entries.keys())
        self.symbols = {s: i for i, s in enumerate([*entries, *letters])}
        self.weights = np.array([1] * len(entries) + [len(c.encode()) for c in letters], np.int64)
        # Equal scores share a rank: then the leftmost pair merges first.
        ranks = {score: i for i, score in enumerate(sorted(set(entries.values()), reverse=True))}
        n = self.base = len(self.symbols) + 5
        rules = sorted(
            (self.symbols[entry[:k]] * n + self.symbols[entry[k:]], ranks[score], self.symbols[entry])
            for entry, score in entries.items()
            for k in range(1, len(entry))
            if entry[:k] in self.symbols and entry[k:] in self.symbols
        )
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*rules))
        self.ranks = np.append(self.ranks, _NEVER)
        # Characters outside the vocabulary: one symbol for each byte length.
        self.weights = np.concatenate([self.weights, [0, 1, 2, 3, 4]])
        joined = np.zeros((256, 256), bool)
        for entry in entries:
            raw = entry.encode()
            joined[list(raw[:-1]), list(raw[1:])] = True
        joined[:, 0x80:0xC0] = True  # never inside a character
        self._apart = ~joined.reshape(-1)

    def starts(self, texts: Texts) -> np.ndarray:
        cut = np.zeros(len(texts.data), bool)
        if len(cut) > 1:
            cut[1:] = self._apart[texts.data[:-1].astype(np.int32) * 256 + texts.data[1:]]
        return starts_of(texts, cut)

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the rule that joins each pair, or that of no rule."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def counts(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        out, outside = np.zeros(len(pieces), np.int64), self.base - 5
        look = self.symbols.get
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            flat = [s if (s := look(c)) is not None else outside + len(c.encode()) for r in rows for c in pieces[r]]
            held = np.array(flat, np.int64).reshape(len(rows), length)
            if length > LONG_PIECE:
                out[rows] = [self._merge_long(row.tolist()) for row in held]
            else:
                self._merge(held, rows, out)
        return out

    def _merge(self, held: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
        rules = self._rule(held[:, :-1], held[:, 1:])
        while len(held):
            n, width = held.shape
            if width == 1:
                out[rows] = self.weights[held[:, 0]]
                return
            ranks = self.ranks[rules]
            best = ranks.argmin(axis=1)
            going = ranks[np.arange(n), best] < _NEVER
            if not going.all():
                out[rows[~going]] = self.weights[held[~going]].sum(axis=1)
                held, rules, rows, best = held[going], rules[going], rows[going], best[going]
                n = len(held)
            every = np.arange(n)
            held[every, best] = self.merged[rules[every, best]]
            keep = np.ones((n, width), bool)
            keep[every, best + 1] = False
            held = held[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[every, best] = False
            rules = rules[keep].reshape(n, width - 2)
            for pair in (best - 1, best):
                r = np.flatnonzero((pair >= 0) & (pair < width - 2))
                rules[r, pair[r]] = self._rule(held[r, pair[r]], held[r, pair[r] + 1])

    @functools.cached_property
    def _pairs(self) -> dict[int, tuple[int, int]]:
        return {k: (r, m) for k, r, m in zip(self.keys.tolist(), self.ranks.tolist(), self.merged.tolist())}

    def _merge_long(self, symbols: list[int]) -> int:
        """The same rule for one long piece: best rank first, then leftmost."""
        n, pairs, base = len(symbols), self._pairs, self.base
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(pairs[k][0], i, k) for i in range(n - 1) if (k := symbols[i] * base + symbols[i + 1]) in pairs]
        heapq.heapify(heap)
        while heap:
            _, i, key = heapq.heappop(heap)
            j = after[i] if symbols[i] >= 0 else n
            if j >= n or symbols[i] * base + symbols[j] != key:
                continue
            symbols[i], symbols[j], after[i] = pairs[key][1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (k := symbols[a] * base + symbols[b]) in pairs:
                    heapq.heappush(heap, (pairs[k][0], a, k))
        return int(sum(self.weights[s] for s in symbols if s >= 0))


@functools.lru_cache(maxsize=1)
def _merger(model: bytes) -> tuple[PieceMerger, PieceIds]:
    """Kept between the tasks of a worker, so that frequent pieces stay known."""
    merger = PieceMerger(model)
    # A piece's "ids" are here a single number, its count of tokens.
    return merger, PieceIds(lambda pieces: [c.tobytes() for c in merger.counts([p.decode() for p in pieces]).astype(np.uint32)])


def _with_prefix(texts: Texts) -> Texts:
    """Put the space before each text that the library adds; its word mark is a space too."""
    marked = _MARK.encode()
    raw, ends = texts.data.tobytes(), texts.offsets.tolist()
    parts = [b" " + raw[a:b].replace(marked, b" ") if b > a else b"" for a, b in zip(ends, ends[1:])]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return Texts(texts.first, np.frombuffer(b"".join(parts), np.uint8), offsets)


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_bytes`` and ``n_tokens`` of every whole text."""
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    model = share_file(docs.sparkSession, model_file)

    def run(batches):
        merger, counts_of = _merger(model.value)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                marked = _with_prefix(texts)
                starts = merger.starts(marked)
                counts, _ = counts_of(marked.data, starts)
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                tokens = np.diff(sums[np.searchsorted(starts, marked.offsets)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.rows()), pa.array(np.diff(texts.offsets)), pa.array(tokens)],
                    [key, "n_bytes", "n_tokens"],
                )

    return rows.mapInArrow(run, rows.select(key, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema)
