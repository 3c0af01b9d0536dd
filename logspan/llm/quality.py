"""Document quality without hand-made labels.

Simple rules each vote on whether a document is junk, or abusive; none is
right alone.  The votes of all documents are counted by pattern, and
expectation-maximisation over those counts estimates how often each rule is
right, which turns a document's votes into a probability.  A linear model over
hashed words then learns these probabilities from a bounded sample and scores
every document, so words that go with junk or abuse count even where no rule
fires.

The insult lists are English.  Where some documents have been judged by people,
a second model learns abuse from them, in whatever language they are written.
Word stems count as words too, so one judged document teaches about all forms.

The models learn from and score passages of at most ``PASSAGE_WORDS`` words, so
a text's length does not add to its score.  All passages of a text take part in
its verdict: it is as much junk as its passages are on average, and abusive if
they are on average or if one of them stands out.  Among n clean passages the
worst looks bad by chance n times as often as a single one, so its odds are
divided by n.

Defined results: NULL and empty texts are junk; repeated rows are scored each;
other columns are ignored; an empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .units import LOWER, SPACE, Texts, Words, piece_hashes, text_slices, words_of

#: Words of a passage, at most; most documents are a single one.
PASSAGE_WORDS = 500
#: Documents that the linear model learns from, at most, and the passages that
#: one of them may add.  All other steps use every passage of every document.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PASSAGES = 2
#: Judged documents used, at most.
JUDGED_DOCUMENTS = 10_000

BUCKETS = 1 << 18
ABSTAIN = 2
#: Leading bytes that make up the stem of a longer word.
STEM_BYTES = 6
#: Deviations from chance from which a feature takes part in a model.
ASSOCIATION = 4.0

#: Common insults, in three groups that vote apart.
INSULTS = (
    ("idiot", "moron", "loser", "clown", "fool", "imbecile", "jerk"),
    ("worthless", "pathetic", "useless", "trash", "scum", "garbage"),
    ("stupid", "disgusting", "dumb", "ugly", "vile"),
)


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return np.sort(piece_hashes(LOWER[data], np.concatenate([[0], ends[:-1]]), ends))


_INSULTS = [_hash_words(group) for group in INSULTS]
_SYMBOL, _MARK, _UPPER, _LETTER = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#$%&*|<>=~^_{}[]\\+@")] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_UPPER[65:91] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True

#: Rules on shares: name, limit, and the least words for a vote.
RULES = (
    ("symbols", 0.03, 1),
    ("marks", 0.8, 10),
    ("separators", 0.1, 5),
    ("shouts", 0.15, 5),
    ("capitals", 0.5, 5),
    ("echoes", 0.08, 20),
    ("monotony", 0.7, 50),
    ("unbroken", 0.98, 60),
)


def _passages(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of consecutive passages that make up each text, their text and their place in it."""
    held = np.bincount(words.text, minlength=texts.rows())
    parts = np.maximum(-(-held // PASSAGE_WORDS), 1)
    of = np.repeat(np.arange(texts.rows()), parts)
    place = np.arange(len(of)) - (np.cumsum(parts) - parts)[of]
    first_word = (np.cumsum(held) - held)[of] + place * held[of] // parts[of]
    starts = texts.offsets[of]
    starts[place > 0] = words.starts[first_word[place > 0]]
    return np.append(starts, texts.offsets[-1]), of, place


def _stems(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Passage and bucket of each stem, with a second bucket for those that occur again."""
    long = words.ends - words.starts > STEM_BYTES
    starts = words.starts[long]
    hashes = piece_hashes(LOWER[data], starts, starts + STEM_BYTES)
    found, times = np.unique(words.text[long] * BUCKETS + (hashes >> np.uint64(46)).astype(np.int64), return_counts=True)
    again = found[times > 1]
    text = np.concatenate([found, again]) // BUCKETS
    return text, np.concatenate([found % BUCKETS, again % BUCKETS ^ (BUCKETS // 3)])


class Signals:
    """Shares that the rules judge, the votes, and the hashed words of each passage of a slice.

    ``of`` has the text of each passage and ``place`` its number in that text.
    """

    def __init__(self, texts: Texts):
        found, data = words_of(texts), texts.data
        offsets, self.of, self.place = _passages(texts, found)
        found, n = found._replace(text=np.searchsorted(offsets, found.starts, "right") - 1), len(self.of)
        self.n_words = np.bincount(found.text, minlength=n)
        words = np.maximum(self.n_words, 1)

        def count(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

        def count_words(mask: np.ndarray) -> np.ndarray:
            return np.bincount(found.text[mask], minlength=n)

        echo = np.zeros(len(found.hashes), bool)
        echo[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.text[1:] == found.text[:-1])
        bucket = (found.hashes >> np.uint64(46)).astype(np.int64)
        pairs = np.sort(found.text * BUCKETS + bucket)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        self.text, self.bucket = pairs // BUCKETS, pairs % BUCKETS
        self.stem_text, self.stem_bucket = _stems(data, found)
        visible = np.maximum(count(~SPACE[data]), 1)
        self.shares = np.stack(
            [
                count(_SYMBOL[data]) / visible,
                count(_MARK[data]) / words,
                count(data == ord("|")) / words,
                count(data == ord("!")) / words,
                count(_UPPER[data]) / np.maximum(count(_LETTER[data]), 1),
                count_words(echo) / words,
                1 - np.bincount(self.text, minlength=n) / words,
                1 - count(data == ord(".")) / words,
            ],
            axis=1,
        )
        limits, least = np.array([r[1] for r in RULES]), np.array([r[2] for r in RULES])
        self.junk = np.where(self.n_words[:, None] < least, ABSTAIN, self.shares > limits).astype(np.int64)
        self.abuse = np.stack([count_words(np.isin(found.hashes, group)) > 0 for group in _INSULTS], axis=1).astype(np.int64)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Passage and number of each feature: hashed words and stems, and each share by its level."""
        levels = np.searchsorted([0.01, 0.03, 0.1, 0.2, 0.4, 0.6, 0.8, 1.0, 2.0], self.shares)
        n, k = self.shares.shape
        shares = BUCKETS + np.arange(k) * 10 + levels
        size = BUCKETS + 10 * k + np.minimum(np.log2(self.n_words + 1).astype(np.int64), 19)
        text = np.concatenate([self.text, self.stem_text, np.repeat(np.arange(n), k), np.arange(n)])
        return text, np.concatenate([self.bucket, self.stem_bucket, shares.reshape(-1), size])


FEATURES = BUCKETS + 10 * len(RULES) + 20


def _code(votes: np.ndarray) -> np.ndarray:
    return votes @ (3 ** np.arange(votes.shape[1]))


def _votes(codes: np.ndarray, rules: int) -> np.ndarray:
    return codes[:, None] // 3 ** np.arange(rules) % 3


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that passages with each pattern of votes are bad.

    ``votes`` has a row for each pattern: 1 against the passage, 0 for it, 2
    for none.  Rules are taken to err independently.  Weak prior counts keep
    the two classes in their roles when a class is empty.
    """
    cast = votes != ABSTAIN
    bad = np.where((votes == 1).any(axis=1), 0.9, 0.01)
    for _ in range(rounds):
        rates = []
        for weight, prior in ((bad * counts, (1, 2)), ((1 - bad) * counts, (0.1, 10))):
            against = (weight[:, None] * (votes == 1)).sum(axis=0) + prior[0]
            rates.append(against / ((weight[:, None] * cast).sum(axis=0) + sum(prior)))
        share = ((bad * counts).sum() + 1) / (counts.sum() + 10)
        odds = np.log(share / (1 - share)) + (
            cast * np.where(votes == 1, np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1])))
        ).sum(axis=1)
        bad, before = 1 / (1 + np.exp(-np.clip(odds, -50, 50))), bad
        if np.abs(bad - before).max(initial=0) < 1e-6:
            break
    return bad


def _associated(text: np.ndarray, feature: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Features whose passages are bad more or less often than chance allows."""
    share = target.mean() if len(target) else 0.0
    held = np.bincount(feature, minlength=FEATURES)
    expected = held * share
    spread = expected * (1 - share) * np.maximum(1 - held / max(1, len(target)), 0)
    return np.abs(np.bincount(feature, target[text], FEATURES) - expected) > ASSOCIATION * np.sqrt(spread + 0.5)


def _fit(text: np.ndarray, feature: np.ndarray, target: np.ndarray, epochs: int = 20) -> np.ndarray:
    """Logistic regression by adaptive gradient steps over small batches; the last weight is the constant.

    Only features that go with the target take part: the many words that say
    nothing would drown the few that do.
    """
    told = _associated(text, feature, target)[feature]
    text, feature = text[told], feature[told]
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-3)
    bounds = np.searchsorted(text, np.arange(len(target) + 1))
    order = np.random.default_rng(7)
    for _ in range(epochs if len(target) else 0):
        for batch in np.array_split(order.permutation(len(target)), max(1, len(target) // 64)):
            at = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch]) if len(batch) else batch
            row = np.repeat(np.arange(len(batch)), bounds[batch + 1] - bounds[batch])
            margin = np.bincount(row, weights[feature[at]], len(batch)) + weights[-1]
            error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target[batch]
            used, place = np.unique(feature[at], return_inverse=True)
            slope = np.bincount(place, error[row], len(used)) / len(batch) + 1e-5 * weights[used]
            squares[used] += slope**2
            weights[used] -= 0.3 * slope / np.sqrt(squares[used])
            squares[-1] += error.mean() ** 2
            weights[-1] -= 0.3 * error.mean() / np.sqrt(squares[-1])
    return weights


def _count_patterns(rows: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                signals = Signals(texts)
                codes, counts = np.unique(np.stack([_code(signals.junk), _code(signals.abuse)]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes[0]), pa.array(codes[1]), pa.array(counts)], ["junk", "abuse", "n"])

    return rows.mapInArrow(run, "junk long, abuse long, n long").groupBy("junk", "abuse").agg(F.sum("n").alias("n"))


def _sample(rows: DataFrame, share: float) -> DataFrame:
    """Votes and features of passages of a random part of the documents, and of all judged ones."""

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                signals = Signals(texts)
                at, feature = signals.features()
                order = np.argsort(at, kind="stable")
                parts = np.split(feature[order], np.searchsorted(at[order], np.arange(1, len(signals.of))))
                # Passages at even distances stand for a long text.
                chosen = np.flatnonzero(signals.place % -(-np.bincount(signals.of) // SAMPLE_PASSAGES)[signals.of] == 0)
                judged, drawn = (batch.column(i).take(pa.array(texts.first + signals.of[chosen])) for i in (2, 3))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_code(signals.junk[chosen])), pa.array(_code(signals.abuse[chosen])),
                        pa.array([parts[i].astype(np.int32).tobytes() for i in chosen], pa.binary()), judged, drawn,
                    ],
                    ["junk", "abuse", "features", "judged", "drawn"],
                )

    drawn = F.shiftrightunsigned(F.xxhash64("key", F.lit(7)), 11) < int(share * (1 << 53))
    chosen = rows.select("key", "text", "judged", drawn.alias("drawn")).where(F.col("drawn") | F.col("judged").isNotNull())
    found = chosen.mapInArrow(run, "junk long, abuse long, features binary, judged double, drawn boolean")
    return found.limit((SAMPLE_DOCUMENTS + JUDGED_DOCUMENTS) * SAMPLE_PASSAGES)


def _with_judgements(docs: DataFrame, judged: DataFrame | None, key: str, text: str) -> DataFrame:
    """``key``, ``text`` and ``judged``: 1 for abuse, 0 for none, NULL for most."""
    if judged is None:
        return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(None).cast("double").alias("judged"))
    used = judged.where("doc_id IS NOT NULL AND abusive IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(JUDGED_DOCUMENTS)
    used = used.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("abusive").cast("double")).alias("judged"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col("doc_id").alias("id"))
    return rows.join(F.broadcast(used), "id", "left").select("key", "text", "judged")


def quality_model(docs: DataFrame, judged: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights against junk, against abuse and, if given judgements, against what was judged abuse, as rows."""
    rows = _with_judgements(docs, judged, key, text)
    # At most one row for each combination of votes, however large the corpus.
    patterns = np.array([tuple(r) for r in _count_patterns(rows.select("key", "text")).collect()], np.int64).reshape(-1, 3)
    sample = _sample(rows, min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))).toArrow()
    features = [np.frombuffer(x.as_buffer(), np.int32) for x in sample.column("features")]

    def fit(chosen: np.ndarray, target: np.ndarray) -> np.ndarray:
        own = [features[i] for i in np.flatnonzero(chosen)]
        text_of = np.repeat(np.arange(len(own)), [len(f) for f in own])
        return _fit(text_of, np.concatenate(own or [np.zeros(0, np.int32)]), target[chosen])

    drawn, weights = sample.column("drawn").to_numpy().astype(bool), []
    for column, name, rules in ((0, "junk", len(RULES)), (1, "abuse", len(INSULTS))):
        codes, place = np.unique(patterns[:, column], return_inverse=True)
        bad = label_model(_votes(codes, rules), np.bincount(place, patterns[:, 2], len(codes)))
        weights.append(fit(drawn, bad[np.searchsorted(codes, sample.column(name).to_numpy())] if len(codes) else np.zeros(0)))
    told = np.array(sample.column("judged").to_pylist(), float)
    if not np.isnan(told).all():
        weights.append(fit(~np.isnan(told), told))
    return np.stack(weights)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _verdicts(of: np.ndarray, margins: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Probability of junk and of abuse of each text, from the log odds of all its passages."""
    junk, *abuse = margins
    n = np.bincount(of)
    worst = [np.maximum(np.bincount(of, m) / n, np.maximum.reduceat(m, np.cumsum(n) - n) - np.log(n)) for m in abuse]
    return np.bincount(of, _probability(junk)) / n, _probability(np.max(worst, axis=0))


def score_quality(docs: DataFrame, judged: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document: the key, ``junk`` and ``abuse`` (probabilities) and
    ``kept``, true where both are below one half.

    ``judged`` has ``doc_id`` and ``abusive`` (1 or 0) of documents that people
    have judged; those without a judgement may be missing or NULL.
    """
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(quality_model(docs, judged, key, text).astype(np.float32))

    def run(batches):
        weights = model.value
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                signals = Signals(texts)
                at, feature = signals.features()
                junk, abuse = _verdicts(signals.of, [np.bincount(at, w[feature], len(signals.of)) + w[-1] for w in weights])
                kept = (junk < 0.5) & (abuse < 0.5) & (np.bincount(signals.of, signals.n_words) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.rows()), pa.array(junk), pa.array(abuse), pa.array(kept)],
                    [key, "junk", "abuse", "kept"],
                )

    schema = rows.select(key, F.lit(0.0).alias("junk"), F.lit(0.0).alias("abuse"), F.lit(True).alias("kept")).schema
    return rows.mapInArrow(run, schema)
