"""Hard negatives: rows of another label that lie almost as near as the right ones.

For each anchor the nearest rows of its own label are its positives.  Each
positive opens a window of scores below its own, in which the nearest rows of
other labels are its hard negatives.

All rows are scored against all anchors, in blocks of bounded size that meet as
matrices.  The first pass finds the positives.  In the second pass every block
knows the windows and hands on only rows that may be among the first of one.
These are keyed by anchor, falling score and id, and sorted by the shuffle; a
task then reads each anchor's rows in order, opens a window at every positive
and closes it when it is full, holding nothing but the open windows.

Scores are exact: components become integers (by default 1/256 is the unit),
so ties are real ties and go to the smaller id.

Defined results: rows with a NULL id, label or vector, or with a component that
is NULL or not finite, take no part; of rows that share an id only the one with
the smallest label and vector does; missing components count as zero; anchors
without a positive or without a negative give no rows; other columns are
ignored; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspan.session import materialize

#: Rows and anchors that meet in one task, and anchors scored at once.
BLOCK_ROWS, BLOCK_ANCHORS, CHUNK = 16_384, 4_096, 128
#: Sums below this are exact in floating point.
_EXACT = 2**53
#: Lower than any score, and so is its negative higher.
_NONE = -np.iinfo(np.int64).max

_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The first ``negatives`` rows in the window of each of an anchor's first
    ``positives`` positives: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is a condition on the columns of ``vectors``.  A window spans
    ``low`` to ``high`` percent of the positive's score.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(finite)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).alias("label"), whole.alias("vector"), anchors.alias("anchor")).alias("row"))
    rows = materialize(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    # Labels as numbers that tasks can compare whatever their type.
    rows = rows.withColumn("label", F.xxhash64("label"))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = n_rows // BLOCK_ROWS + 1, n_anchors // BLOCK_ANCHORS + 1

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    # A block of rows meets every block of anchors once.
    sides = rows.select("id", "label", "vector", own(row_blocks).alias("r"), each(anchor_blocks).alias("a")).groupBy("r", "a")
    # Columns of its own let the anchors meet the table that they come from.
    asking = rows.where("anchor").toDF(*rows.columns).select("id", "label", "vector", own(anchor_blocks).alias("a"), each(row_blocks).alias("r"))

    near = sides.cogroup(asking.groupBy("r", "a")).applyInArrow(
        lambda block, some: _nearest_of_label(block, some, positives), "anchor long, id long, score long"
    )
    first = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    near = materialize(near.withColumn("place", first).where(F.col("place") <= positives), "positives")

    windows = near.groupBy("anchor").agg(F.collect_list("score").alias("windows")).withColumnRenamed("anchor", "id")
    far = sides.cogroup(asking.join(windows, "id").groupBy("r", "a")).applyInArrow(
        lambda block, some: _first_in_windows(block, some, negatives, low, high), "anchor long, id long, score long"
    )
    # Equal scores: positives first, so that their windows are open.
    pairs = near.select("anchor", "score", F.lit(0).alias("kind"), "id").union(far.select("anchor", "score", F.lit(1), "id"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_anchors // BLOCK_ANCHORS + 1)
    ordered = pairs.rdd.map(lambda p: ((p[0], -p[1], p[2], p[3]), None)).repartitionAndSortWithinPartitions(
        parts, lambda k: _spread(k[0])
    )
    return spark.createDataFrame(ordered.mapPartitions(lambda found: _open_windows(found, negatives, low, high)), _RESULT)


def _spread(anchor: int) -> int:
    """A number whose remainders are even although anchors may be multiples of one number."""
    return (anchor * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> 33


def _matrix(side: pa.Table) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lists = side.column("vector").combine_chunks()
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def _scores(block: pa.Table, anchors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of a few anchors at a time, and their scores against all rows of the block."""
    rows, asking = _matrix(block), _matrix(anchors)
    width = min(rows.shape[1], asking.shape[1])
    rows, asking = rows[:, :width], asking[:, :width]
    if width * float(np.abs(rows).max(initial=0)) * float(np.abs(asking).max(initial=0)) < _EXACT:
        rows, asking = rows.astype(np.float64), asking.astype(np.float64)
    for at in range(0, len(asking), CHUNK):
        part = np.arange(at, min(at + CHUNK, len(asking)))
        yield part, (asking[part] @ rows.T).astype(np.int64)


def _pairs(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (list(zip(*found)) or [(), (), ()])]
    return pa.table(dict(zip(("anchor", "id", "score"), columns)))


def _nearest_of_label(block: pa.Table, anchors: pa.Table, count: int) -> pa.Table:
    """The first other rows of each anchor's label within a block."""
    found = []
    labels, asked = block.column("label").to_numpy(), anchors.column("label").to_numpy()
    for label in np.intersect1d(labels, asked):
        rows = block.filter(pa.array(labels == label)).sort_by("id")
        some = anchors.filter(pa.array(asked == label))
        ids, own = rows.column("id").to_numpy(), some.column("id").to_numpy()
        for part, scores in _scores(rows, some):
            scores[own[part][:, None] == ids] = _NONE
            # Stable, so equal scores stay in the order of ids.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count] if len(ids) > count else np.tile(np.arange(len(ids)), (len(part), 1))
            held = np.take_along_axis(scores, best, 1)
            real = held != _NONE
            found.append((np.repeat(own[part], real.sum(1)), ids[best][real], held[real]))
    return _pairs(found)


def _first_in_windows(block: pa.Table, anchors: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """The first rows of other labels within a block for every window of each anchor."""
    if not anchors.num_rows or not block.num_rows:
        return _pairs([])
    block = block.sort_by("id")
    ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
    own, asked, windows = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), anchors.column("windows").to_pylist()
    found = []
    for part, scores in _scores(block, anchors):
        scores[asked[part][:, None] == labels] = _NONE
        order = np.argsort(-scores, axis=1, kind="stable")
        falling = -np.take_along_axis(scores, order, 1)
        for i, at in enumerate(part.tolist()):
            tops = np.array(windows[at])
            # Whole numbers s with low * top <= 100 * s <= high * top.
            start = np.searchsorted(falling[i], -(high * tops // 100), "left")
            end = np.searchsorted(falling[i], low * -tops // 100, "right")
            taken = np.unique(np.concatenate([np.arange(a, min(b, a + count)) for a, b in zip(start, end)]))
            taken = taken.astype(np.int64)
            found.append((np.full(len(taken), own[at]), ids[order[i, taken]], -falling[i, taken]))
    return _pairs(found)


def _open_windows(pairs: Iterator, count: int, low: int, high: int) -> Iterator[tuple]:
    """Read each anchor's rows by falling score and give every window its first rows."""
    anchor, windows = None, []
    for (of, score, negative, row), _ in pairs:
        score = -score
        if of != anchor:
            anchor, windows = of, []
        if not negative:
            windows.append([row, score, 0])
            continue
        windows = [w for w in windows if w[2] < count and low * w[1] <= 100 * score]
        for window in windows:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], score
