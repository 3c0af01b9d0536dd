"""A Merkle tree over a table: one root vouches for every row.

Rows are leaves, grouped into one tree for each value of a column (a language,
say); the roots of these trees are the leaves of a last tree, whose root stands
for the whole table.  A node is the digest of up to eight consecutive nodes.

Every row gets its proof: the digests beside its way to the root.  A proof
alone would look up dozens of nodes, most of them the same as its neighbours'.
So rows are proved in blocks of consecutive leaves.  A block works out which
nodes its leaves need and cannot derive from each other, fetches each of these
once, derives the nodes between, and cuts every leaf's proof out of the result.

Defined results: a NULL field differs from an empty one; a NULL group comes
first; leaves are ordered by key, then by digest, so rows that are repeated may
swap places without changing a result; other columns pass through; an empty
table has no root and gives an empty table.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspan.session import materialize

#: Nodes below one node.
FAN = 8

_STEP = "struct<before: string, after: string>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text; ``-`` if NULL."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(framed(f) for f in fields)), 256)


def prove(rows: DataFrame, group: str = "lang", key: str = "doc_id", leaf: str = "leaf", block_levels: int = 4) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row.

    ``path`` leads from the leaf to the root: for every level the digests
    ``before`` and ``after`` the row's own node, as text.  A block has
    8 ** ``block_levels`` leaves and is held by one task.
    """
    # Groups by name; NULL sorts before all names.
    named = rows.withColumn("_tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    proofs, subroots = _prove_trees(named, [key, leaf], leaf, block_levels)
    tops, roots = _prove_trees(subroots.select("_tree", F.col("_node").alias("_subroot")), ["_name"], "_subroot", block_levels, one_tree=True)
    tops = tops.select(F.col("_name").alias("_tree"), F.col("_subroot").alias("subroot"), F.col("_path").alias("_upper"))
    root = roots.select("_node").scalar()
    return proofs.join(tops, "_tree").select(
        *rows.columns, "subroot", root.alias("root"), F.concat("_path", "_upper").alias("path")
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(path: Column) -> Column:
    """All digests of a proof, from the leaf's neighbours up, from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def verify(proofs: DataFrame, received: str) -> DataFrame:
    """Add ``folded_root``, which follows from the digest in column ``received``,
    and ``verified``, whether that is the root; a missing digest is not verified."""
    return proofs.withColumn("folded_root", folded(F.col(received), F.col("path"))).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def _prove_trees(rows: DataFrame, order: list[str], leaf: str, levels: int, one_tree: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every row with its ``_path`` inside its tree, and the root ``_node`` of every tree."""
    if one_tree:
        rows = rows.select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), leaf)
    placed = _place(rows, order).withColumn("_block", F.floor(F.col("_at") / FAN**levels))
    nodes = _nodes_above_blocks(placed, leaf, levels)
    roots = nodes.where(F.col("_level") == _height(F.col("_size"))).select("_tree", "_node")
    blocks = placed.groupBy("_tree", "_size", "_block").agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
    wanted = blocks.mapInArrow(_wanted, "_tree string, _block long, _level int, _at long")
    fetched = wanted.join(nodes.select("_tree", "_level", "_at", "_node"), ["_tree", "_level", "_at"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema) + f", _path array<{_STEP}>"
    proofs = (
        placed.groupBy("_tree", "_block")
        .cogroup(fetched.groupBy("_tree", "_block"))
        .applyInArrow(lambda leaves, near: _expand(leaves, near, leaf), schema)
    )
    return proofs.drop("_at", "_size", "_block"), roots


def _place(rows: DataFrame, order: list[str]) -> DataFrame:
    """Save the rows with their place ``_at`` in their tree and its ``_size``.

    Rows are sorted over many tasks; a small table of how many rows of each
    tree every task holds turns places within a task into places in the tree.
    """
    # Saved before sorting, because choosing the ranges reads everything twice.
    rows = materialize(rows, "leaves").withColumn("_tie", F.monotonically_increasing_id())
    rows = rows.repartitionByRange("_tree", *order, "_tie").sortWithinPartitions("_tree", *order, "_tie").drop("_tie")
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id())
    rows = materialize(rows, "sorted-leaves")
    held = rows.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    held = held.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_size"))
    rows = rows.join(held, ["_tree", "_part"]).withColumn("_at", F.col("_row") + F.col("_shift"))
    return rows.drop("_row", "_part", "_shift")


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree with so many leaves."""
    return sum(((size > FAN**level).cast("int") for level in range(20)), F.lit(0))


def _nodes_above_blocks(placed: DataFrame, leaf: str, levels: int) -> DataFrame:
    """The root of every block of leaves and all nodes above: ``_tree``, ``_size``,
    ``_level``, ``_at`` and ``_node``.  Each pass shrinks the tree by the size of a block."""
    schema = "_tree string, _size long, _level int, _at long, _node string"
    lowest = placed.select("_tree", "_size", F.lit(0).alias("_level"), "_at", F.col(leaf).alias("_node"), "_block")
    found = materialize(lowest.groupBy("_tree", "_block").applyInArrow(lambda t: _raise(t, levels, only_top=True), schema), "block-roots")
    largest, level = placed.agg(F.max("_size")).first()[0] or 0, levels
    top = found
    while FAN**level < largest:
        top = top.where((F.col("_level") == level) & (_height(F.col("_size")) > level)).withColumn("_block", F.floor(F.col("_at") / FAN**levels))
        top = materialize(top.groupBy("_tree", "_block").applyInArrow(lambda t: _raise(t, levels, only_top=False), schema), "upper-nodes")
        found, level = found.union(top), level + levels
    return found


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]


def _raise(block: pa.Table, levels: int, only_top: bool) -> pa.Table:
    """The nodes above a block of consecutive nodes, as far as they cover nothing else."""
    block = block.sort_by("_at")
    tree, size, level, at = (block.column(c)[0].as_py() for c in ("_tree", "_size", "_level", "_at"))
    nodes, rows = block.column("_node").to_pylist(), []
    width = -(-size // FAN**level)
    if only_top and width == 1:
        rows.append((level, at, nodes[0]))
    for up in range(1, levels + 1):
        if width == 1:
            break
        nodes, width, at = _parents(nodes), -(-width // FAN), at // FAN
        if not only_top or up == levels or width == 1:
            rows += [(level + up, at + i, node) for i, node in enumerate(nodes)]
    heights, places, found = zip(*rows)
    return pa.table(
        {
            "_tree": pa.array([tree] * len(rows)), "_size": pa.array([size] * len(rows)), "_level": pa.array(heights, pa.int32()),
            "_at": pa.array(places, pa.int64()), "_node": pa.array(found),
        }
    )


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """Level and place of the nodes that proofs of the leaves ``first`` to
    ``last`` need and that do not follow from these leaves; ``size`` is the
    number of leaves in the tree."""
    found, level = [], 0
    while size > 1:
        start, end = first // FAN * FAN, min(last // FAN * FAN + FAN, size)
        found += [(level, at) for at in (*range(start, first), *range(last + 1, end))]
        first, last, size, level = first // FAN, last // FAN, -(-size // FAN), level + 1
    return found


def _wanted(batches):
    for batch in batches:
        rows = [
            (row["_tree"], row["_block"], level, at)
            for row in batch.to_pylist()
            for level, at in missing_nodes(row["first"], row["last"], row["_size"])
        ]
        columns = zip(*rows) if rows else ((), (), (), ())
        types = (pa.string(), pa.int64(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["_tree", "_block", "_level", "_at"])


def _expand(leaves: pa.Table, near: pa.Table, leaf: str) -> pa.Table:
    """Add its path to each of a block's consecutive leaves."""
    leaves = leaves.sort_by("_at")
    fetched = {(row["_level"], row["_at"]): row["_node"] for row in near.to_pylist()}
    first, size, nodes = leaves.column("_at")[0].as_py(), leaves.column("_size")[0].as_py(), leaves.column(leaf).to_pylist()
    count, level, before, after, places = len(nodes), 0, [], [], []
    step, at = 0, list(range(first, first + count))
    while size > 1:
        last = first + len(nodes) - 1
        start, end = first // FAN * FAN, min(last // FAN * FAN + FAN, size)
        held = [fetched[level, i] for i in range(start, first)] + nodes + [fetched[level, i] for i in range(last + 1, end)]
        for i in range(first - start, last + 1 - start):
            run = i // FAN * FAN
            before.append("".join(held[run:i]))
            after.append("".join(held[i + 1 : run + FAN]))
        places.append([step + i - first for i in at])
        step, at = step + len(nodes), [i // FAN for i in at]
        nodes, first, size, level = _parents(held), start // FAN, -(-size // FAN), level + 1
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    order = [place for row in zip(*places) for place in row]
    offsets = pa.array(range(0, count * level + 1, level) if level else [0] * (count + 1), pa.int32())
    return leaves.append_column("_path", pa.ListArray.from_arrays(offsets, steps.take(pa.array(order, pa.int64()))).cast(_STEPS))
