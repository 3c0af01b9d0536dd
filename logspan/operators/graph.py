"""Link-following importance of paths over observed transitions (PageRank).

Nodes are the distinct paths of the GET requests; edges come from
:func:`logspan.operators.sessions.path_transitions`.  Ranks satisfy::

    r(v) = (1 - d) / M + d * (sum over u -> v of r(u) * w(u, v) / W(u) + D / M)

with damping d = 0.85, M nodes, W(u) the out-weight of u and D the total rank
of nodes without outgoing edges; ranks sum to 1.

Power iteration runs as DataFrame joins: each step joins ranks to the
normalised edge table on the source path and sums contributions per target.
Both tables are hash-partitioned by path once and cached, so a step moves
only the rank contributions.  Every step's ranks are cached and then
checkpointed to the shared ``spark.checkpoint.dir`` (reliable checkpoint,
written from the cache, so the step is computed once); the checkpoint cuts
the lineage, keeps each step's plan small, and lets a lost executor resume
from the last step.  The Spark driver reads one number every few steps (the
largest relative change) and stops when it falls below the tolerance; with
damping 0.85 the remaining error is below 6 times the last change, so the
default tolerance of 1e-8 leaves ranks correct to well within 1e-6.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.operators.sessions import path_transitions
from logspan.session import checkpoint_root

DAMPING = 0.85


def _saved(df: DataFrame) -> DataFrame:
    """Reliable checkpoint written from a cached copy (computed once)."""
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = 1e-8, max_iterations: int = 400,
             steps_per_check: int = 5) -> DataFrame:
    """Ranks of ``nodes`` (column ``node``) over ``edges`` (src, dst, weight)."""
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select(F.col("node")).distinct()
    m = nodes.count()
    if m == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"))
             .repartition("src").cache())
    has_out = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_semi") \
        .select("node", F.lit(True).alias("_has_out"))
    graph_nodes = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce(F.col("_has_out"), F.lit(False)).alias("has_out")) \
        .repartition("node").cache()
    ranks = _saved(graph_nodes.select("node", F.lit(1.0 / m).alias("rank")))
    base = (1.0 - damping) / m
    for step in range(1, max_iterations + 1):
        dangling = ranks.join(graph_nodes.filter(~F.col("has_out")), "node") \
            .agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        incoming = (ranks.join(links, ranks["node"] == links["src"])
                    .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("_in")))
        updated = _saved(
            graph_nodes.join(incoming, graph_nodes["node"] == incoming["dst"], "left")
            .select("node", (F.lit(base) + damping * (
                F.coalesce(F.col("_in"), F.lit(0.0)) + dangling / m)).alias("rank")))
        previous, ranks = ranks, updated
        if step % steps_per_check == 0:
            change = ranks.join(previous.withColumnRenamed("rank", "_old"), "node").agg(
                F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).collect()[0][0]
            if change is None or change < tolerance:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} steps")
    links.unpersist()
    graph_nodes.unpersist()
    return ranks


def path_transition_rank(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Rank GET paths by stationary importance over visitor transitions."""
    gets = records.filter(F.col("method") == "GET")
    nodes = gets.select(F.col("path").alias("node")).distinct()
    edges = path_transitions(records, gap_seconds)
    return pagerank(nodes, edges).select(F.col("node").alias("path"), "rank")
