"""Connected components of a set of links, as a series of joins.

Alternating star contraction: every round hangs the larger neighbours of a
node on the smallest one it knows, then its smaller neighbours too.  After a
number of rounds that grows with the logarithm of the longest chain, each
component is a star around its smallest node.  Each round is saved in the
shared work folder, so a lost executor repeats one round at most.

A star may hold a large part of all links.  The few nodes with the most links
are therefore sent to the links, which stay where they are; only the links of
all other nodes move to meet their node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logspan.session import materialize


#: So many nodes are sent to all tasks; any other node has less than a share
#: of 1 / ``CENTRES`` of all links.
CENTRES = 1000
#: Nodes with fewer links are not sent.
CENTRE_FROM = 1000


def _beside_lowest(links: DataFrame, low: DataFrame, centred: bool) -> DataFrame:
    """Each link ``a``, ``b`` with ``low`` of its node ``a``; ``n`` counts the links of a node."""
    if not centred:
        return links.join(low.select("a", "low"), "a")
    centres = low.where(F.col("n") >= CENTRE_FROM).orderBy(F.desc("n"), "a").limit(CENTRES).select("a", "low")
    centres = F.broadcast(centres)
    others = links.join(centres.select("a"), "a", "left_anti").join(low.select("a", "low"), "a")
    return links.join(centres, "a").unionByName(others)


def _large_star(links: DataFrame, centred: bool) -> DataFrame:
    both = links.select("a", "b").union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).select("a", F.least("a", "low").alias("low"), "n")
    return _beside_lowest(both.where("b > a"), low, centred).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame, centred: bool) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    hung = _beside_lowest(links, low, centred).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    return hung.union(low.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> Row:
    """The number of link ends, a checksum of the links and the most links of a node."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.hash("a", "b").cast("long").alias("mark"))
    nodes = ends.groupBy("node").agg(F.count("*").alias("n"), F.sum("mark").alias("mark"))
    return nodes.agg(F.sum("n"), F.sum(F.col("mark").cast("decimal(38,0)")), F.max("n").alias("most")).first()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    but the roots.  ``links`` has two long columns ``a`` and ``b``."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = materialize(links, "links")
    state = _state(links)
    while True:
        # Within a round a node never meets more links than it has now.
        centred = (state["most"] or 0) >= CENTRE_FROM
        links = materialize(_small_star(_large_star(links, centred), centred), "components")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
