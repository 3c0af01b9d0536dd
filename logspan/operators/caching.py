"""How many requests a cache would answer, for every cache size at once.

A cache that keeps the c paths requested last answers a request if fewer than c
other paths were requested since its path was last asked for.  So one number for
each request, its reuse distance, gives the hits at all sizes.

Number the requests in order and let ``prev`` be the number of the last request
for the same path, or 0.  The paths between the two are the requests before this
one with a smaller ``prev``, less those up to ``prev`` itself.  That count is cut
into blocks of equal size, both by request and by ``prev``:

* requests of the same block, compared within it;
* earlier blocks with ``prev`` in the same block, compared within that one;
* earlier blocks with ``prev`` in earlier blocks: whole cells, added up.

No group is larger than a block, whatever the share of the hottest path.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.session import materialize

#: Requests compared in one group, which a Python worker holds in memory with about
#: twenty numbers for each.  The cells number half the square of the blocks.
BLOCK = 1 << 18


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many values before it are smaller."""
    places = np.arange(len(values))
    counts = np.zeros(len(values), dtype=np.int64)
    # Places by value; halves of ever smaller spans are compared in that order.
    order = np.lexsort((-places, values))
    half = (1 << (len(values) - 1).bit_length()) >> 1 if len(values) else 0
    while half:
        left = (order // half) % 2 == 0
        right = order[~left]
        # All spans before this one are full, so their left halves hold ``half`` places each.
        counts[right] += np.cumsum(left)[~left] - right // (2 * half) * half
        order = order[np.argsort(order // half, kind="stable")]
        half //= 2
    return counts


def _numbered(requests: DataFrame) -> DataFrame:
    """Add ``at``, the place from 1 on in the order of timestamp and path, and ``part``, a range of places."""
    rows = requests.repartitionByRange("timestamp", "path").withColumn("part", F.spark_partition_id())
    rows = materialize(rows, "ordered-requests")
    # One row for each range.
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("held"))
    offsets = sizes.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("offset"))
    in_part = Window.partitionBy("part").orderBy("timestamp", "path")
    return rows.join(offsets, "part").select("part", "path", (F.row_number().over(in_part) + F.col("offset")).alias("at"))


def _with_previous(rows: DataFrame) -> DataFrame:
    """``at`` and ``prev``, the place of the path's last request before, or 0."""
    in_part = Window.partitionBy("path", "part").orderBy("at")
    # A path has one row for each range that it occurs in.
    ends = rows.groupBy("path", "part").agg(F.max("at").alias("last"))
    earlier = ends.select("path", "part", F.lag("last", 1, 0).over(Window.partitionBy("path").orderBy("part")).alias("earlier"))
    return rows.withColumn("prev", F.lag("at").over(in_part)).join(earlier, ["path", "part"]).select(
        "at", F.coalesce("prev", "earlier").alias("prev"))


def reuse_distances(requests: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per request whose path came before: the least cache size that answers it (``distance``).

    ``requests`` has the columns timestamp and path, each pair once.
    """
    points = _with_previous(_numbered(requests)).select(
        "at", "prev", F.floor(F.col("at") / block).alias("row"),
        F.when(F.col("prev") == 0, -1).otherwise(F.floor(F.col("prev") / block)).alias("col"))
    points = materialize(points, "reuse-points")

    def within_row(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        group["found"] = smaller_before(group["prev"].to_numpy())
        return group[group["prev"] > 0]

    def within_col(group: pd.DataFrame) -> pd.DataFrame:
        # Requests of one row do not count each other here: the larger ``prev`` comes first.
        group = group.sort_values(["row", "prev"], ascending=[True, False])
        group["found"] += smaller_before(group["prev"].to_numpy())
        return group

    schema = "at bigint, prev bigint, row bigint, col bigint, found bigint"
    found = points.groupBy("row").applyInPandas(within_row, schema).groupBy("col").applyInPandas(within_col, schema)

    # Empty cells too, so that running totals meet no gap.
    cells = points.select("row").distinct().select(
        "row", F.explode(F.sequence(F.lit(-1).cast("bigint"), "row")).alias("col"))
    cells = cells.join(points.groupBy("row", "col").agg(F.count(F.lit(1)).alias("n")), ["row", "col"], "left")
    before = (Window.unboundedPreceding, -1)
    above = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("col").orderBy("row").rowsBetween(*before))
    cells = cells.select("row", "col", F.coalesce(above, F.lit(0)).alias("above"))
    cells = cells.select("row", "col", F.sum("above").over(
        Window.partitionBy("row").orderBy("col").rowsBetween(*before)).alias("whole"))
    return found.join(cells, ["row", "col"]).select(
        (F.col("found") + F.coalesce("whole", F.lit(0)) - F.col("prev") + 1).alias("distance"))


def _doublings(size):
    """How often 1 must be doubled to reach ``size``."""
    return F.when(size <= 1, 0).otherwise(F.length(F.bin(size - 1)))


def cache_hit_curve(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Hits of GET requests for each capacity 1, 2, 4 and so on: capacity, hits, hit_share.

    The last capacity is the first that holds all paths.  Requests are in the order
    of time, then path.  Without GET requests there is no row.
    """
    gets = records.where(F.col("method") == "GET").groupBy("timestamp", "path").agg(F.count(F.lit(1)).alias("n"))
    gets = materialize(gets, "get-requests")
    # Equal requests follow each other, so all but the first are hits at any size.
    total = gets.agg(F.sum("n").alias("requests"), F.sum(F.col("n") - 1).alias("repeats"))
    paths = gets.select("path").distinct().agg(F.count(F.lit(1))).scalar()
    distances = reuse_distances(gets.select("timestamp", "path"), block)
    steps = distances.groupBy(_doublings(F.col("distance")).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    # At most 64 rows from here on.
    sizes = total.where("requests > 0").select("requests", "repeats", F.explode(F.sequence(F.lit(0), _doublings(paths))).alias("step"))
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    hits = F.sum(F.coalesce("n", F.lit(0))).over(upto) + F.col("repeats")
    return sizes.join(steps, "step", "left").select(
        F.expr("shiftleft(1L, step)").alias("capacity"), hits.alias("hits"), (hits / F.col("requests")).alias("hit_share"))


CACHE_HIT_CURVE_SQL = """
WITH r AS (SELECT path, row_number() OVER (ORDER BY "timestamp", path) AS i FROM access_records WHERE method = 'GET'),
p AS (SELECT i, lag(i) OVER (PARTITION BY path ORDER BY i) AS prev FROM r),
d AS (SELECT p.i, count(DISTINCT r.path) AS distance FROM p JOIN r ON r.i >= p.prev AND r.i < p.i GROUP BY p.i),
n AS (SELECT count(*) AS requests, count(DISTINCT path) AS paths FROM r),
c AS (SELECT 1::BIGINT << e AS capacity, requests FROM n, (SELECT unnest(range(0, 40)) AS e)
      WHERE requests > 0 AND (e = 0 OR (1::BIGINT << (e - 1)) < paths))
SELECT capacity, count(distance)::BIGINT AS hits, count(distance) / any_value(requests) AS hit_share
FROM c LEFT JOIN d ON distance <= capacity GROUP BY capacity
"""
