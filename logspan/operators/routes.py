"""Routes that many visits share: paths requested directly one after another.

Routes grow by one path at a time.  A route of n + 1 paths can only be frequent if
the two routes of n paths that it consists of are, so each round looks only at
the places where two frequent routes follow each other, and there are fewer of
them every time.  A place carries the number of its route, not the paths, so
long routes cost no more than short ones.  There is one round for each
path of the longest frequent route.

No visit is one task's work: places are compared in blocks of a visit, and a path
that everybody requests is counted map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.operators.sessions import bucketed, mark_visits
from logspan.session import materialize, path_exists, work_path

#: Places of a visit that are compared in one group.
BLOCK = 10_000

_VISIT = "struct<host: string, session_start: timestamp>"


def visit_steps(records: DataFrame, gap_seconds: int = 1800, method: str = "GET") -> DataFrame:
    """The paths of each visit in order: visit, position (from 0) and path.

    Requests of the same instant are ordered by path, and a path requested
    several times in a row is one step.  All requests, whatever their method,
    decide where a visit ends.
    """
    rows = bucketed(records, gap_seconds)
    buckets = rows.groupBy("host", "_bucket").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    visits = mark_visits(buckets, gap_seconds).select("host", "_bucket", "session_start")

    in_bucket = Window.partitionBy("host", "_bucket").orderBy("timestamp", "path")
    steps = rows.where(F.col("method") == method).select("host", "_bucket", "timestamp", "path").distinct()
    steps = steps.withColumn("_before", F.lag("path").over(in_bucket)).where("_before IS NULL OR _before != path")
    steps = steps.withColumn("_nth", F.row_number().over(in_bucket) - 1)

    # Where a bucket's steps begin within the visit, and whether its first one repeats the last one before.
    in_visit = Window.partitionBy("host", "session_start").orderBy("_bucket")
    step = F.struct("_nth", "path")
    ends = steps.groupBy("host", "_bucket").agg(
        F.min(step)["path"].alias("_enter"), F.max(step)["path"].alias("_leave"), F.count(F.lit(1)).alias("_steps"))
    ends = ends.join(visits, ["host", "_bucket"]).withColumn(
        "_repeats", F.coalesce(F.lag("_leave").over(in_visit) == F.col("_enter"), F.lit(False)).cast("int"))
    ends = ends.withColumn("_offset", F.sum(F.col("_steps") - F.col("_repeats")).over(in_visit) - F.col("_steps"))
    return steps.join(ends.drop("_enter", "_leave", "_steps"), ["host", "_bucket"]).where("_nth >= _repeats").select(
        F.struct("host", "session_start").alias("visit"), (F.col("_offset") + F.col("_nth")).alias("position"), "path")


def _shared(places: DataFrame, keys: list[str], min_visits: int) -> DataFrame:
    """Number what occurs in enough visits: keys, visits, one place of it (``at``) and ``route``."""
    per_visit = places.groupBy(*keys, "visit").agg(F.min("position").alias("position"))
    found = per_visit.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"), F.min(F.struct("visit", "position")).alias("at"))
    found = found.where(F.col("visits") >= min_visits).withColumn("route", F.monotonically_increasing_id())
    # Saved, since the numbers differ each time they are given.
    return materialize(found, "shared-routes")


def _followed(places: DataFrame, block: int) -> DataFrame:
    """Places whose next place holds a route too: visit, position, left and right."""
    # The first place of a block is also the last one of the block before.
    number = F.floor(F.col("position") / block)
    blocks = F.when(F.col("position") % block == 0, F.array(number - 1, number)).otherwise(F.array(number))
    order = Window.partitionBy("visit", "block").orderBy("position")
    pairs = places.withColumn("block", F.explode(blocks)).select(
        "visit", "position", F.col("route").alias("left"), F.lead("route").over(order).alias("right"),
        F.lead("position").over(order).alias("_next"))
    return pairs.where(F.col("_next") == F.col("position") + 1).drop("_next")


def frequent_routes(steps: DataFrame, min_visits: int = 3, block: int = BLOCK) -> DataFrame:
    """Routes of two or more paths in at least ``min_visits`` visits: paths, visits.

    A route that is an unbroken part of a longer one with equally many visits is
    left out.  ``steps`` is as :func:`visit_steps` returns it.
    """
    if min_visits < 1:
        raise ValueError("min_visits must be at least 1")
    spark = steps.sparkSession
    steps = materialize(steps, "visit-steps")
    routes = _shared(steps, ["path"], min_visits)
    places = steps.join(routes.select("path", "route"), "path").select("visit", "position", "route")
    complete = work_path(spark, "complete-routes")
    length = 1
    while not routes.isEmpty():
        pairs = materialize(_followed(places, block), "route-pairs")
        longer = _shared(pairs, ["left", "right"], min_visits)
        if length > 1:
            parts = longer.select(F.explode(F.array("left", "right")).alias("route"), "visits")
            (routes.join(parts, ["route", "visits"], "left_anti").select("at", "visits")
             .write.parquet(f"{complete}/length={length}"))
        places = pairs.join(longer.select("left", "right", "route"), ["left", "right"]).select("visit", "position", "route")
        routes, length = longer, length + 1

    schema = f"at struct<visit: {_VISIT}, position: bigint>, visits bigint, length int"
    found = (spark.read.schema(schema).parquet(complete) if path_exists(spark, complete)
             else spark.createDataFrame([], schema))
    # Read each route's paths back at the place kept for it.
    wanted = found.select("at", "visits", "length", F.col("at.visit").alias("visit"), F.explode(
        F.sequence("at.position", F.col("at.position") + F.col("length") - 1)).alias("position"))
    named = wanted.join(steps, ["visit", "position"]).groupBy("at", "length", "visits").agg(
        F.sort_array(F.collect_list(F.struct("position", "path"))).alias("_steps"))
    return named.select(F.col("_steps.path").alias("paths"), "visits")
